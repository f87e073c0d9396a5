"""Skew-aware joins for data where one film, person or review id has a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.frames import materialize_locally, total, union_all
from reelmood.runtime import materialize

MAX_BROADCAST_BYTES = 128 << 20
JOINED_ROWS_PER_TASK = 4_000_000

_HASH_ENTRY_BYTES = 64
_ROUTE_COLUMN = "_route"

_MAX_BROADCAST_GRIDS = 100_000
_LOAD_SLOTS = 1 << 12
_HOT_SLOT_FACTOR = 4

# Up to this many rows per key in a lookup table, join output stays proportional to its input.
_MODEST_REPEATS = 64

Join = Callable[[DataFrame, DataFrame, str], DataFrame]


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on `key` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on that partitioning. A plain join next to an aggregation or another join on the
    same key reuses their shuffle and silently loses skew handling. Adding the key's hash to the
    join keys forces dedicated shuffles without changing the result, and the hash sorts faster
    than long ids. Small inputs are still broadcast.

    For non-inner joins only `left` can be split, so `right` should be unique on `key`.
    """
    if left.schema[key].simpleString() != right.schema[key].simpleString():
        raise TypeError(
            f"{key} must have the same type on both sides, or its hashes would differ"
        )
    key_hash = F.hash(key)
    left = left.withColumn(_ROUTE_COLUMN, key_hash)
    right = right.withColumn(_ROUTE_COLUMN, key_hash)
    return left.join(right, [_ROUTE_COLUMN, key], how).drop(_ROUTE_COLUMN)


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_task: int = JOINED_ROWS_PER_TASK,
) -> DataFrame:
    """Run a many-to-many inner join, salting high-fanout keys. `right` is the smaller side.

    AQE detects skew by input size, so it misses keys whose small input produces a huge output.
    These keys are split into a grid of tiles with about `rows_per_task` output rows each: each
    side is salted along one axis and replicated along the other. All other keys go through
    `skew_join`.
    """
    hot_keys = _tile_grids(left, right, key, rows_per_task)
    grids = materialize_locally(hot_keys.limit(_MAX_BROADCAST_GRIDS + 1))
    if grids.isEmpty():
        return skew_join(left, right, key)
    grids = (
        F.broadcast(grids)
        if grids.count() <= _MAX_BROADCAST_GRIDS
        else materialize(hot_keys)
    )
    num_tiles = grids.agg(F.sum(F.col("_across") * F.col("_down"))).first()[0]
    tile_keys = [key, "_across", "_down"]

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        """Assign rows to tiles, spreading duplicates round-robin. Deterministic on task retry."""
        grouped = skew_join(df, grids, key).groupBy(
            *df.columns, salt_axis, replica_axis
        )
        copies = F.col("_copies")
        offset = F.col("_turn")
        num_salts = F.col(salt_axis)
        salt = (F.pmod(F.xxhash64(*df.columns), num_salts) + offset) % num_salts
        return (
            grouped.agg(F.count("*").alias("_copies"))
            .withColumn(
                "_turn", F.explode(F.sequence(F.lit(0), F.least(copies, num_salts) - 1))
            )
            .withColumns(
                {"_copies": F.ceil((copies - offset) / num_salts), salt_axis: salt}
            )
            .withColumn(
                replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
            )
            .repartition(num_tiles, *tile_keys)
            .withColumn("_turn", F.explode(F.sequence(F.lit(1), copies)))
            .drop("_copies", "_turn")
        )

    unsalted = skew_join(skew_join(left, grids, key, "left_anti"), right, key)
    hot_left = salt_and_replicate(left, "_across", "_down")
    hot_right = salt_and_replicate(right, "_down", "_across")
    salted = hot_left.join(hot_right.hint("merge"), tile_keys)
    return unsalted.unionByName(salted.drop("_across", "_down"))


def choose_lookup_join(*keys: DataFrame) -> Join:
    """Choose a join strategy from the lookup tables' key columns, which should be nearly unique.

    Scanning these small tables once usually avoids having `fanout_join` count the large ones.
    """
    counts = union_all(
        df.dropna().groupBy(df.columns).count().select("count") for df in keys
    )
    max_rows_per_key = counts.agg(F.max("count")).first()[0] or 0
    return fanout_join if max_rows_per_key > _MODEST_REPEATS else skew_join


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether partitioning by `key` would overload a task. Scans that column once."""
    bucket_counts = df.groupBy(F.pmod(F.hash(key), F.lit(_LOAD_SLOTS))).count()
    max_rows, total_rows = bucket_counts.agg(F.max("count"), total("count")).first()
    return (max_rows or 0) > max(
        JOINED_ROWS_PER_TASK, _HOT_SLOT_FACTOR * total_rows / _LOAD_SLOTS
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` with a matching key in `right`. Null keys never match."""
    return skew_join(left, right.select(key).distinct(), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`. Null keys never match."""
    return skew_join(left, right.select(key).distinct(), key, "left_anti")


def count_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Return the row count for each key in column `name`."""
    return df.groupBy(key).agg(F.count("*").alias(name))


def broadcast_if_small(
    keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a single column of string keys if its estimated size fits.

    This avoids shuffling a large table just to join it with a small batch of changes.
    """
    (key,) = keys.columns
    size_bytes = keys.agg(
        total(F.coalesce(F.octet_length(key), F.lit(0)) + _HASH_ENTRY_BYTES)
    ).first()[0]
    return F.broadcast(keys) if size_bytes <= max_bytes else keys


def _tile_grids(
    left: DataFrame, right: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Compute the grid dimensions that minimize row replication for each high-fanout key."""
    duplicate_keys = count_by_key(right, key, "_right").filter(F.col("_right") > 1)
    key_counts = count_by_key(left, key, "_left").join(duplicate_keys, key)
    num_tiles = F.ceil(F.col("_left") / rows_per_task * F.col("_right"))
    grid_width = F.least(
        F.ceil(F.sqrt(num_tiles / F.col("_right") * F.col("_left"))), num_tiles
    )
    grid_columns = [
        grid_width.alias("_across"),
        F.ceil(num_tiles / grid_width).alias("_down"),
    ]
    return key_counts.filter(num_tiles > 1).select(key, *grid_columns)
