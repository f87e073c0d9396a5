"""Retractions that keep running totals correct when a new row supersedes an earlier one.

A streaming aggregation holds state per review ID. For each ID in a batch, the old contribution is
retracted with `change` -1 and the new one emitted with `change` 1, and totals sum these deltas.
Only built-in aggregates are used, since Python stateful functions cost milliseconds per ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.operators.frames import union_all
from reelmood.sources.stored import Table

MAX_BROADCAST_FILMS = 2_000_000

_NUM_SALTS = 16


def current_batch_marker() -> Column:
    """Return a marker that distinguishes this batch's rows from earlier ones in aggregation state.

    Spark fixes the current timestamp once per batch and reuses it when the batch is replayed.
    """
    return F.current_timestamp()


def signed_changes(df: DataFrame, before: Column, after: Column) -> DataFrame:
    """Expand structs `before` and `after` into rows with `change` -1 and 1, skipping nulls."""
    signed_structs = before.withField("change", F.lit(-1)), after.withField(
        "change", F.lit(1)
    )
    return df.select(F.inline(F.array(*signed_structs))).filter(F.isnotnull("change"))


def join_film_columns(reviews: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join a review stream to a lookup table with one row per `movie_id`.

    AQE is disabled in stateful queries, so the join is salted if `lookup` is too big to broadcast.
    """
    if lookup.count() <= MAX_BROADCAST_FILMS:
        return reviews.join(F.broadcast(lookup), "movie_id", "left")
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    salted = reviews.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
    return salted.join(replicated, ["movie_id", "_salt"], "left").drop("_salt")


def apply_deltas(totals: Table, key: str, deltas: DataFrame) -> DataFrame:
    """Return the stored totals plus `deltas`, dropping keys whose `review_count` falls to 0."""
    measures = [name for name in deltas.columns if name != key]
    dfs = [deltas, totals.read()] if totals.exists() else [deltas]
    summed = (
        union_all(dfs).groupBy(key).agg(*(F.sum(name).alias(name) for name in measures))
    )
    return summed.filter(F.col("review_count") > 0)
