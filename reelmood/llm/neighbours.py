"""k-nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Inputs need an integer `vec_id` and an array `embedding`; other columns are ignored. A row is
filtered out if its id is null, or if its vector is null, empty, all zeros or has a null or
non-finite component. Vectors are only compared with vectors of the same dimensionality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.vantage_tree import LEAF_SIZE, KnnSearch, Vectors, arrange
from reelmood.operators.frames import top_n_per_group
from reelmood.operators.joins import count_by_key, skew_join
from reelmood.runtime import materialize

VALUES_PER_SHARD = 1 << 20


def build_index(
    embeddings: DataFrame, values_per_shard: int = VALUES_PER_SHARD
) -> DataFrame:
    """Partition vectors into shards of about `values_per_shard` components, with one tree each.

    The index is a regular table that can be persisted and searched repeatedly. Its columns are
    `dims`, `shard`, `position`, `radius`, `vec_id`, `embedding` and `copies` (the number of input
    rows an entry represents). Shards are assigned by hashing both id and vector, so dense regions
    and heavily duplicated vectors do not cause skew. A heavily duplicated row is indexed only once.
    """
    sharded = _assign_partitions(
        _with_duplicate_counts(embeddings), "shard", values_per_shard
    )
    schema = (
        sharded.schema.toNullable().add("position", "integer").add("radius", "double")
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        order, radii = arrange(_to_vectors(shard).values)
        tree = shard.take(order).append_column(
            "position", [np.arange(len(order), dtype=np.int32)]
        )
        return tree.append_column("radius", [radii])

    return (
        sharded.groupBy("dims", "shard").applyInArrow(build_tree, schema).drop("draw")
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.5,
    values_per_block: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return the top `k` neighbours per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    A `relaxation` of 1 gives an exact search. Larger values prune more of each tree, and any missed
    row is at least 1 / `relaxation` times as far away as the last one returned. The score is always
    the exact distance in double precision, and ties are broken by the smaller id.

    Queries are replicated to every shard in blocks, so a task holds only one shard and one block
    regardless of input size. Rows with the query's id are excluded from its neighbours; other
    duplicate rows are each returned. A duplicate query id is searched once, by its minimum vector.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    queries = (
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries = materialize(
        _assign_partitions(queries, "block", values_per_block).drop("draw")
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({})
        shard = shard.sort_by("position")
        knn = KnnSearch(
            _to_vectors(shard),
            shard["radius"].to_numpy(),
            _to_vectors(block),
            k,
            relaxation,
        )
        query_ids, positions, scores = knn.run()
        entries = shard.select(["vec_id", "copies"]).take(positions)
        neighbours = pa.table(
            {"query_id": query_ids, "vec_id": entries["vec_id"], "score": scores}
        )
        repeat_counts = np.minimum(entries["copies"].to_numpy(), k)
        return neighbours.take(np.repeat(np.arange(len(neighbours)), repeat_counts))

    group_keys = ["dims", "shard", "block"]
    shards = _replicate_per_partition(index, queries, "block").groupBy(group_keys)
    blocks = _replicate_per_partition(queries, index, "shard").groupBy(group_keys)
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_group(candidates, "query_id", ["score", "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours in `retrieved`, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = retrieved.select(*join_keys, F.lit(1.0).alias("hit")).distinct()
    hit_rate = (
        ground_truth.join(hits, join_keys, "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _with_duplicate_counts(embeddings: DataFrame) -> DataFrame:
    """Return valid rows with `copies`. Checking ids first usually avoids shuffling the vectors."""
    vectors = _filter_valid_embeddings(embeddings)
    ids = embeddings.select("vec_id").dropna()
    if count_by_key(ids, "vec_id", "rows").filter(F.col("rows") > LEAF_SIZE).isEmpty():
        return vectors.withColumn("copies", F.lit(1).cast("long"))
    return vectors.groupBy("vec_id", "embedding").agg(F.count("*").alias("copies"))


def _assign_partitions(
    vectors: DataFrame, partition_col: str, values_per_partition: int
) -> DataFrame:
    """Add `dims`, a row hash `draw`, and a 0-based partition id within each `dims` value."""
    row_hash = F.xxhash64("vec_id", "embedding")
    vectors = vectors.withColumns({"dims": F.size("embedding"), "draw": row_hash})
    counts = vectors.groupBy("dims").agg(
        F.ceil(F.sum("dims") / values_per_partition).alias("n_parts")
    )
    joined = skew_join(vectors, materialize(counts), "dims")
    return joined.withColumn(partition_col, F.pmod("draw", "n_parts")).drop("n_parts")


def _replicate_per_partition(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row of `df` for every partition of `other_df` with the same `dims`."""
    max_partition_ids = materialize(
        other_df.groupBy("dims").agg(F.max(partition_col).alias("last"))
    )
    partition_ids = F.explode(F.sequence(F.lit(0), "last"))
    return (
        skew_join(df, max_partition_ids, "dims")
        .withColumn(partition_col, partition_ids)
        .drop("last")
    )


def _to_vectors(table: pa.Table) -> Vectors:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return Vectors(table["vec_id"].to_numpy(), values.reshape(len(table), -1))
