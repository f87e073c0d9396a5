"""Length-bucketed sequence batching, with bucket boundaries that minimise padding."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.llm.hashing import counts_to_offsets
from reelmood.llm.token_counts import length_histogram
from reelmood.operators.frames import union_all
from reelmood.runtime import materialize

SEQUENCES_PER_STRIPE = 20_000


def pack_in_length_buckets(
    docs: DataFrame,
    length: Column | str,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of `docs` to a batch of at most `token_budget` tokens, padding included.

    Documents longer than `max_length` tokens are split into multiple sequences, so nothing is
    truncated. `optimal_boundaries` computes the buckets from the sequence length histogram, which
    has at most `max_length` rows. Sequences are padded to their bucket's boundary and batched in a
    pseudorandom order determined by `seed`; only the last batch of a bucket can be partial.

    Returns one row per sequence: `doc_id`, `token_start`, `n_tokens`, `bucket`, `padded_length`,
    `batch_id` (0-based, across all buckets) and `slot` (0-based, within the batch). A document
    whose `length` is null or not positive gets one row with 0 tokens and no bucket or batch. Ids
    may be null, duplicate rows are each packed, and other columns are ignored.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "need 1 <= max_length <= token_budget, and at least one bucket"
        )
    length = F.greatest(length, F.lit(0)).cast("long")
    lengths = materialize(docs.select("doc_id", length.alias("length")))
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    sequence_length = F.least(F.col("length") - F.col("token_start"), F.lit(max_length))
    sequences = lengths.withColumn("token_start", F.explode(starts))
    sequences = sequences.select(
        "doc_id", "token_start", sequence_length.alias("n_tokens")
    )
    non_empty = sequences.filter(F.col("n_tokens") > 0)

    histogram = length_histogram(non_empty, "n_tokens").toArrow().sort_by("n_tokens")
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    boundaries = np.array(optimal_boundaries(sizes, counts, n_buckets), np.int64)
    bucket_counts = np.diff(
        counts_to_offsets(counts)[np.searchsorted(sizes, boundaries, "right")],
        prepend=0,
    )
    batch_sizes = token_budget // boundaries
    batch_offsets = counts_to_offsets(-(-bucket_counts // batch_sizes))

    bucket = F.size(
        F.filter(
            _array_literal(boundaries), lambda boundary: boundary < F.col("n_tokens")
        )
    )
    ranked = _rank_within_bucket(
        non_empty.withColumn("bucket", bucket), int(counts.sum()), seed
    )
    bucket = F.col("bucket")
    batch_size = _array_literal(batch_sizes)[bucket]
    batch_id = _array_literal(batch_offsets)[bucket] + F.call_function(
        "div", F.col("rank"), batch_size
    )
    packed = ranked.select(
        *sequences.columns,
        bucket,
        _array_literal(boundaries)[bucket].alias("padded_length"),
        batch_id.alias("batch_id"),
        (F.col("rank") % batch_size).alias("slot"),
    )
    return union_all([packed, sequences.filter(F.col("n_tokens") == 0)])


def optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], n_buckets: int
) -> list[int]:
    """Return up to `n_buckets` boundaries that minimise padding for ascending, distinct `lengths`.

    Uses dynamic programming over the number of buckets and the last length covered. The optimal
    start of the last bucket is non-decreasing in its end, so each layer uses divide and conquer.
    """
    prefix_counts = counts_to_offsets(counts)
    min_costs = prefix_counts * np.concatenate([[0], lengths]).astype(np.int64)
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_costs, min_costs, starts = (
            min_costs,
            np.zeros_like(min_costs),
            np.zeros_like(min_costs),
        )
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end > max_end:
                continue
            end = (min_end + max_end) // 2
            candidates = slice(min_start, min(max_start, end - 1) + 1)
            costs = (
                prev_costs[candidates]
                + (prefix_counts[end] - prefix_counts[candidates]) * lengths[end - 1]
            )
            starts[end], min_costs[end] = min_start + costs.argmin(), costs.min()
            stack.append((min_end, end - 1, min_start, starts[end]))
            stack.append((end + 1, max_end, starts[end], max_start))
        backpointers.append(starts)

    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def _rank_within_bucket(sequences: DataFrame, n_sequences: int, seed: int) -> DataFrame:
    """Add a 0-based `rank` within each bucket, without shuffling a whole bucket to one task.

    Each bucket is hash-partitioned into stripes. Sequences are ranked within their stripe, then
    offset by the sizes of the preceding stripes. Identical sequences, such as those of equal length
    with null ids, are counted and distributed round-robin across the stripes.
    """
    n_partitions = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_stripes = max(math.ceil(n_sequences / SEQUENCES_PER_STRIPE), n_partitions)
    key_cols = ["doc_id", "token_start", "n_tokens"]
    row_hash = F.xxhash64(F.lit(seed), *key_cols)
    row_count, salt = F.col("count"), F.col("turn")
    salts = F.explode(F.sequence(F.lit(0), F.least(row_count, F.lit(n_stripes)) - 1))
    stripe_cols = {
        "stripe": (F.pmod(row_hash, F.lit(n_stripes)) + salt) % n_stripes,
        "count": F.ceil((row_count - salt) / n_stripes),
    }
    sequence_counts = sequences.groupBy("bucket", *key_cols).count()
    striped = sequence_counts.withColumn("turn", salts).withColumns(stripe_cols)

    stripe_sizes = striped.groupBy("bucket", "stripe").agg(
        F.sum(row_count).alias("count")
    )
    offset = (
        F.sum(row_count).over(Window.partitionBy("bucket").orderBy("stripe"))
        - row_count
    )
    offsets = stripe_sizes.select("bucket", "stripe", offset.alias("offset"))

    # Repartition explicitly: the aggregated rows look small, so Spark would otherwise explode them
    # all in a few tasks.
    striped = striped.repartition(n_partitions, "bucket", "stripe")
    with_offsets = striped.join(offsets.hint("shuffle_hash"), ["bucket", "stripe"])
    stripe_window = Window.partitionBy("bucket", "stripe").orderBy(row_hash, *key_cols)
    end = F.col("offset") + F.sum(row_count).over(stripe_window)
    ranks = F.explode(F.sequence(F.col("end") - row_count, F.col("end") - 1))
    return with_offsets.withColumn("end", end).withColumn("rank", ranks)


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(values.tolist()).cast("array<long>")
