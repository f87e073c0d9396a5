from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmood.llm.packing import optimal_boundaries, pack_in_length_buckets
from reelmood.llm.queries import length_bucket_batches
from reelmood.runtime import clone_session
from tests.compare import sort_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns
from tests.llm.test_token_counts import reference_token_counts


def assert_valid_packing(rows, docs, max_length: int, token_budget: int) -> None:
    expected_chunks = [
        (doc_id, start, min(max_length, length - start))
        for doc_id, length in ((doc_id, max(length or 0, 0)) for doc_id, length in docs)
        for start in range(0, max(length, 1), max_length)
    ]
    assert sort_rows((r.doc_id, r.token_start, r.n_tokens) for r in rows) == sort_rows(
        expected_chunks
    )
    assert all((row.batch_id is None) == (row.n_tokens == 0) for row in rows)

    packed_rows = [row for row in rows if row.n_tokens]
    boundaries = sorted({row.padded_length for row in packed_rows})
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in packed_rows:
        expected_boundary = min(
            boundary for boundary in boundaries if boundary >= row.n_tokens
        )
        assert row.padded_length == boundaries[row.bucket] == expected_boundary
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_rows in batches.values():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * padded_length <= token_budget
        partial_batch_counts[padded_length] += (
            len(batch_rows) < token_budget // padded_length
        )
    assert max(partial_batch_counts.values()) <= 1


@settings(deadline=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10
    ),
    n_buckets=st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    def total_padded_length(boundaries) -> int:
        return sum(
            count * min(b for b in boundaries if b >= n)
            for n, count in histogram.items()
        )

    *shorter_lengths, max_length = lengths = sorted(histogram)
    actual = optimal_boundaries(lengths, [histogram[n] for n in lengths], n_buckets)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    assert actual == sorted(set(actual)) and len(actual) <= n_buckets
    assert total_padded_length(actual) == min(
        total_padded_length([*candidate, max_length]) for candidate in candidates
    )


def test_query_packs_every_token_once(spark, small_dir):
    ids, texts = zip(
        *brute_force.table_rows(small_dir, "documents", "doc_id", "text"), strict=True
    )
    rows = length_bucket_batches(spark, small_dir).collect()
    assert_valid_packing(
        rows, zip(ids, reference_token_counts(texts), strict=True), 2048, 65_536
    )
    assert sum(row.padded_length for row in rows) < 1.1 * sum(
        row.n_tokens for row in rows
    )


def test_edge_case_packing_is_independent_of_partitioning(spark):
    docs = [
        (1, None),
        (2, 0),
        (3, -4),
        (None, 7),
        (4, 32),
        (4, 32),
        (5, 33),
        (6, 10_000),
    ]
    docs += [(doc_id, 5 + doc_id % 3) for doc_id in range(10, 400)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs, "doc_id long, bucket int"), "rank", "length"
    )
    packed_df, repacked_df = (
        pack_in_length_buckets(
            df, "bucket", max_length=32, n_buckets=3, token_budget=100
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert_valid_packing(packed_df.collect(), docs, 32, 100)
    assert to_sorted_rows(packed_df) == to_sorted_rows(repacked_df)


def test_duplicate_sequences_are_numbered_without_partition_skew(spark):
    session = clone_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = [(None, 7)] * 1003 + [(1, 7), (2, 9)]
    docs_df = session.createDataFrame(docs, "doc_id long, n_tokens long")
    packed_df = pack_in_length_buckets(
        docs_df, "n_tokens", max_length=32, token_budget=100
    )
    rows = packed_df.withColumn("task", F.spark_partition_id()).collect()
    assert_valid_packing(rows, docs, 32, 100)
    assert max(Counter(row.task for row in rows).values()) < 0.6 * len(docs)


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], "doc_id long, n_tokens long")
    assert pack_in_length_buckets(empty_df, "n_tokens").collect() == []
