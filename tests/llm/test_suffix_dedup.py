import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.queries import repeated_byte_removal
from reelmood.llm.suffix_dedup import bucket_pointers, remove_repeated_bytes
from tests.compare import sort_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    make_duplicate_heavy_docs,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)


def summarize_rows(rows) -> list[tuple]:
    return sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, r.removed_spans, r.kept_bytes) for r in rows
    )


@settings(deadline=None)
@given(st.text("ab\x00", max_size=120), st.integers(1, 3), st.integers(1, 50))
def test_bucket_pointers_order_suffixes_by_their_prefixes(text, n_copies, depth):
    data = text.encode() * n_copies
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0")
        for start in range(len(data) + 1)
    ]
    expected = [sorted(prefixes).index(prefix) for prefix in prefixes[:-1]]
    assert bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist() == expected


def test_query_matches_brute_force(spark, small_dir):
    docs = brute_force.table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), brute_force.sha256(kept_bytes))
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force.without_repeated_bytes(
            docs, 200
        )
    ]
    assert to_sorted_rows(repeated_byte_removal(spark, small_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 30_000}, {"block_bytes": 60_000, "crowded_at": 3}],
    ids=["one block", "many blocks", "crowded anchors"],
)
def test_edge_cases_match_brute_force(spark, options):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_docs()), "n_bytes", "kept_bytes"
    )
    rows = remove_repeated_bytes(docs_df, **options).collect()
    assert summarize_rows(rows) == sort_rows(
        brute_force.without_repeated_bytes(make_edge_case_docs(), 200)
    )
    assert_conflicting_columns_preserved(rows)
    results_by_id = {row.doc_id: (row.text, row.kept_bytes) for row in rows}
    assert results_by_id[1] == (None, b"")
    assert results_by_id[17] == ("", b"\xc3\xa9")


def test_duplicate_heavy_input_matches_brute_force(spark):
    docs = make_duplicate_heavy_docs()
    rows = remove_repeated_bytes(
        with_conflicting_columns(make_docs_df(spark, docs)), block_bytes=16_000
    ).collect()
    assert summarize_rows(rows) == sort_rows(
        brute_force.without_repeated_bytes(docs, 200)
    )
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    "length, crowded_at", [(1, 9), (11, 8192), (16, 40), (23, 8192)]
)
def test_binary_alphabet_texts_match_brute_force(spark, length, crowded_at):
    rng = random.Random(length)
    docs = [(i, "".join(rng.choices("aab", k=rng.randrange(150)))) for i in range(60)]
    rows = remove_repeated_bytes(
        make_docs_df(spark, docs), length, crowded_at, block_bytes=3000
    ).collect()
    assert summarize_rows(rows) == sort_rows(
        brute_force.without_repeated_bytes(docs, length)
    )


def test_matches_require_min_length_within_one_document(spark):
    short_match, full_match, split_match = (
        generate_text(seed, 80).replace("é", "e") for seed in range(3)
    )
    texts = [
        f"1{short_match[:199]}2",
        f"3{short_match[:199]}4",
        f"5{full_match[:200]}6",
        f"7{full_match[:200]}8",
    ]
    docs_df = make_docs_df(
        spark,
        list(
            enumerate(
                [*texts, split_match[:150], split_match[150:300], split_match[:300]]
            )
        ),
    )
    removed_counts_df = remove_repeated_bytes(docs_df).select("doc_id", "n_removed")
    assert [count for _, count in to_sorted_rows(removed_counts_df)] == [
        0,
        0,
        200,
        200,
        0,
        0,
        0,
    ]


def test_empty_input(spark):
    assert remove_repeated_bytes(make_docs_df(spark, [])).collect() == []
