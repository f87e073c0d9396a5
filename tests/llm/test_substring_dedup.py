import numpy as np
import pyarrow as pa
import pytest

from reelmood.llm.queries import repeated_passage_removal
from reelmood.llm.substring_dedup import estimated_repeated, remove_repeated_passages
from tests.compare import assert_matches_sql, sort_rows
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
        (r.doc_id, r.n_words, r.n_removed, r.removed_spans, brute_force.words(r.text))
        for r in rows
    )


def test_query_matches_reference_sql(spark, small_dir):
    query = repeated_passage_removal
    assert_matches_sql(query(spark, small_dir), query, small_dir)


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 30_000}, {"sketch_depth": 1, "counters_per_window": 0.001}],
    ids=["one block", "many blocks", "overfull sketch"],
)
def test_edge_cases_match_brute_force(spark, options):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_docs()), "n_words", "N_Removed"
    )
    rows = remove_repeated_passages(docs_df, **options).collect()
    assert summarize_rows(rows) == sort_rows(
        brute_force.without_repeated_passages(make_edge_case_docs(), 13)
    )
    assert_conflicting_columns_preserved(rows)
    assert {(row.doc_id, row.text) for row in rows if not row.n_removed} <= set(
        make_edge_case_docs()
    )


def test_duplicate_heavy_input_matches_brute_force(spark):
    docs = make_duplicate_heavy_docs()
    rows = remove_repeated_passages(
        with_conflicting_columns(make_docs_df(spark, docs)), block_bytes=16_000
    ).collect()
    assert summarize_rows(rows) == sort_rows(
        brute_force.without_repeated_passages(docs, 13)
    )
    assert_conflicting_columns_preserved(rows)


def test_shared_passage_is_kept_only_in_first_document(spark):
    docs = [(i, f"start{i}\n\n{generate_text(0, 5)}  end{i}\n") for i in range(300)]
    rows = remove_repeated_passages(
        make_docs_df(spark, docs), window=5, block_bytes=8000
    ).collect()
    expected = [docs[0], *((i, f"start{i}\n\nend{i}\n") for i in range(1, 300))]
    assert sorted((row.doc_id, row.text) for row in rows) == expected


def test_texts_are_shuffled_once(spark):
    result_df = remove_repeated_passages(
        make_docs_df(spark, make_edge_case_docs()[:9]), block_bytes=1000
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("LocalTableScan") == 1
    assert "ENSURE_REQUIREMENTS" not in plan


def test_preserves_passthrough_columns_of_any_type(spark):
    passthrough_exprs = [
        "timestamp'2021-01-02 03:04:05'",
        "timestamp_ntz'2021-01-02 03:04:05'",
        "1.50",
        "NULL",
        "map('a', array(1))",
        "named_struct('a', 1, 'b', array('c'))",
    ]
    docs_df = make_docs_df(spark, make_edge_case_docs()[:5]).selectExpr(
        "*", *passthrough_exprs
    )
    rows = remove_repeated_passages(docs_df).collect()
    assert sorted(row[: len(docs_df.columns)] for row in rows) == list(
        map(tuple, docs_df.collect())
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


def test_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = (
        np.random.default_rng(0).choice(2**31, 100_000, replace=False).astype(np.int32)
    )
    candidate_mask = np.asarray(
        estimated_repeated(pa.array(np.append(hashes, hashes[:500])), 3, 1 / 3)
    )
    assert candidate_mask[:500].all() and candidate_mask[-500:].all()
    assert candidate_mask[500:-500].mean() < 0.04
