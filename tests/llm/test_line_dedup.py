import pytest

from reelmood.llm.line_dedup import LineHashStore, remove_common_lines
from reelmood.llm.lines import hashed_lines, trimmed_and_lowered
from reelmood.llm.queries import common_line_removal
from tests.compare import assert_matches_sql, sort_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    with_conflicting_columns,
)


def batch(batch_id: int) -> list[tuple]:
    """Build a batch whose lines reach a document frequency of 3 after 1, 2 or 3 batches, or never."""
    first_id = 3 * batch_id
    return [
        (first_id, f"Everywhere\nslowly\npair {batch_id // 2}"),
        (first_id + 1, f"own {batch_id}\n everywhere\r\npair {batch_id // 2}\n"),
        (first_id + 2, f"EVERYWHERE\nown {batch_id}\nown {batch_id}"),
    ]


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        common_line_removal(spark, small_dir), common_line_removal, small_dir
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_edge_cases_match_brute_force(spark, batches):
    many_lines = "\n".join(f"line {i}\none" for i in range(30_000))
    docs = [
        *make_edge_case_docs(),
        (30, many_lines),
        (31, "É\n\n"),
        (32, "é\n\n"),
        (33, "x"),
        (33, "x\ny"),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, docs), "n_lines")
    rows = remove_common_lines(
        docs_df, min_docs=2, batches=batches, runs_per_level=2
    ).collect()
    actual = sort_rows(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows
    )
    assert actual == sort_rows(brute_force.without_common_lines(docs, 2))
    assert_conflicting_columns_preserved(rows)


def test_incremental_dedup_uses_history_across_restarts_and_compactions(
    spark, tmp_path
):
    def open_store() -> LineHashStore:
        return LineHashStore(
            spark, str(tmp_path), min_docs=3, runs_per_level=2, buckets=2
        )

    (tmp_path / "level0-batches0to0-buckets2-interrupted").mkdir()
    seen_docs = []
    for batch_id in [0, 0, 1, 2, 3, 4]:
        seen_docs += batch(batch_id)
        cleaned_df = open_store().add(make_docs_df(spark, batch(batch_id)), batch_id)
        assert to_sorted_rows(cleaned_df) == brute_force.without_common_lines(
            batch(batch_id), 3, seen_docs
        )
    assert [(run.level, run.first, run.last) for run in open_store().runs()] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert spark.read.parquet(str(tmp_path / open_store().runs()[-1].name)).count() == 2

    reprocessed_df = open_store().clean(make_docs_df(spark, batch(0)))
    assert to_sorted_rows(reprocessed_df) == brute_force.without_common_lines(
        batch(0), 3, seen_docs
    )


def test_history_is_merged_without_a_shuffle(spark, tmp_path):
    store = LineHashStore(spark, str(tmp_path), buckets=3)
    lines_df = hashed_lines(make_docs_df(spark, batch(0)), trimmed_and_lowered)
    store.add_lines(lines_df, 0)
    plan = (
        store.common_lines(lines_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    (scan_index,) = (i for i, node in enumerate(plan) if "FileScan" in node)
    assert "Bucketed: true" in plan[scan_index]
    assert "Sort" in next(
        node for node in plan[scan_index::-1] if "Sort " in node or "Exchange" in node
    )


def test_empty_input(spark):
    assert (
        remove_common_lines(
            make_docs_df(spark, []), batches=2, runs_per_level=2
        ).collect()
        == []
    )
