from reelmood.llm.quality import METRICS, QualityThresholds, apply_quality_rules
from reelmood.llm.queries import quality_verdicts
from tests.compare import sort_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)


def assert_quality_measures_match(rows, docs) -> None:
    actual = sort_rows(
        [row[name] for name in ("doc_id", *METRICS, "base_failed")] for row in rows
    )
    assert actual == sort_rows(
        (doc[0], *brute_force.quality_measures(doc[1])) for doc in docs
    )
    assert all(row.kept == (not row.base_failed and not row.depleted) for row in rows)


def test_query_matches_brute_force(spark, small_dir):
    rows = quality_verdicts(spark, small_dir).collect()
    assert_quality_measures_match(
        rows, brute_force.table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert any(row.n_boilerplate_lines for row in rows)


def test_edge_cases_match_brute_force(spark):
    docs = [
        (*doc, None) for doc in [*make_edge_case_docs(), (30, "a\n\na\n \n \na \na")]
    ]
    rows = apply_quality_rules(
        with_conflicting_columns(make_docs_df(spark, docs), "kept", "n_words")
    ).collect()
    assert_quality_measures_match(rows, docs)
    assert sort_rows((row.doc_id, row.text, row.source) for row in rows) == sort_rows(
        docs
    )
    assert_conflicting_columns_preserved(rows)


def test_boilerplate_is_detected_per_host(spark):
    boilerplate = generate_text(1000, 60)
    duplicate_text = generate_text(1001, 60)
    docs = [
        *(
            (i, f"{generate_text(i, 70)}\n(c)  {2000 + i} Site\n{boilerplate}", "a")
            for i in range(5)
        ),
        (5, f"{generate_text(5, 20)}\n{boilerplate}\n (C) 1 site", "a"),
        (5, f"{generate_text(5, 20)}\n{boilerplate}\n (C) 1 site", "a"),
        *(
            (
                i,
                f"{generate_text(i, 20)}\n{boilerplate}\n{generate_text(i + 50, 9)}",
                "b",
            )
            for i in range(6, 10)
        ),
        *((i, duplicate_text, "b") for i in range(10, 30)),
        *((i, f"menu\n{generate_text(i, 60)}", None) for i in range(30, 35)),
    ]
    rows = apply_quality_rules(make_docs_df(spark, docs)).collect()
    assert sorted((r.doc_id, r.text, r.n_boilerplate_lines, r.kept) for r in rows) == [
        *((i, generate_text(i, 70), 2, True) for i in range(5)),
        *[(5, generate_text(5, 20), 2, False)] * 2,
        *((doc_id, text, 0, True) for doc_id, text, host in docs if host == "b"),
        *((i, generate_text(i, 60), 1, True) for i in range(30, 35)),
    ]


def test_boilerplate_must_exceed_max_line_share_on_large_hosts(spark):
    docs = [
        (i, generate_text(i, 5) + "\nrare" * (i < 10) + "\ncommon" * (i < 11), "a")
        for i in range(100)
    ]
    cleaned_df = apply_quality_rules(
        make_docs_df(spark, docs), limits=QualityThresholds(max_line_share=0.1)
    )
    assert (
        cleaned_df.filter("doc_id = 0").first().text == f"{generate_text(0, 5)}\nrare"
    )


def test_empty_input(spark):
    assert apply_quality_rules(make_docs_df(spark, [], n_columns=3)).collect() == []
