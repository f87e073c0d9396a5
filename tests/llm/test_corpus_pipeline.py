import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmood.llm.queries import read_documents
from reelmood.runtime import materialize
from tests.compare import sort_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)


def sorted_doc_texts(rows) -> list[tuple]:
    return sort_rows((row.doc_id, row.text) for row in rows)


@pytest.mark.filterwarnings("ignore::reelmood.errors.NotConvergedWarning")
def test_each_stage_processes_previous_stage_output(spark):
    docs = [(*doc, None, None) for doc in make_edge_case_docs()]
    docs += [
        (i, f"{generate_text(i, 60)}\nwidespread", f"site{i % 6}", "en")
        for i in range(100, 112)
    ]
    docs += [
        (i, f"site menu\n{generate_text(i, 60)}", "portal", "fr")
        for i in range(200, 206)
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, docs), "kept", "topic", "n_lines"
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    quality_filtered, line_deduped, near_deduped, mixed, packed = stage_outputs

    passing_docs = [
        doc
        for doc in make_edge_case_docs()
        if not brute_force.quality_measures(doc[1])[-1]
    ]
    passing_docs += [
        (i, f"{generate_text(i, 60)}\nwidespread") for i in range(100, 112)
    ]
    assert sorted_doc_texts(quality_filtered) == sort_rows(
        passing_docs + [(i, generate_text(i, 60)) for i in range(200, 206)]
    )
    cleaned_docs = sort_rows(
        row[:2]
        for row in brute_force.without_common_lines(
            sorted_doc_texts(quality_filtered), 10
        )
    )
    assert sorted_doc_texts(line_deduped) == cleaned_docs
    groups = brute_force.near_duplicate_groups(cleaned_docs, 5, 80)
    canonical_docs = {
        doc for doc, (*_, kept) in zip(cleaned_docs, groups, strict=True) if kept
    }
    assert sorted_doc_texts(near_deduped) == sort_rows(canonical_docs)
    assert set() < set(sorted_doc_texts(mixed)) <= set(sorted_doc_texts(near_deduped))
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}
    assert all(
        row.n_chars == len(row.text) and row.kept == row.topic == "mine"
        for row in mixed
    )
    assert_conflicting_columns_preserved(mixed)


@pytest.mark.filterwarnings("ignore::reelmood.errors.NotConvergedWarning")
def test_downstream_stages_accept_unfiltered_input(spark):
    boilerplate_docs = [(doc_id, "the same line\n") for doc_id in range(100, 110)]
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark,
            [(*doc, None, None) for doc in make_edge_case_docs() + boilerplate_docs],
        ),
        "kept",
    )
    line_deduped, near_deduped, mixed, packed = (
        stage(spark, docs_df, "").collect() for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert sorted_doc_texts(line_deduped) == sort_rows(make_edge_case_docs())
    assert {(1, None), (2, ""), (None, None), boilerplate_docs[0]} < set(
        sorted_doc_texts(near_deduped)
    )
    assert boilerplate_docs[1] not in sorted_doc_texts(near_deduped)
    assert (
        set()
        < set(sorted_doc_texts(mixed))
        < set(make_edge_case_docs() + boilerplate_docs)
    )
    assert {row.doc_id for row in packed if row.batch_id is None} == {1, 2, None}


def test_run_packs_deduplicated_subset_of_corpus(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir)
    kept_rows = (
        read_documents(spark, small_dir)
        .join(packed_df, "doc_id", "left_semi")
        .collect()
    )
    assert 400 < len(kept_rows) == len({row.text for row in kept_rows}) < 750
    assert packed_df.filter(F.isnull("batch_id")).count() < 10


def test_empty_input(spark, tmp_path):
    make_docs_df(spark, [], n_columns=4).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
