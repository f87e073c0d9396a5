import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmood.llm.chosen_path import SIGNATURE_SIZE, Forest
from reelmood.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from reelmood.llm.queries import near_duplicate_groups
from reelmood.llm.shingles import ShingleSets
from tests.compare import assert_matches_sql, sort_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)


def test_query_matches_reference_sql(spark, small_dir):
    query = near_duplicate_groups
    assert_matches_sql(query(spark, small_dir), query, small_dir)


def test_edge_cases_match_brute_force(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_docs()), "kept", "component_id"
    )
    expected = brute_force.near_duplicate_groups(make_edge_case_docs(), 5, 80)
    assert to_sorted_rows(group_near_duplicates(docs_df)) == sort_rows(expected)


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 400).split()
    large_cluster = [
        apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(150)
    ] + [base_text] * 100
    chain = [" ".join(chain_words[start : start + 102]) for start in range(0, 290, 8)]
    templated = [
        f"{generate_text(3, 80)} {generate_text(100 + seed, 12)}" for seed in range(40)
    ]
    at_threshold = [generate_text(4, 102), generate_text(4, 87)]
    below_threshold = [generate_text(5, 102), generate_text(5, 86)]
    texts = large_cluster + chain + templated + at_threshold + below_threshold
    docs = [((i * 37) % 1009, text) for i, text in enumerate(texts)]

    settings = NearDedupSettings(
        shingle_words=3, min_percent=85, leaf_size=6, tile_size=16
    )
    expected = brute_force.near_duplicate_groups(docs, 3, 85)
    assert [kept for *_, kept in expected[-4:]].count(True) == 3
    assert to_sorted_rows(
        group_near_duplicates(make_docs_df(spark, docs), settings)
    ) == sort_rows(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = with_conflicting_columns(make_docs_df(spark, make_edge_case_docs()))
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(rows)
    expected_ids = [
        None,
        -8,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        10,
        13,
        13,
        14,
        15,
        16,
        17,
        18,
        2**62,
    ]
    assert sort_rows([row.doc_id] for row in rows) == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_empty_input(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.6, 0.99])
def test_forest_achieves_expected_recall_at_similarity_threshold(spark, recall):
    texts = [
        generate_text(pair_id, n_words)
        for pair_id in range(1000)
        for n_words in (50, 40)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(SIGNATURE_SIZE)
    signature_table = pa.table(
        {"vertex": range(len(texts)), "signature": [s.tobytes() for s in signatures]}
    )
    forest = Forest.reaching(recall, 0.8, n_sets=10**7, leaf_size=10**7)

    nodes_df = forest.first_nodes(spark.createDataFrame(signature_table))
    pair_counts_df = nodes_df.groupBy(
        "node", F.floor(F.col("vertex") / 2).alias("pair")
    ).count()
    actual_recall = (
        pair_counts_df.filter("count > 1").select("pair").distinct().count() / 1000
    )
    expected_recall = forest.recall(0.8, forest.first_depth)
    assert expected_recall >= recall
    assert abs(actual_recall - expected_recall) < 4 * np.sqrt(
        expected_recall * (1 - expected_recall) / 1000
    )
