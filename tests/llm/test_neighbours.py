import math

import numpy as np

from reelmood.llm.neighbours import build_index, recall, search_index
from reelmood.llm.queries import nearest_neighbours
from reelmood.llm.vantage_tree import KnnSearch, Vectors, arrange
from reelmood.runtime import materialize
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, queries, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries):
        candidates = (
            row for row in vectors if row[0] != query_id and len(row[1]) == len(query)
        )
        squared_distances = [
            (sum((a - b) ** 2 for a, b in zip(query, v, strict=True)), i)
            for i, v in candidates
        ]
        top_k = enumerate(sorted(squared_distances)[:k], 1)
        neighbours += [
            (query_id, rank, vec_id, math.sqrt(squared_distance))
            for rank, (squared_distance, vec_id) in top_k
        ]
    return neighbours


def test_query_has_high_recall_against_brute_force(spark, large_dir):
    vectors = brute_force.table_rows(large_dir, "embeddings", "vec_id", "embedding")
    actual_df = nearest_neighbours(spark, large_dir)
    expected = brute_force_neighbours(
        vectors, [row for row in vectors if row[0] % 100 == 0], 10
    )
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(actual_df, spark.createDataFrame(expected, actual_df.schema)) >= 0.99


def test_unrelaxed_search_is_exact_with_ties_duplicates_and_invalid_vectors(spark):
    grid = [(i, [1.0 + i % 25, 1.0 + i // 25]) for i in range(600)]
    duplicates = [(i, [3.0, 3.0]) for i in range(600, 900)]
    mixed_dim_rows = [(1000, [1.0] * 3), (1001, [2.0] * 3), (1020, [1.0])]
    valid_rows = [*grid, *duplicates, grid[1], grid[20], *mixed_dim_rows]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 1.0]),
        *((2000 + 20 * i, v) for i, v in enumerate(invalid_vectors)),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "rank", "score", "dims"
    )

    index_df = materialize(build_index(vectors_df, values_per_shard=700))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual_df = search_index(
        index_df, queries_df, k=7, relaxation=1, values_per_block=50
    )
    queries = dict(row for row in valid_rows if row[0] % 20 == 0).items()
    assert_rows_equal(
        to_sorted_rows(actual_df), brute_force_neighbours(valid_rows, queries, 7)
    )


def test_duplicate_rows_are_indexed_once_and_repeated_in_top_k(spark):
    unique_rows = [(i, [1.0 + i, 2.0]) for i in range(100)]
    rows = unique_rows + [unique_rows[3]] * 200 + [unique_rows[41]] * 2
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    index_df = materialize(build_index(vectors_df))
    assert index_df.count() == len(unique_rows)
    actual_df = search_index(
        index_df, vectors_df.filter("vec_id % 20 = 0"), k=7, relaxation=1
    )
    assert_rows_equal(
        to_sorted_rows(actual_df), brute_force_neighbours(rows, unique_rows[::20], 7)
    )


def test_higher_relaxation_prunes_more_with_bounded_error():
    values = np.random.default_rng(0).normal(size=(20_000, 6))
    order, radii = arrange(values)
    tree = Vectors(order, values[order])
    queries = Vectors(np.arange(50), values[:50])
    true_distances = np.sort(np.linalg.norm(values[:50, None] - values, axis=2))[
        :, 1:11
    ].ravel()

    exact, relaxed = (
        KnnSearch(tree, radii, queries, 10, relaxation) for relaxation in (1, 2)
    )
    np.testing.assert_allclose(exact.run()[2], true_distances)
    distances = relaxed.run()[2]
    assert (distances <= 2 * true_distances).all() and np.isin(
        distances.round(9), true_distances.round(9)
    ).mean() > 0.9
    assert relaxed.compared < 0.6 * exact.compared < 0.2 * 50 * len(values)


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert search_index(build_index(empty_df), empty_df).collect() == []
