"""Tests that verify the semantics of the SQL definitions against hand-calculated results."""

import pytest

from reelmood.dataset import Dataset
from reelmood.operators import distribution, queries, rankings, sentiment
from reelmood.operators.updates import max_score_per_key, with_scores
from tests.compare import to_sorted_rows


def make_totals_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "sentiment long")


def test_star_schema_row_counts(spark, tiny_dir):
    tables = Dataset(spark, tiny_dir).scored_star.tables()
    assert [df.count() for df in tables.values()] == [3, 4, 4, 8, 7, 9]


def test_films_are_grouped_by_title_and_score_is_not_clamped(spark, tiny_dir):
    actual = to_sorted_rows(queries.film_sentiment_by_title(spark, tiny_dir))
    assert actual == [("Alpha", 3, 5.0), ("Beta", -4, -0.83)]


def test_credit_fanout_inflates_totals_by_name_but_not_by_id(spark, tiny_dir):
    by_name = to_sorted_rows(queries.cast_sentiment_by_name(spark, tiny_dir))
    assert by_name == [("Ash", 6, 5.0), ("Bo", 2, 3.33), ("Cy", -4, 0.83)]
    by_id = to_sorted_rows(
        queries.cast_sentiment_by_id(spark, tiny_dir).select("cast_id", "sentiment")
    )
    assert by_id == [("nm1", 3), ("nm2", 2), ("nm3", -4)]


def test_year_sentiment_groups_by_release_year(spark, tiny_dir):
    assert to_sorted_rows(queries.year_sentiment(spark, tiny_dir)) == [
        (2019, -2),
        (2020, 1),
    ]


@pytest.mark.parametrize(
    "scores",
    [
        {0: 0.0, -3: 0.0},
        {-1: 5.0, -2: 7.5},
        {4: 5.0, 1: 3.12, 3: 4.38, -5: -0.62},
        {10**15: 5.0, 25 * 10**13 + 1: 3.13},
    ],
    ids=["zero best", "negative best", "halves to even", "just over a half"],
)
def test_normalized_scores(spark, scores):
    assert (
        dict(
            to_sorted_rows(
                sentiment.with_normalized_sentiment(make_totals_df(spark, *scores))
            )
        )
        == scores
    )


def test_normalization_scale_is_configurable(spark):
    normalized_df = sentiment.with_normalized_sentiment(
        make_totals_df(spark, 4, 1), scale=50
    )
    assert to_sorted_rows(normalized_df) == [(1, 62.5), (4, 100)]


def test_rankings_break_ties_by_code_point_with_nulls_last(spark):
    labels = ["B", "a", "Ａ", "🎬", None]
    df = spark.createDataFrame(
        [(label, 1) for label in labels[::-1]], ["title", "sentiment"]
    )
    for rank_fn in (rankings.best, rankings.worst):
        assert [row[1] for row in to_sorted_rows(rank_fn(df, "title"))] == labels


def test_quartiles_use_linear_interpolation(spark):
    stats = distribution.describe(make_totals_df(spark, 1, 2, 3, 10)).first()
    assert tuple(stats) == pytest.approx(
        (4, 4.0, (50 / 3) ** 0.5, 1, 1.75, 2.5, 4.75, 10)
    )


def test_stddev_is_numerically_stable_for_large_totals(spark):
    stats = distribution.describe(
        make_totals_df(spark, *(10**12 + n for n in (0, 1, 2)))
    ).first()
    assert stats["stddev"] == 1.0


def test_density_at_a_known_point(spark):
    density_df = distribution.density(make_totals_df(spark, 1, 2, 3, 10), points=37)
    assert density_df.filter("sentiment = 2").first()["density"] == pytest.approx(
        0.075428, abs=1e-6
    )


@pytest.mark.parametrize("values", [(), (3,), (3, 3)])
def test_density_is_empty_with_fewer_than_two_distinct_totals(spark, values):
    assert distribution.density(make_totals_df(spark, *values)).isEmpty()


def test_keyed_update_does_not_add_or_drop_rows(spark):
    facts = spark.createDataFrame(
        [("a", 0), ("a", 0), ("b", -1), (None, 0)], "k string, v int"
    )
    scores = spark.createDataFrame(
        [("a", -1), ("a", 1), ("z", 1), (None, 1)], "k string, v int"
    )
    updated_df = with_scores(facts, max_score_per_key(scores, "k", "v"), "k", "v")
    assert to_sorted_rows(updated_df) == [(None, 0), ("a", 1), ("a", 1), ("b", -1)]
