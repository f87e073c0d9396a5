"""Tests that data quality checks pass on a valid star schema and detect injected errors."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reelmood.dataset import Dataset
from reelmood.errors import QualityError
from reelmood.operators.star import StagingFrames
from reelmood.plans.warehouse import Warehouse
from reelmood.quality import constraints, coverage, gates, queries
from reelmood.schemas import CLASS_COLUMN, STAGING
from tests import brute_force
from tests.compare import sort_rows, to_sorted_rows


@pytest.fixture(scope="module")
def staging(spark, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    films = dataset.films.filter("id <= 2")
    reviews = dataset.reviews.filter("movie_id <= 2")
    return StagingFrames(films, reviews, dataset.credits, dataset.people)


@pytest.fixture(scope="module")
def star(spark, staging, tiny_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("sound")))
    warehouse.build(staging, Dataset(spark, tiny_dir).word_model)
    return warehouse.star()


@pytest.fixture
def damaged(star):
    """Return the star schema without film 2's facts, the only ones classified as negative."""
    return replace(
        star,
        film_facts=star.film_facts.filter("film_id <> '2'"),
        cast_facts=star.cast_facts.filter("cast_id <> 'nm3'"),
    )


def collect_failures(results_df):
    return to_sorted_rows(results_df.filter("NOT passed").drop("passed"))


def test_valid_star_schema_passes_all_checks(staging, star):
    assert gates.run_gates(star, strict=True).count() == 2
    assert gates.run_acceptance(staging, star, strict=True).count() == 10
    for check in ("check_primary_keys", "check_foreign_keys", "check_columns"):
        gates.require_passed(getattr(constraints, check)(star.tables()))


def test_quality_gates_count_and_report_missing_ids(damaged):
    failures = collect_failures(gates.run_gates(damaged))
    assert failures == [("cast_in_cast_fact", 3, 1), ("reviews_in_film_fact", 6, 4)]
    with pytest.raises(QualityError, match=r"misses 4 ids: \['r3', 'r4', 'r5', 'r6'\]"):
        gates.run_gates(damaged, strict=True)


def test_uncovered_keys_are_listed_once_per_missing_fact(damaged):
    missing_reviews = [("reviews", f"r{i}") for i in range(3, 7)]
    expected = [("cast", "nm3")] * 4 + [("films", "2")] * 4 + missing_reviews
    assert to_sorted_rows(coverage.find_uncovered_rows(damaged)) == expected


def test_missing_cast_facts_for_hot_key_are_counted_and_listed_across_partitions(
    spark, star
):
    def make_single_film_df(count, key):
        ids_df = spark.range(0, count, 1, 1)
        return ids_df.selectExpr(
            "string(1 + id % 1) AS film_id", f"string(id) AS {key}"
        )

    skewed_star = replace(
        star,
        dim_reviews=make_single_film_df(20_000, "review_id"),
        dim_cast=make_single_film_df(1000, "cast_id"),
        cast_facts=star.cast_facts.limit(0),
    )
    counts = dict(to_sorted_rows(coverage.count_uncovered_rows(skewed_star)))
    assert counts == {"films": 0, "reviews": 20_000, "cast": 20_000_000}
    uncovered_df = coverage.find_uncovered_rows(skewed_star).filter("kind = 'cast'")
    partition_counts = [
        n
        for _, n in to_sorted_rows(uncovered_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_counts) == counts["cast"] and len(partition_counts) > 1


def test_acceptance_reports_all_failed_checks(staging, damaged):
    assert dict(collect_failures(gates.run_acceptance(staging, damaged))) == {
        "count_film_facts": 4,
        "count_cast_facts": 4,
        "covered_films": 4,
        "covered_reviews": 4,
        "covered_cast": 4,
        "class_domain": 1,
    }
    with pytest.raises(QualityError, match="class_domain"):
        gates.run_acceptance(staging, damaged, strict=True)


def test_missing_dimension_rows_fail_row_count_and_foreign_key_checks(staging, star):
    invalid_star = replace(
        star,
        dim_dates=star.dim_dates.limit(0),
        dim_cast=star.dim_cast.filter("cast_id <> 'nm1'"),
    )
    assert dict(collect_failures(gates.run_acceptance(staging, invalid_star))) == {
        "count_dates": 1,
        "count_cast": 1,
        "count_cast_facts": 2,
    }
    assert collect_failures(constraints.check_foreign_keys(invalid_star.tables())) == [
        ("dim_films", "date_id", "dim_dates", 2, 2, 1),
        ("fact_cast_review_sentiments", "cast_id", "dim_cast", 8, 2, 1),
        ("fact_cast_review_sentiments", "date_id", "dim_dates", 8, 8, 1),
        ("fact_film_review_sentiments", "date_id", "dim_dates", 6, 6, 1),
    ]


def test_unscored_and_null_classes_fail_domain_check(star):
    invalid_df = star.film_facts.withColumn(
        CLASS_COLUMN, F.when(F.col(CLASS_COLUMN) == 1, 0)
    )
    failures = collect_failures(
        constraints.check_class_domain(invalid_df, star.cast_facts)
    )
    assert failures == [(None, True, False), (0, True, False)]


def test_find_missing_keys_uses_null_safe_equality_on_all_columns(spark):
    expected = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b"), (None, None)], ["x", "y"]
    )
    actual = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, None)], ["other", "names"]
    )
    assert to_sorted_rows(coverage.find_missing_keys(expected, actual)) == [(1, "b")]


def test_staging_column_widths_are_measured_in_bytes(spark, data_dir):
    expected = []
    for name, spec in STAGING.items():
        rows = brute_force.table(data_dir, name)
        for column in spec.columns:
            values = [row[column] for row in rows]
            byte_lengths = [
                len(value.encode()) for value in values if isinstance(value, str)
            ]
            overflows = sum(length > spec.widths[column] for length in byte_lengths)
            max_bytes = max(byte_lengths, default=None)
            expected.append(
                (name, column, values.count(None), overflows, max_bytes, not overflows)
            )
    assert to_sorted_rows(queries.check_staging_columns(spark, data_dir)) == sort_rows(
        expected
    )
