"""Predefined audit queries for the star schema built from a directory of input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmood.dataset import Dataset
from reelmood.operators.history import latest_fetches
from reelmood.operators.star import StagingFrames, StarSchema
from reelmood.plans.warehouse import Warehouse
from reelmood.quality import (
    comparison,
    constraints,
    coverage,
    credits,
    gates,
    reconciliation,
)
from reelmood.runtime import run_concurrently, materialize, new_work_folder
from reelmood.schemas import STAGING
from reelmood.sources import records


def check_no_missing_ids(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the two pre-report quality gates on the stored facts."""
    return gates.run_gates(_build_stored_star(Dataset(spark, data_dir)), strict)


def uncovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed films, reviews and reviewed cast members missing from the stored facts."""
    return coverage.find_uncovered_rows(_build_stored_star(Dataset(spark, data_dir)))


def missing_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged (film, review) pairs missing from the film fact table."""
    star = Dataset(spark, data_dir).star
    keys = ["film_id", "review_id"]
    return coverage.find_missing_keys(
        star.dim_reviews.select(keys), star.film_facts.select(keys)
    )


def compare_warehouses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return keys in a full-history warehouse missing from one built from the latest fetches."""
    data = Dataset(spark, data_dir)
    films, reviews = map(latest_fetches, (data.films, data.reviews))
    latest = StagingFrames(films, reviews, data.credits, data.people)
    source, target = (
        Warehouse(spark, new_work_folder(spark, side)) for side in ("source", "target")
    )
    run_concurrently(
        spark, [partial(source.refresh, data), partial(target.refresh, latest)]
    )
    return comparison.find_missing_star_keys(spark, source.path, target.path, strict)


def stale_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs the facts would be missing if only the dimensions ingested the feed."""
    data = Dataset(spark, data_dir)

    def append_feed(source: str) -> DataFrame:
        feed_df = records.accepted(
            records.parse_feed(data.feed_lines, source), STAGING[source]
        )
        return data.read(source).select(feed_df.columns).union(materialize(feed_df))

    updated_dfs = run_concurrently(
        spark, (partial(append_feed, source) for source in StagingFrames._fields)
    )
    return coverage.find_stale_ids(StagingFrames(*updated_dfs), data.star)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile six row counts between the sources and the star schema."""
    data = Dataset(spark, data_dir)
    return reconciliation.reconcile(data, data.star)


def check_class_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the sentiment classes in the scored facts are exactly -1 and 1."""
    star = Dataset(spark, data_dir).scored_star
    return constraints.check_class_domain(star.film_facts, star.cast_fact_classes)


def observed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sentiment classes across both scored fact tables."""
    star = Dataset(spark, data_dir).scored_star
    return constraints.get_distinct_classes(star.film_facts, star.cast_fact_classes)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the six star schema tables for duplicate primary keys."""
    return constraints.check_primary_keys(Dataset(spark, data_dir).star.tables())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema for rows with orphaned foreign keys."""
    return constraints.check_foreign_keys(Dataset(spark, data_dir).star.tables())


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every star schema column for NOT NULL and maximum length violations."""
    return constraints.check_columns(Dataset(spark, data_dir).star.tables())


def check_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every column of the four staging tables for nulls and maximum length violations."""
    data = Dataset(spark, data_dir)
    return constraints.check_columns(
        {source: data.read(source) for source in STAGING}, STAGING
    )


def credit_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credits included in the cast dimension and those excluded for each reason."""
    data = Dataset(spark, data_dir)
    return credits.count_outcomes(
        credits.classify_credit_matches(data.credits, data.people, data.films)
    )


def _build_stored_star(data: Dataset) -> StarSchema:
    warehouse = Warehouse(data.spark, new_work_folder(data.spark, "warehouse"))
    warehouse.refresh(data)
    return warehouse.star()
