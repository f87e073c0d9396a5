"""Entry points that run the jobs against a directory of input tables.

Each writes its tables to a new working directory and returns results read from them. Functions
that accept a `location` write there instead, so the model or warehouse can be reused.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.dataset import Dataset
from reelmood.models.base import SHORT_MAX_LENGTH
from reelmood.models.store import load_model
from reelmood.operators.star import DerivedStarSchema, build_review_dimension
from reelmood.plans import feeds
from reelmood.plans.backfill import backfill, runs_table
from reelmood.plans.build import build_warehouse, train_and_build
from reelmood.plans.increment import ingest_delivery
from reelmood.plans.loading import load_staging, summarize_load, store_staging
from reelmood.plans.report import publish_report
from reelmood.plans.warehouse import ScoreTarget, Warehouse
from reelmood.quality import census
from reelmood.quality.gates import run_acceptance
from reelmood.runtime import run_concurrently, clone_session, new_work_folder
from reelmood.schemas import CLASS_COLUMN, FILM_FACTS, STAGING
from reelmood.sources.corpus import TRAINING_SOURCE
from reelmood.sources.landing import landed
from reelmood.sources.staging import StagingArea, StagingTable
from reelmood.sources.stored import Table

REPORT_DATE = datetime(2021, 2, 1)

YEARLY_CAST_BREAKDOWN = """
    SELECT year, review_sentiment_class,
           count(*) AS fact_rows,
           count(DISTINCT cast_id) AS cast_members,
           count(DISTINCT review_id) AS review_count
    FROM fact_cast_review_sentiments JOIN dim_dates USING (date_id)
    GROUP BY year, review_sentiment_class
"""


def warehouse_build(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Build the warehouse from the archives; return row counts, quality checks and the report."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "build")
    with landed(data.archives, list(STAGING)) as landing:
        return build_warehouse(
            spark,
            landing=landing,
            model_path=data.path("model_words"),
            warehouse_path=f"{work_dir}/warehouse",
            report_folder=f"{work_dir}/reports",
            as_of=as_of,
        )


def warehouse_increment(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return row counts and sentiment per table and year, before and after ingesting the feed."""
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark, location)
    write_staging = partial(store_staging, data, warehouse.staging)
    run_concurrently(
        spark,
        [write_staging, partial(warehouse.build_in_one_pass, data, data.word_model)],
    )
    snapshot_before = warehouse.star()
    ingest_delivery(
        spark, warehouse.path, data.path("feed_lines"), data.path("model_words")
    )
    return census.profile_growth(snapshot_before, warehouse.star())


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the star tables in the catalog and profile their columns from another session."""
    data = Dataset(spark, data_dir)
    database = database or f"reelmood_{uuid.uuid4().hex}"
    warehouse = _create_warehouse(spark, location, database)
    warehouse.refresh(data)
    warehouse.build(data, data.word_model)
    return census.profile_catalog(clone_session(spark), database)


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging tables from the downloaded archives and return archive and line counts."""
    staging_area = StagingArea(spark, new_work_folder(spark, "staging"))
    with landed(Dataset(spark, data_dir).archives, list(STAGING)) as landing:
        load_staging(landing, staging_area)
    return summarize_load(staging_area)


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the star schema twice and return table counts. The second refresh adds no rows."""
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.refresh(data)
    warehouse.refresh(data)
    return census.profile_tables(warehouse.star())


def classify_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both fact tables with the saved model and return their class distributions."""
    data = Dataset(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.refresh(data)
    warehouse.classify(data.word_model)
    return census.profile_facts_by_class(warehouse.star())


def warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a build interrupted after scoring one fact table, and profile the facts by year."""
    data = Dataset(spark, data_dir)
    interrupted = _create_warehouse(spark)
    run_id = "nightly"
    interrupted.refresh(data, run_id)
    interrupted.classify(
        data.word_model, targets=[ScoreTarget(FILM_FACTS)], run_id=run_id
    )

    restarted = Warehouse(spark, interrupted.path)
    restarted.build(data, data.word_model, run_id)
    return census.profile_facts_by_year(restarted.star())


def warehouse_acceptance(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the ten acceptance checks on a newly built and scored warehouse."""
    data = Dataset(spark, data_dir)
    return run_acceptance(data, _build_scored_warehouse(data).star(), strict)


def report_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Build a warehouse, then publish and return its report without running the quality gates."""
    star = _build_scored_warehouse(Dataset(spark, data_dir)).star()
    return publish_report(star, new_work_folder(spark, "reports"), as_of)


def query_warehouse(
    spark: SparkSession, data_dir: str, statement: str = YEARLY_CAST_BREAKDOWN
) -> DataFrame:
    """Build a warehouse and run an ad hoc SQL query against its star tables."""
    return _build_scored_warehouse(Dataset(spark, data_dir)).sql(statement)


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily midnight runs; return their film fact metrics and quality gate results."""
    data = Dataset(spark, data_dir)
    run_history = runs_table(spark, new_work_folder(spark, "daily-runs"))
    backfill(data.films, data.reviews, data.word_model, run_history)
    return run_history.read()


def apply_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily score batches to the film fact table, keeping the latest score per review."""
    data = Dataset(spark, data_dir)
    fact_table = Table(spark, new_work_folder(spark, "film-facts"))
    fact_table.replace(data.star.film_facts)
    reviews_with_text = data.reviews.filter(F.isnotnull("content"))
    daily_reviews = build_review_dimension(
        reviews_with_text.withColumn("day", F.to_date("fetched_at")), "day"
    )
    return feeds.apply_score_batches(
        fact_table, data.word_model.classify(daily_reviews), batch="day"
    )


def merge_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the review feed into the film fact table and return each row with its origin."""
    data = Dataset(spark, data_dir)
    fact_table, delivery = _store_and_load_feed(
        data, data.scored_star.film_facts, "reviews"
    )
    merged_facts = feeds.merge_reviews(
        fact_table, delivery, data.star.dim_films, data.word_model
    )
    return feeds.with_origin(merged_facts, delivery)


def merge_film_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the film feed into the film catalogue and return each row with its merge outcome."""
    data = Dataset(spark, data_dir)
    return feeds.merge_films(
        *_store_and_load_feed(data, feeds.build_film_catalogue(data.films), "films")
    )


def _create_warehouse(
    spark: SparkSession, location: str | None = None, database: str | None = None
) -> Warehouse:
    return Warehouse(spark, location or new_work_folder(spark, "warehouse"), database)


def _build_scored_warehouse(data: Dataset) -> Warehouse:
    warehouse = _create_warehouse(data.spark)
    warehouse.build_in_one_pass(data, data.word_model)
    return warehouse


def _store_and_load_feed(
    data: Dataset, target_df: DataFrame, source: str
) -> tuple[Table, StagingTable]:
    """Concurrently write `target_df` and stage the `source` feed, quarantining invalid lines."""
    spark = data.spark
    work_dir = new_work_folder(data.spark, "merge")
    target_table = Table(spark, f"{work_dir}/target")
    delivery = StagingTable(spark, f"{work_dir}/delivery", STAGING[source])
    lines = data.feed_lines.filter(F.col("source") == source)
    run_concurrently(
        spark, [lambda: target_table.replace(target_df), lambda: delivery.load(lines)]
    )
    return target_table, delivery
