"""Daily incremental load: append a delivery to the staging tables and the star schema.

The delta of a join is the new left rows joined to all right rows, plus the existing left rows
joined to the new right rows. Late-arriving films and people therefore match previously loaded
reviews and credits, and the result equals a full rebuild. Only delivered reviews are scored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.models.base import SentimentModel
from reelmood.models.store import load_model
from reelmood.operators import star
from reelmood.operators.frames import union_all
from reelmood.operators.joins import broadcast_if_small, semi_join, anti_join, skew_join
from reelmood.operators.star import StagingFrames
from reelmood.operators.updates import (
    max_prediction_per_key,
    max_score_per_key,
    with_scores,
)
from reelmood.plans.warehouse import Warehouse
from reelmood.runtime import run_concurrently, materialize, tidy_run
from reelmood.schemas import CAST_FACTS, CLASS_COLUMN, FILM_FACTS, STAGING
from reelmood.sources import records
from reelmood.sources.inputs import INPUT_SCHEMAS
from reelmood.sources.lines import read_lines
from reelmood.sources.stored import PendingWrite


def ingest_delivery(
    spark: SparkSession,
    warehouse_path: str,
    delivery_path: str,
    model_path: str,
    database: str | None = None,
) -> int:
    """Ingest a delivery's new files into a scored warehouse and return the number ingested.

    The delivery is either a `*.parquet` table of feed lines or a directory of extracted files with
    one subdirectory per source. Rejected lines go to the staging tables' quarantine.

    All tables are written first, then committed together with the ingested file names. Reruns are
    therefore idempotent, and an interrupted run either has no effect or is completed by the next.
    """
    model = load_model(spark, model_path)
    warehouse = Warehouse(spark, warehouse_path, database)
    ingestion_log = warehouse.staging.deliveries
    ingestion_log.publish_followers()
    with tidy_run(spark):
        lines = _read_delivery_lines(spark, delivery_path).filter(
            F.col("source").isin(*STAGING)
        )
        if ingestion_log.exists():
            lines = anti_join(lines, ingestion_log.read(), "file_name")
        new_files = materialize(lines.select("source", "file_name").distinct())
        if file_count := new_files.count():
            ingestion_log.draft_addition(new_files).publish(
                _prepare_incremental_writes(warehouse, lines, model)
            )
    warehouse.publish()
    return file_count


def _read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS["feed_lines"]).parquet(path)
    return read_lines(spark, path).withColumn(
        "source", F.substring_index("file_name", "/", 1)
    )


def _prepare_incremental_writes(
    warehouse: Warehouse, lines: DataFrame, model: SentimentModel
) -> list[PendingWrite]:
    spark = warehouse.spark
    staging_area = warehouse.staging

    def prepare_staging_write(source: str) -> PendingWrite:
        source_lines = lines.filter(F.col("source") == source).select(
            "file_name", "line_no", "line"
        )
        return staging_area.table(source).draft_addition(source_lines)

    staging_writes = run_concurrently(
        spark, (partial(prepare_staging_write, source) for source in STAGING)
    )
    incoming = StagingFrames(
        *map(records.accepted, map(PendingWrite.rows, staging_writes), STAGING.values())
    )
    reviews = star.build_review_dimension(incoming.reviews)
    dates = star.build_date_dimension(incoming.films)
    new_rows_by_table = {
        warehouse.table("dim_dates"): anti_join(
            dates, warehouse.star().dim_dates, "date_id"
        ),
        warehouse.table("dim_films"): star.build_film_dimension(incoming.films),
        warehouse.table("dim_reviews"): reviews,
        warehouse.table("dim_cast"): _build_new_cast_rows(staging_area, incoming),
        warehouse.scores(): max_prediction_per_key(model.predict(reviews)),
    }
    appends = run_concurrently(
        spark,
        (partial(table.draft_addition, df) for table, df in new_rows_by_table.items()),
    )
    return [
        *staging_writes,
        *appends,
        *_prepare_fact_writes(warehouse, *map(PendingWrite.rows, appends[1:])),
    ]


def _build_new_cast_rows(
    existing: star.StagingSource, incoming: star.StagingSource
) -> DataFrame:
    people = existing.people.unionByName(incoming.people)
    films = existing.films.unionByName(incoming.films)
    return union_all(
        [
            star.cast_dimension(incoming.credits, people, films),
            star.cast_dimension(
                semi_join(existing.credits, incoming.people, "nconst"),
                incoming.people,
                films,
            ),
            star.cast_dimension(existing.credits, existing.people, incoming.films),
        ]
    )


def _prepare_fact_writes(
    warehouse: Warehouse,
    new_films: DataFrame,
    new_reviews: DataFrame,
    new_cast: DataFrame,
    new_scores: DataFrame,
) -> list[PendingWrite]:
    """Prepare the fact table writes for new dimension rows.

    Existing facts are rewritten only if a new text increases the class of an existing review id.
    """
    existing = warehouse.star()
    existing_scores = warehouse.scores().read()
    facts_for_new_films = star.unscored_film_facts(
        new_films, existing.dim_reviews.unionByName(new_reviews)
    )
    unscored_facts = materialize(
        facts_for_new_films.union(
            star.unscored_film_facts(existing.dim_films, new_reviews)
        )
    )
    affected_ids = broadcast_if_small(
        union_all([unscored_facts, new_scores]).select("review_id").distinct()
    )
    previous_scores = materialize(
        max_score_per_key(skew_join(existing_scores, affected_ids, "review_id", "semi"))
    )
    film_facts = materialize(
        with_scores(
            unscored_facts, max_score_per_key(union_all([previous_scores, new_scores]))
        )
    )

    rescored = new_scores.join(
        previous_scores.withColumnRenamed(CLASS_COLUMN, "earlier"), "review_id"
    )
    increased_scores = materialize(
        rescored.filter(F.col(CLASS_COLUMN) > F.col("earlier"))
    )
    film_facts_with_new_cast = with_scores(
        semi_join(existing.film_facts, new_cast, "film_id"), increased_scores
    )
    facts_for_new_cast = star.cast_facts(
        new_cast, materialize(film_facts_with_new_cast)
    )
    cast_facts = facts_for_new_cast.union(
        star.cast_facts(existing.dim_cast.unionByName(new_cast), film_facts)
    )
    append_only = increased_scores.isEmpty()

    def prepare_write(table_name: str, new_facts: DataFrame) -> PendingWrite:
        table = warehouse.table(table_name)
        if append_only:
            return table.draft_addition(new_facts)
        return table.draft_replacement(
            with_scores(table.read(), increased_scores).unionByName(new_facts)
        )

    tasks = [
        partial(prepare_write, FILM_FACTS, film_facts),
        partial(prepare_write, CAST_FACTS, cast_facts),
    ]
    return run_concurrently(warehouse.spark, tasks)
