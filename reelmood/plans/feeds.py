"""Incrementally merge a delivery of raw lines into stored tables without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.models.base import SentimentModel
from reelmood.operators import star
from reelmood.operators.frames import latest_per_key
from reelmood.operators.joins import skew_join
from reelmood.operators.updates import (
    get_latest_scores,
    replace_by_key,
    upsert_with_outcomes,
    with_scores,
)
from reelmood.sources.staging import StagingTable
from reelmood.sources.stored import Table

# Sort order for deduplication: the last record for each id is kept.
DELIVERY_ORDER = ("landed_at", "file_name", "line_no")


def apply_score_batches(fact_table: Table, scores: DataFrame, batch: str) -> DataFrame:
    """Update stored facts with the latest score per review id, ordered by the `batch` column.

    Scores are deduplicated across batches first, so the table is rewritten only once.
    """
    return fact_table.replace(
        with_scores(fact_table.read(), get_latest_scores(scores, batch))
    )


def merge_reviews(
    fact_table: Table,
    delivery: StagingTable,
    dim_films: DataFrame,
    model: SentimentModel,
) -> DataFrame:
    """Replace the film facts for each review id in the delivery, scoring only those reviews."""
    reviews = _extract_delivered_reviews(delivery)
    latest_scores = latest_per_key(model.classify(reviews), "review_id", DELIVERY_ORDER)
    new_facts = star.film_facts(dim_films, latest_scores)
    return fact_table.replace(
        replace_by_key(fact_table.read(), reviews, new_facts, "review_id")
    )


def with_origin(merged_facts: DataFrame, delivery: StagingTable) -> DataFrame:
    """Add an `origin` column: 'feed' for facts from `delivery`, otherwise 'stored'."""
    feed_ids = (
        _extract_delivered_reviews(delivery)
        .select("review_id", F.lit("feed").alias("origin"))
        .distinct()
    )
    labelled_facts = skew_join(merged_facts, feed_ids, "review_id", "left").fillna(
        "stored", "origin"
    )
    return labelled_facts.select(*merged_facts.columns, "origin")


def build_film_catalogue(films: DataFrame) -> DataFrame:
    """Return the most recently fetched title and release date for each film id."""
    return _get_latest_films(films, ["fetched_at", "release_date", "title"])


def merge_films(catalogue: Table, delivery: StagingTable) -> DataFrame:
    """Upsert the delivered films, recording each row's merge result in `outcome`."""
    updates_df = _get_latest_films(delivery.rows(*DELIVERY_ORDER), list(DELIVERY_ORDER))
    existing_df = catalogue.read().select(updates_df.columns)
    return catalogue.replace(upsert_with_outcomes(existing_df, updates_df, "movie_id"))


def _extract_delivered_reviews(delivery: StagingTable) -> DataFrame:
    valid_df = delivery.rows(*DELIVERY_ORDER).filter(F.col("id").isNotNull())
    return star.build_review_dimension(valid_df, *DELIVERY_ORDER)


def _get_latest_films(films: DataFrame, order_cols: list[str]) -> DataFrame:
    required_cols = dict.fromkeys(["id", "title", "release_date", *order_cols])
    latest_df = latest_per_key(
        films.filter(F.col("id").isNotNull()).select(*required_cols), "id", order_cols
    )
    return latest_df.select(F.col("id").alias("movie_id"), "title", "release_date")
