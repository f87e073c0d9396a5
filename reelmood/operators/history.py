"""Point-in-time totals for the film fact table as of each past midnight.

Rebuilding the fact table for every day would cost O(days * rows). Instead, each fetched row is
converted to deltas on their effective dates, and the daily totals are running sums of the deltas.
Each text is scored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.sentiment import NEGATIVE, POSITIVE, UNSCORED
from reelmood.models.base import SentimentModel
from reelmood.operators.frames import total, union_all
from reelmood.operators.joins import skew_join
from reelmood.operators.star import dated, build_review_dimension
from reelmood.runtime import materialize
from reelmood.schemas import CLASS_COLUMN

MEASURES = ("film_rows", "review_rows", "fact_rows", "sentiment", "missing_reviews")


def first_run_date() -> Column:
    """Return the date of the first midnight run to include a row: the day after `fetched_at`."""
    return F.date_add(F.to_date("fetched_at"), 1)


def latest_fetches(rows: DataFrame) -> DataFrame:
    """Keep all rows with the latest `fetched_at` for each `id`, plus all rows with a null `id`."""
    latest = rows.groupBy("id").agg(F.max("fetched_at").alias("_latest"))
    is_latest = F.isnull("id") | (F.col("fetched_at") == F.col("_latest"))
    return skew_join(rows, latest, "id", "left").filter(is_latest).select(rows.columns)


def daily_changes(
    films: DataFrame, reviews: DataFrame, model: SentimentModel
) -> DataFrame:
    """Return delta rows, each with a `run_date` and the changes to a subset of `MEASURES`."""
    films = films.withColumn("run_date", first_run_date())
    reviews = build_review_dimension(
        reviews.withColumn("run_date", first_run_date()), "run_date"
    )
    predictions = materialize(model.classify(reviews))
    film_events = dated(films).select("film_id", "run_date")
    return union_all(
        [
            films.select(
                "run_date", F.isnotnull("release_date").cast("int").alias("film_rows")
            ),
            predictions.select("run_date", F.lit(1).alias("review_rows")),
            _fact_changes(film_events, predictions),
            _missing_review_changes(film_events, predictions),
        ]
    )


def running_totals(deltas: DataFrame) -> DataFrame:
    """Compute cumulative `MEASURES` per run date. The window processes only one row per day."""
    daily_df = deltas.groupBy("run_date").agg(
        *(total(name).alias(name) for name in MEASURES)
    )
    window = Window.orderBy("run_date")
    return daily_df.select(
        "run_date", *(F.sum(name).over(window).alias(name) for name in MEASURES)
    )


def _fact_changes(film_events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute each film's daily deltas in fact count (film rows * review rows) and sentiment."""
    review_class = F.when(F.col("review_id").isNull(), UNSCORED).otherwise(
        F.col(CLASS_COLUMN)
    )
    events = union_all(
        [
            film_events.withColumn("films", F.lit(1)),
            predictions.withColumns({"reviews": F.lit(1), "net": review_class}),
            _negative_to_positive_changes(predictions),
        ]
    )
    daily_df = (
        events.filter(F.col("film_id").isNotNull())
        .groupBy("film_id", "run_date")
        .agg(*(total(name).alias(name) for name in ("films", "reviews", "net")))
    )
    window = Window.partitionBy("film_id").orderBy("run_date")
    film_sum = F.sum("films").over(window)

    def compute_delta(factor: str) -> Column:
        factor_sum = F.sum(factor).over(window)
        return film_sum * factor_sum - (film_sum - F.col("films")) * (
            factor_sum - F.col(factor)
        )

    return daily_df.select(
        "run_date",
        compute_delta("reviews").alias("fact_rows"),
        compute_delta("net").alias("sentiment"),
    )


def _negative_to_positive_changes(predictions: DataFrame) -> DataFrame:
    """Emit deltas that reclassify a negative row once a positive row shares its review id."""
    conflicts = (
        predictions.groupBy("review_id")
        .agg(
            F.min(F.when(F.col(CLASS_COLUMN) == POSITIVE, F.col("run_date"))).alias(
                "positive_from"
            ),
            F.min(CLASS_COLUMN).alias("least"),
        )
        .filter(F.col("positive_from").isNotNull() & (F.col("least") == NEGATIVE))
    )
    return skew_join(
        predictions.filter(F.col(CLASS_COLUMN) == NEGATIVE), conflicts, "review_id"
    ).select(
        "film_id",
        F.greatest("run_date", "positive_from").alias("run_date"),
        F.lit(POSITIVE - NEGATIVE).alias("net"),
    )


def _missing_review_changes(
    film_events: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Emit +1 when a review id first appears and -1 once it matches a film with a release date."""
    films = film_events.groupBy("film_id").agg(F.min("run_date").alias("known_from"))
    joined = skew_join(
        predictions.filter(F.col("review_id").isNotNull()), films, "film_id", "left"
    )
    match_date = F.when(
        F.col("known_from").isNotNull(), F.greatest("run_date", "known_from")
    )
    intervals = joined.groupBy("review_id").agg(
        F.min("run_date").alias("seen"), F.min(match_date).alias("matched")
    )
    deltas = F.stack(F.lit(2), "seen", F.lit(1), "matched", F.lit(-1))
    return intervals.select(deltas.alias("run_date", "missing_reviews")).dropna()
