"""Streaming aggregates over incoming reviews: film rankings and daily volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.functions.sentiment import sentiment_counts
from reelmood.models.base import SentimentModel
from reelmood.operators.rankings import RANKING_SIZE, best_and_worst
from reelmood.schemas import CLASS_COLUMN
from reelmood.sources.stored import KeyedTable, Table
from reelmood.streaming.batches import MicroBatch, StreamRunner
from reelmood.streaming.retraction import (
    apply_deltas,
    signed_changes,
    current_batch_marker,
    join_film_columns,
)


class FilmRankings:
    """Ranks the best and worst films, deduplicating reviews per film.

    A review takes the maximum class seen for its ID, so a redelivery can raise several film scores.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = RANKING_SIZE):
        self._size = size
        self._totals = Table(spark, f"{path}/film_totals")
        self._rankings = Table(spark, f"{path}/rankings")

    def start(
        self,
        reviews: DataFrame,
        dim_films: DataFrame,
        model: SentimentModel,
        runner: StreamRunner,
    ) -> StreamingQuery:
        film_ids = dim_films.select(
            F.col("film_id").cast("bigint").alias("movie_id")
        ).distinct()
        scored = model.classify(reviews.filter(F.isnotnull("id")), "content")
        # Unmatched rows count toward no film, but still affect their review ID's maximum class.
        events = join_film_columns(
            scored, film_ids.withColumn("known", F.lit(True))
        ).select(
            F.col("id").alias("review_id"),
            CLASS_COLUMN,
            F.when(F.col("known"), F.col("movie_id")).alias("movie_id"),
        )

        def process_batch(batch: MicroBatch) -> None:
            batch.replace(
                self._totals, apply_deltas(self._totals, "movie_id", batch.rows)
            )
            rankings = best_and_worst(self._totals.read(), "movie_id", self._size)
            batch.replace(self._rankings, rankings)

        return runner.start_stateful(
            _compute_film_deltas(events), process_batch, "update"
        )

    def read(self) -> DataFrame:
        return self._rankings.read()


class DailySentiment:
    """Maintains review row counts and sentiment counts per film and fetch date.

    Late rows always count toward their own fetch date, so no watermark is set. The state is four
    counters per film and day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._days = KeyedTable(spark, path, ["fetch_date", "movie_id"])

    def start(
        self, reviews: DataFrame, model: SentimentModel, runner: StreamRunner
    ) -> StreamingQuery:
        counts = (
            model.classify(reviews, "content")
            .groupBy(F.to_date("fetched_at").alias("fetch_date"), "movie_id")
            .agg(F.count("*").alias("review_rows"), *sentiment_counts())
        )
        return runner.start_stateful(
            counts, lambda batch: batch.upsert(self._days, batch.rows), "update"
        )

    def read(self) -> DataFrame:
        return self._days.read()


def _compute_film_deltas(events: DataFrame) -> DataFrame:
    """Compute each batch's deltas to the per-film `review_count` and `sentiment`.

    Events are deduplicated first, so a review's state lists each film at most once per class.
    """
    grouped = (
        events.dropDuplicates()
        .withColumn("batch", current_batch_marker())
        .groupBy("review_id")
    )
    history = grouped.agg(
        F.collect_list(F.struct("movie_id", CLASS_COLUMN, "batch")).alias("sightings")
    )
    previous = F.filter(
        "sightings", lambda event: event["batch"] != current_batch_marker()
    )
    return signed_changes(
        history,
        _review_contribution(previous),
        _review_contribution(F.col("sightings")),
    ).select(
        F.explode("films").alias("movie_id"),
        F.col("change").cast("bigint").alias("review_count"),
        (F.col("change") * F.col(CLASS_COLUMN)).cast("bigint").alias("sentiment"),
    )


def _review_contribution(events: Column) -> Column:
    film_ids = F.array_distinct(F.array_compact(events["movie_id"]))
    return F.struct(
        film_ids.alias("films"), F.array_max(events[CLASS_COLUMN]).alias(CLASS_COLUMN)
    )
