"""Track the latest version of each review and the yearly sentiment derived from those versions.

The latest version has the maximum `fetched_at`. Ties are broken by greatest text, then film ID, so
the result is independent of arrival order. `fetched_at` must not be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmood.functions.sentiment import NEGATIVE, POSITIVE
from reelmood.models.base import SentimentModel
from reelmood.runtime import materialize
from reelmood.schemas import CLASS_COLUMN
from reelmood.sources.stored import KeyedTable, Table
from reelmood.streaming.batches import MicroBatch, StreamRunner
from reelmood.streaming.retraction import (
    apply_deltas,
    signed_changes,
    current_batch_marker,
    join_film_columns,
)


class CurrentReviews:
    """Maintains one row per review ID, handling updates, duplicates and late data.

    A streaming aggregation selects the latest version, so batches do not need to read the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = KeyedTable(spark, path, ["review_id"])

    def start(
        self, reviews: DataFrame, model: SentimentModel, runner: StreamRunner
    ) -> StreamingQuery:
        latest = F.max(
            F.struct("fetched_at", "content", "movie_id", CLASS_COLUMN)
        ).alias("newest")
        grouped = _score_reviews(reviews, model).groupBy("review_id")
        current_reviews = grouped.agg(latest, F.count("*").alias("times_seen")).select(
            "review_id",
            "newest.movie_id",
            "newest.fetched_at",
            f"newest.{CLASS_COLUMN}",
            "times_seen",
        )
        return runner.start_stateful(
            current_reviews,
            lambda batch: batch.upsert(self._versions, batch.rows),
            "update",
        )

    def read(self) -> DataFrame:
        """Return each review's film ID, fetch time, class and number of rows received."""
        return self._versions.read()


class YearlySentiment:
    """Aggregates the sentiment of the latest review versions by the film's first release year.

    `verdict` is a (year, class) struct. A streaming aggregation finds each review's current value,
    but not the one it replaced. While all versions of a review agree, any earlier version gives
    the value to retract. Once they conflict, the counted value is stored in the `disputed` table,
    which holds no review text and is read only when a batch contains such a review again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._series = Table(spark, f"{path}/series")
        self._disputed = KeyedTable(spark, f"{path}/disputed", ["review_id"])

    def start(
        self,
        reviews: DataFrame,
        dim_films: DataFrame,
        model: SentimentModel,
        runner: StreamRunner,
    ) -> StreamingQuery:
        """Start the query. Each version keeps its year, so updates retract from that same year."""
        release_years = dim_films.groupBy(
            F.col("film_id").cast("bigint").alias("movie_id")
        ).agg(F.year(F.min("date_id")).alias("year"))
        versions = join_film_columns(
            _score_reviews(reviews, model), release_years
        ).withColumns(
            {"batch": current_batch_marker(), "verdict": F.struct("year", CLASS_COLUMN)}
        )
        return runner.start_stateful(_verdicts(versions), self._apply, "update")

    def read(self) -> DataFrame:
        return self._series.read()

    def _apply(self, batch: MicroBatch) -> None:
        reviews = materialize(
            batch.rows.filter(F.isnull("earlier") | F.col("disputed"))
        )
        changes = signed_changes(
            self._as_counted(reviews), F.col("earlier"), F.col("verdict")
        )
        sign = F.col("change").cast("bigint")
        sentiment_class = F.col(CLASS_COLUMN)
        deltas = changes.filter(F.isnotnull("year")).select(
            "year",
            sign.alias("review_count"),
            F.when(sentiment_class == POSITIVE, sign).otherwise(0).alias("positives"),
            F.when(sentiment_class == NEGATIVE, sign).otherwise(0).alias("negatives"),
            (sign * sentiment_class).alias("sentiment"),
        )
        # Commit the yearly totals first: a replay after a crash still needs the values to retract.
        batch.replace(self._series, apply_deltas(self._series, "year", deltas))
        batch.upsert(
            self._disputed, reviews.filter("disputed").select("review_id", "verdict")
        )

    def _as_counted(self, reviews: DataFrame) -> DataFrame:
        """Return `reviews` with `earlier` set to the value counted in the yearly totals."""
        needs_lookup = F.col("disputed") & F.isnotnull("earlier")
        if not self._disputed.exists() or reviews.filter(needs_lookup).isEmpty():
            return reviews
        stored = self._disputed.read().withColumnRenamed("verdict", "noted")
        joined = reviews.filter(needs_lookup).join(stored, "review_id", "left")
        resolved = joined.withColumn("earlier", F.coalesce("noted", "earlier")).drop(
            "noted"
        )
        return reviews.filter(~needs_lookup).unionByName(resolved)


def _score_reviews(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    valid_reviews = reviews.filter(F.isnotnull("id")).withColumnRenamed(
        "id", "review_id"
    )
    return model.predict(valid_reviews, "content")


def _verdicts(versions: DataFrame) -> DataFrame:
    """Return each review's current `verdict`, any `earlier` batch's value, and a `disputed` flag.

    Ties between identical versions go to the later batch, so a redelivered version picks up its
    film's current release year.
    """
    latest = F.max(F.struct("fetched_at", "content", "movie_id", "batch", "verdict"))
    # Track both min and max, since the clock may have moved backwards between batches.
    first, last = (agg_fn(F.struct("batch", "verdict")) for agg_fn in (F.min, F.max))
    previous = (
        F.when(bound["batch"] != current_batch_marker(), bound["verdict"])
        for bound in (first, last)
    )
    return versions.groupBy("review_id").agg(
        latest["verdict"].alias("verdict"),
        F.coalesce(*previous).alias("earlier"),
        (F.min("verdict") != F.max("verdict")).alias("disputed"),
    )
