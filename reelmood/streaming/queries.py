"""Preconfigured streaming queries over a directory of input tables.

Each query processes all available files, stops, and returns its stored output. Its tables and
checkpoint are written to `folder`, which defaults to a new directory. Rerunning with the same
`folder` resumes from the checkpoint, even after a crash, and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.dataset import Dataset
from reelmood.runtime import materialize, new_work_folder
from reelmood.sources.stored import Table
from reelmood.streaming import facts
from reelmood.streaming.batches import DEFAULT_STATE_PARTITIONS, StreamRunner
from reelmood.streaming.ingest import ReviewIngest
from reelmood.streaming.monitors import DailySentiment, FilmRankings
from reelmood.streaming.versions import CurrentReviews, YearlySentiment


def stream_film_facts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the film fact table from incoming review files."""
    data, folder, runner = _init_stream_run(spark, data_dir, folder)
    table = Table(spark, f"{folder}/facts")
    unmatched = Table(spark, f"{folder}/unmatched")
    facts.start_film_facts(
        data.stream("reviews"),
        data.star.dim_films,
        data.word_model,
        table,
        unmatched,
        runner,
    ).awaitTermination()
    return table.read()


def stream_cast_facts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the cast fact table from incoming review files."""
    data, folder, runner = _init_stream_run(spark, data_dir, folder)
    table = Table(spark, f"{folder}/facts")
    dim_cast = materialize(data.star.dim_cast)
    facts.start_cast_facts(
        data.stream("reviews"),
        data.star.dim_films,
        dim_cast,
        data.word_model,
        table,
        runner,
    ).awaitTermination()
    return table.read()


def stream_late_films(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
    salts: int | None = None,
) -> DataFrame:
    """Build the film fact table with a stream-stream join that handles late-arriving films.

    The join key is salted with `salts` values, which defaults to `state_partitions`.
    """
    data, folder, runner = _init_stream_run(spark, data_dir, folder, state_partitions)
    table = Table(spark, f"{folder}/facts")
    films = data.stream("films")
    reviews = data.stream("reviews")
    facts.start_facts_from_two_streams(
        films, reviews, data.word_model, table, runner, salts or state_partitions
    ).awaitTermination()
    return table.read()


def stream_review_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest raw review files and return per-file counts of skipped, rejected and loaded lines."""
    data, folder, runner = _init_stream_run(spark, data_dir, folder)
    lines = data.stream("feed_lines").filter(F.col("source") == "reviews")
    ingest = ReviewIngest(spark, f"{folder}/ingest")
    ingest.start(lines, data.star.dim_films, data.word_model, runner).awaitTermination()
    return ingest.accounts()


def stream_review_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Return the latest version and sentiment class of each review."""
    data, folder, runner = _init_stream_run(spark, data_dir, folder, state_partitions)
    current_reviews = CurrentReviews(spark, f"{folder}/reviews")
    current_reviews.start(
        data.stream("reviews"), data.word_model, runner
    ).awaitTermination()
    return current_reviews.read()


def stream_year_sentiment(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Aggregate sentiment by release year, counting only the latest version of each review."""
    data, folder, runner = _init_stream_run(spark, data_dir, folder, state_partitions)
    yearly = YearlySentiment(spark, f"{folder}/yearly")
    reviews = data.stream("reviews")
    yearly.start(
        reviews, data.star.dim_films, data.word_model, runner
    ).awaitTermination()
    return yearly.read()


def stream_film_rankings(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Return the ten best and ten worst films, deduplicating redelivered reviews."""
    data, folder, runner = _init_stream_run(spark, data_dir, folder, state_partitions)
    rankings = FilmRankings(spark, f"{folder}/rankings")
    reviews = data.stream("reviews")
    rankings.start(
        reviews, data.star.dim_films, data.word_model, runner
    ).awaitTermination()
    return rankings.read()


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Return review volume and sentiment counts per film and fetch date."""
    data, folder, runner = _init_stream_run(spark, data_dir, folder, state_partitions)
    daily = DailySentiment(spark, f"{folder}/daily")
    daily.start(data.stream("reviews"), data.word_model, runner).awaitTermination()
    return daily.read()


def _init_stream_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    state_partitions: int = DEFAULT_STATE_PARTITIONS,
) -> tuple[Dataset, str, StreamRunner]:
    folder = folder or new_work_folder(spark, "stream")
    runner = StreamRunner(f"{folder}/checkpoint", state_partitions=state_partitions)
    return Dataset(spark, data_dir), folder, runner
