"""Refresh, score and query the stored star schema."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmood.models.base import SentimentModel
from reelmood.operators.joins import Join, has_hot_key, choose_lookup_join
from reelmood.operators.star import (
    DerivedStarSchema,
    StagingSource,
    StarSchema,
    DataFrameStarSchema,
    bucketed_cast_facts,
    cast_dimension,
    cast_facts,
    unscored_film_facts,
)
from reelmood.operators.updates import max_prediction_per_key, with_scores
from reelmood.runtime import run_concurrently, tidy_run
from reelmood.schemas import CAST_FACTS, CLASS_COLUMN, DIMENSIONS, FILM_FACTS, STAR
from reelmood.sources.buckets import BucketSpec
from reelmood.sources.staging import StagingArea
from reelmood.sources.stored import Table

_log = logging.getLogger(__name__)

# Below this review count, the scores table is small enough for Spark to broadcast.
BUCKETING_MIN_REVIEWS = 200_000


class TextSource(NamedTuple):
    """Source table, key column and text column to score."""

    table: str = "dim_reviews"
    key: str = "review_id"
    text: str = "text"


class ScoreTarget(NamedTuple):
    """Target table, join key and output column for the predicted classes."""

    table: str
    key: str = "review_id"
    column: str = CLASS_COLUMN


REVIEW_TEXTS = TextSource()
FACT_SCORE_TARGETS = (ScoreTarget(FILM_FACTS), ScoreTarget(CAST_FACTS))


class Warehouse:
    """The star schema tables and their staging area, stored under one directory.

    Each step writes one table and records its `run_id` in the same commit. Calling `build` again
    with the id of an interrupted run therefore skips exactly the completed steps.

    If `database` is set, each step also registers its table there by name, so any session sharing
    the catalog can read the current data without this library.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.database = database
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = StagingArea(spark, f"{self.path}/staging")

    def table(self, table_name: str) -> Table:
        return Table(self.spark, f"{self.path}/{table_name}")

    def scores(self, source: TextSource = REVIEW_TEXTS) -> Table:
        """Return the latest scores table for `source`. The highest class per key applies."""
        return self.table(f"{source.table}_scores")

    def publish(self, table_names: Iterable[str] = STAR) -> None:
        """Register the current version of the given star tables in `database`, if it is set."""
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            for name in STAR.keys() & table_names:
                self.table(name).register(f"{self.database}.{name}")

    def star(self) -> StarSchema:
        """Return a snapshot of the six tables that is unaffected by later writes."""
        return DataFrameStarSchema(*(self.table(name).read() for name in STAR))

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Query the six tables by name, binding `parameters` to the `:name` markers."""
        return self.star().sql(statement, **parameters)

    def create(self) -> None:
        """Create any missing star tables as empty tables with their declared schemas."""
        for name, spec in STAR.items():
            if not self.table(name).exists():
                self.table(name).replace(self.spark.createDataFrame([], spec.ddl))
        self.publish()

    def build(
        self, staging: StagingSource, model: SentimentModel, run_id: str | None = None
    ) -> None:
        """Refresh all tables, then update both fact tables with the predicted classes."""
        self.refresh(staging, run_id)
        self.classify(model, run_id=run_id)

    def build_in_one_pass(
        self, staging: StagingSource, model: SentimentModel, run_id: str | None = None
    ) -> None:
        """Produce the same tables as `build`, scoring first so each fact table is written once."""
        unscored_facts = self._unscored_facts(self._refresh_dimensions(staging, run_id))
        scored_facts = with_scores(
            unscored_facts, self._score(model, REVIEW_TEXTS, run_id)
        )
        self._write_facts("refresh with scores", run_id, scored_facts)

    def refresh(self, staging: StagingSource, run_id: str | None = None) -> None:
        """Overwrite the four dimensions, then the two fact tables, leaving the facts unscored.

        Large fact tables are bucketed by review id to avoid shuffling them in `classify`.
        """
        unscored_facts = self._unscored_facts(self._refresh_dimensions(staging, run_id))
        self._write_facts("refresh", run_id, unscored_facts, self._fact_buckets())

    def classify(
        self,
        model: SentimentModel,
        source: TextSource = REVIEW_TEXTS,
        targets: Sequence[ScoreTarget] = FACT_SCORE_TARGETS,
        run_id: str | None = None,
    ) -> None:
        """Score the texts in `source` once and update each target table by key."""
        scores = self._score(model, source, run_id)

        def update_target(table_name: str, key: str, column: str) -> None:
            table = self.table(table_name)
            is_bucketed_by_key = bool(table.buckets) and table.buckets.key == key
            target_df = table.read_bucketed() if is_bucketed_by_key else table.read()
            build_df = partial(
                with_scores,
                target_df,
                scores.toDF(key, column),
                key,
                column,
                is_bucketed_by_key,
            )
            self._run_step(
                "classify",
                run_id,
                table_name,
                build_df,
                table.buckets if is_bucketed_by_key else None,
            )

        run_concurrently(
            self.spark, (partial(update_target, *target) for target in targets)
        )

    def finished_steps(self, table_name: str, run_id: str) -> list[str]:
        """Return the steps that `run_id` has completed for `table_name`."""
        metadata = self.table(table_name).notes
        return metadata["steps"] if metadata.get("run_id") == run_id else []

    def _read(self, table_name: str) -> DataFrame:
        return self.table(table_name).read()

    def _refresh_dimensions(self, staging: StagingSource, run_id: str | None) -> Join:
        """Refresh the dimensions and return a join strategy suited to film and person key skew."""
        films = staging.films
        people = staging.people
        derived_star = DerivedStarSchema(staging)

        def refresh_dimension(table_name: str) -> None:
            self._run_step(
                "refresh",
                run_id,
                table_name,
                partial(getattr, derived_star, table_name),
            )

        def refresh_cast() -> Join:
            join_strategy = choose_lookup_join(
                films.select("id"), films.select("id_imdb"), people.select("nconst")
            )
            build_df = partial(
                cast_dimension, staging.credits, people, films, join_strategy
            )
            self._run_step("refresh", run_id, "dim_cast", build_df)
            return join_strategy

        other_tasks = (
            partial(refresh_dimension, name)
            for name in DIMENSIONS
            if name != "dim_cast"
        )
        return run_concurrently(self.spark, [refresh_cast, *other_tasks])[0]

    def _unscored_facts(self, join_strategy: Join) -> DataFrame:
        return unscored_film_facts(
            self._read("dim_films"), self._read("dim_reviews"), join_strategy
        )

    def _fact_buckets(self) -> BucketSpec | None:
        """Return the bucket spec, or None if scores will be broadcast or review ids are skewed."""
        reviews = self._read("dim_reviews")
        conf = self.spark.conf
        broadcast_enabled = not conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        if broadcast_enabled and reviews.count() < BUCKETING_MIN_REVIEWS:
            return None
        if has_hot_key(reviews, "review_id"):
            return None
        return BucketSpec("review_id", int(conf.get("spark.sql.shuffle.partitions")))

    def _write_facts(
        self,
        step: str,
        run_id: str | None,
        film_facts: DataFrame,
        buckets: BucketSpec | None = None,
    ) -> None:
        output_df = buckets.arrange(film_facts) if buckets else film_facts
        self._run_step(step, run_id, FILM_FACTS, lambda: output_df, buckets)
        cast_facts_fn = (
            partial(bucketed_cast_facts, buckets=buckets) if buckets else cast_facts
        )
        build_cast_facts = partial(
            cast_facts_fn, self._read("dim_cast"), self._read(FILM_FACTS)
        )
        self._run_step(step, run_id, CAST_FACTS, build_cast_facts, buckets)

    def _score(
        self, model: SentimentModel, source: TextSource, run_id: str | None
    ) -> DataFrame:
        def compute_scores() -> DataFrame:
            texts = self._read(source.table).select(source.key, source.text)
            return max_prediction_per_key(model.predict(texts, source.text), source.key)

        self._run_step("score", run_id, f"{source.table}_scores", compute_scores)
        return self.scores(source).read().select(source.key, CLASS_COLUMN)

    def _run_step(
        self,
        step: str,
        run_id: str | None,
        table_name: str,
        build_df: Callable[[], DataFrame],
        buckets: BucketSpec | None = None,
    ) -> None:
        """Write `table_name`, unless this run has already completed `step` for it."""
        run_id = run_id or uuid.uuid4().hex
        completed_steps = self.finished_steps(table_name, run_id)
        if step in completed_steps:
            _log.info("%s: step '%s' was finished before", table_name, step)
        else:
            metadata = {"run_id": run_id, "steps": [*completed_steps, step]}
            with tidy_run(self.spark):
                self.table(table_name).replace(build_df(), metadata, buckets)
            _log.info("%s: step '%s' is finished", table_name, step)
        self.publish([table_name])
