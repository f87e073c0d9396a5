"""Backfill of the daily midnight runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.models.base import SentimentModel
from reelmood.operators import history
from reelmood.operators.frames import constant_rows, union_all
from reelmood.sources.stored import KeyedTable


def runs_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily run results, keyed and partitioned by `run_date`."""
    return KeyedTable(spark, path, keys=["run_date"], partition_by=["run_date"])


def backfill(
    films: DataFrame,
    reviews: DataFrame,
    model: SentimentModel,
    runs: KeyedTable,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Upsert the totals for run dates from `first` to `last`, leaving other dates unchanged.

    There is a run on `first` and on the day after each fetch. A run includes only rows with
    `fetched_at` before the start of its date. To backfill one run, pass its date as both bounds.
    """
    if last:
        before_cutoff = F.col("fetched_at") < F.lit(last).cast("timestamp_ntz")
        films = films.filter(before_cutoff)
        reviews = reviews.filter(before_cutoff)
    changes = history.daily_changes(films, reviews, model)
    if first:
        changes = union_all([changes, constant_rows(runs.spark, run_date=[first])])
    totals = history.running_totals(changes)
    runs.upsert(totals.filter(F.col("run_date") >= first) if first else totals)
