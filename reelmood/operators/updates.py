"""Keyed updates and upserts, implemented as joins that return the updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.sentiment import UNSCORED
from reelmood.operators.frames import latest_per_key
from reelmood.operators.joins import anti_join, skew_join
from reelmood.schemas import CLASS_COLUMN


def max_score_per_key(
    scores: DataFrame, key: str = "review_id", column: str = CLASS_COLUMN
) -> DataFrame:
    """Return the maximum score per non-null key, so the result is independent of row order."""
    return (
        scores.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(column).alias(column))
    )


def max_prediction_per_key(predictions: DataFrame, key: str = "review_id") -> DataFrame:
    """Like `max_score_per_key`, plus the minimum `p_negative`, which determines that score."""
    grouped = predictions.filter(F.col(key).isNotNull()).groupBy(key)
    return grouped.agg(
        F.max(CLASS_COLUMN).alias(CLASS_COLUMN), F.min("p_negative").alias("p_negative")
    )


def with_max_score(scores: DataFrame, key: str = "review_id") -> DataFrame:
    """Set each row's class to its key's maximum, or `UNSCORED` for null keys, in one shuffle.

    All rows of a key go to one task, so use `max_score_per_key` and `with_scores` for hot keys.
    """
    is_null_key = F.col(key).isNull()
    max_score = F.max(CLASS_COLUMN).over(Window.partitionBy(key, "_origin"))
    salted = scores.withColumn("_origin", F.when(is_null_key, F.spark_partition_id()))
    return salted.withColumn(
        CLASS_COLUMN, F.when(is_null_key, UNSCORED).otherwise(max_score)
    ).drop("_origin")


def get_latest_scores(
    scores: DataFrame, batch_column: str, key: str = "review_id"
) -> DataFrame:
    """Return the maximum score in the latest batch of each non-null key."""
    keyed_scores = scores.filter(F.col(key).isNotNull()).select(
        key, batch_column, CLASS_COLUMN
    )
    return latest_per_key(keyed_scores, key, [batch_column, CLASS_COLUMN]).drop(
        batch_column
    )


def with_scores(
    facts: DataFrame,
    scores: DataFrame,
    key: str = "review_id",
    column: str = CLASS_COLUMN,
    bucketed: bool = False,
) -> DataFrame:
    """Update `column` for facts with a match in `scores`, which must be unique on `key`.

    Unmatched facts keep their value, and no rows are added or dropped. If the facts are
    `bucketed` by `key`, only the scores are shuffled.
    """
    scores = scores.select(key, F.col(column).alias("_score"))
    joined = (
        facts.join(scores, key, "left")
        if bucketed
        else skew_join(facts, scores, key, "left")
    )
    return joined.withColumn(column, F.coalesce("_score", column)).select(facts.columns)


def replace_by_key(
    target: DataFrame, keys: DataFrame, new_rows: DataFrame, key: str
) -> DataFrame:
    """Drop the `target` rows whose key is in `keys`, then append `new_rows`."""
    return anti_join(target, keys, key).unionByName(new_rows).select(target.columns)


def upsert_with_outcomes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert `changes` into `target`, both unique on `key`, and record each key's outcome.

    A change overwrites all values, even with nulls. `outcome` is inserted, updated, unchanged
    (in `changes` with equal values) or kept (not in `changes`).
    """
    values = F.struct(*(name for name in target.columns if name != key))
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    joined = target.select(key, values.alias("old")).join(
        changes.select(key, values.alias("new")), key, "full"
    )
    merged = joined.select(
        key, F.coalesce(new, old).alias("merged"), outcome.alias("outcome")
    )
    return merged.select(key, "merged.*", "outcome")
