"""Top-N and bottom-N rankings over a table with a `sentiment` column.

Ties are broken by ascending label, nulls last, so rankings are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.sentiment import REPORT_SCALE, normalize_sentiment
from reelmood.operators.frames import top_n, union_labelled
from reelmood.operators.sentiment import with_normalized_sentiment

RANKING_SIZE = 10


def sentiment_desc_order(label: str) -> list[Column]:
    return [F.desc("sentiment"), F.asc_nulls_last(label)]


def best(totals: DataFrame, label: str, size: int = RANKING_SIZE) -> DataFrame:
    return top_n(totals, sentiment_desc_order(label), size)


def worst(totals: DataFrame, label: str, size: int = RANKING_SIZE) -> DataFrame:
    return top_n(totals, [F.asc("sentiment"), F.asc_nulls_last(label)], size)


def best_and_worst(
    totals: DataFrame, label: str, size: int = RANKING_SIZE
) -> DataFrame:
    """Union the top and bottom rows, labelled by `ranking`. They may overlap on small inputs."""
    rankings = {"best": best(totals, label, size), "worst": worst(totals, label, size)}
    return union_labelled("ranking", rankings)


def best_normalized(
    totals: DataFrame, label: str, size: int = RANKING_SIZE, scale: float = REPORT_SCALE
) -> DataFrame:
    """Return the top rows, normalized against the first row, which holds the global maximum."""
    max_sentiment = F.first("sentiment").over(Window.orderBy("position"))
    ranked = best(totals, label, size).withColumn("_best", max_sentiment)
    score = normalize_sentiment(F.col("sentiment"), F.col("_best"), scale)
    return ranked.withColumn("normalized_sentiment", score).drop("_best")


def worst_normalized(
    totals: DataFrame, label: str, size: int = RANKING_SIZE, scale: float = REPORT_SCALE
) -> DataFrame:
    """Return the bottom rows, normalized against the maximum sentiment in `totals`."""
    return with_normalized_sentiment(
        worst(totals, label, size), among=totals, scale=scale
    )
