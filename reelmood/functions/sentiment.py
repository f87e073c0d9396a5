"""Column expressions for sentiment classes, labels and scores."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.schemas import CLASS_COLUMN

# Sentiment classes in the fact tables.
POSITIVE = 1
NEGATIVE = -1
UNSCORED = 0

# Training corpus labels. Note that 0 is the positive label.
POSITIVE_LABEL = 0
NEGATIVE_LABEL = 1

# Midpoint of the report scale. The top entry scores twice this value.
REPORT_SCALE = 2.5


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def sentiment_class(p_positive: Column, p_negative: Column) -> Column:
    """Return the more probable class. Ties resolve to positive."""
    return F.when(p_negative > p_positive, NEGATIVE).otherwise(POSITIVE)


def predicted_label(log_odds: Column) -> Column:
    """Return the label predicted by the positive-class log-odds. Ties resolve to positive."""
    return F.when(log_odds < 0, NEGATIVE_LABEL).otherwise(POSITIVE_LABEL)


def cross_entropy(log_odds: Column, label: Column) -> Column:
    """Return the negative log-likelihood of `label`, numerically stable for extreme log-odds."""
    wrong_class_log_odds = F.when(label == NEGATIVE_LABEL, log_odds).otherwise(
        -log_odds
    )
    return F.greatest(wrong_class_log_odds, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(log_odds))
    )


def normalize_sentiment(
    sentiment: Column, max_sentiment: Column, scale: float = REPORT_SCALE
) -> Column:
    """Return `scale + scale * sentiment / max_sentiment`, or 0 if `max_sentiment` is 0.

    The result is rounded to two decimals and is not clamped. Decimal arithmetic keeps half-even
    rounding exact.
    """
    unrounded = F.try_divide(
        F.lit(Decimal(str(scale))) * (max_sentiment + sentiment).cast("decimal(19,0)"),
        max_sentiment.cast("decimal(19,0)"),
    )
    return F.coalesce(F.bround(unrounded, 2).cast("double"), F.lit(0.0))


def net_sentiment() -> Column:
    """Return an aggregate expression for the positive count minus the negative count."""
    return F.sum(CLASS_COLUMN).alias("sentiment")


def sentiment_counts() -> list[Column]:
    """Return aggregate expressions for the positive count, negative count and net sentiment."""
    return [
        F.count_if(F.col(CLASS_COLUMN) == POSITIVE).alias("positives"),
        F.count_if(F.col(CLASS_COLUMN) == NEGATIVE).alias("negatives"),
        net_sentiment(),
    ]
