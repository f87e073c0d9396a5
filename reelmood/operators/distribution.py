"""Distribution statistics for net sentiment across titles.

All statistics are computed from a histogram of the totals. Totals are integers, so k distinct
values require on the order of k * k fact rows, which keeps the histogram small at any scale.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.operators.frames import total

DENSITY_POINTS = 1000

_NEGLIGIBLE_DENSITY = 1e-250


def describe(totals: DataFrame) -> DataFrame:
    """Return one row of count, mean, sample stddev, min, max and exact interpolated quartiles."""
    quartiles = F.percentile("sentiment", [0.25, 0.5, 0.75], F.col("titles"))
    return _histogram(totals).agg(
        *_moments(),
        F.min("sentiment").alias("minimum"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        F.max("sentiment").alias("maximum"),
    )


def density(
    totals: DataFrame, points: int = DENSITY_POINTS, bandwidth: float = 1.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over [min - range / 2, max + range / 2].

    `bandwidth` is measured in standard deviations. The result is empty if there are fewer than
    two distinct totals.
    """
    histogram = _histogram(totals)
    low, high = F.min("sentiment"), F.max("sentiment")
    stats = histogram.agg(
        F.struct(*_moments(), low.alias("low"), (high - low).alias("span"))
    )
    span = F.col("shape.span").cast("double")
    sigma = F.col("shape.stddev") * bandwidth
    grid_point = (
        F.col("shape.low")
        - span / 2
        + 2 * span * (F.col("position") - 1) / (points - 1)
    )
    z_score = (grid_point - F.col("sentiment")) / sigma
    weight = F.col("titles") / F.col("shape.titles")
    weighted_pdf = (
        weight * F.exp(-z_score * z_score / 2) / (sigma * math.sqrt(2 * math.pi))
    )
    curve = (
        histogram.withColumn("shape", stats.scalar())
        .filter(span > 0)
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .groupBy("position")
        .agg(F.min(grid_point).alias("sentiment"), F.sum(weighted_pdf).alias("density"))
    )
    thresholded = F.when(
        F.col("density") >= _NEGLIGIBLE_DENSITY, F.col("density")
    ).otherwise(0.0)
    return curve.withColumn("density", thresholded)


def _histogram(totals: DataFrame) -> DataFrame:
    return totals.groupBy("sentiment").agg(F.count("*").alias("titles"))


def _moments() -> list[Column]:
    """Return count, mean and sample standard deviation aggregates for a histogram.

    Sums use exact decimals to avoid precision loss in the variance.
    """
    value = F.col("sentiment").cast("decimal(19,0)")
    count = total("titles")
    sum_values = F.sum(value * F.col("titles"))
    sum_squares = F.sum(value * value * F.col("titles"))
    numerator = (count * sum_squares - sum_values * sum_values).cast("double")
    return [
        count.alias("titles"),
        F.try_divide(sum_values.cast("double"), count).alias("mean"),
        F.sqrt(F.try_divide(numerator, count.cast("double") * (count - 1))).alias(
            "stddev"
        ),
    ]
