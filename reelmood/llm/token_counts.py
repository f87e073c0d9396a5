"""Exact document length histogram, used to compute truncation statistics for any context limit."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.operators.frames import constant_rows, total


def length_histogram(docs: DataFrame, length: Column | str) -> DataFrame:
    """Count documents (`n_docs`) by length (`n_tokens`), given a column such as `token_count`.

    Duplicate rows are counted, and a null length is treated as 0. A corpus of T tokens has fewer
    than sqrt(2T) + 1 distinct lengths, so the histogram is always small. Save it to run the
    functions below without rescanning the texts. They also accept a union of histograms.
    """
    lengths = docs.select(F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limit_table(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """Compute truncation statistics for every observed length and any additional `limits`.

    Each row contains the limit (`n_tokens`), the number of documents of exactly that length
    (`n_docs`), `longer_docs`, the fraction of documents that fit (`quantile`), the corpus-wide
    `total_docs` and `total_tokens`, the tokens left after truncation (`truncated_total`) and
    `lost_tokens`. An empty corpus yields rows only for `limits`, with zero counts and a null
    quantile.
    """
    if limits:
        limits_df = constant_rows(
            histogram.sparkSession, n_tokens=limits, n_docs=[0] * len(limits)
        )
        histogram = histogram.unionByName(limits_df)
    merged = histogram.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))

    longest_first = Window.orderBy(F.desc("n_tokens"))
    longer_window = longest_first.rowsBetween(Window.unboundedPreceding, -1)
    full_window = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("n_docs") * F.col("n_tokens"))
    longer_docs = F.coalesce(doc_sum.over(longer_window), F.lit(0))
    lost_tokens = F.coalesce(
        token_sum.over(longer_window), F.lit(0)
    ) - longer_docs * F.col("n_tokens")
    return merged.withColumns(
        {
            "longer_docs": longer_docs,
            "quantile": F.try_divide(
                doc_sum.over(full_window) - longer_docs, doc_sum.over(full_window)
            ),
            "total_docs": doc_sum.over(full_window),
            "total_tokens": token_sum.over(full_window),
            "truncated_total": token_sum.over(full_window) - lost_tokens,
            "lost_tokens": lost_tokens,
        }
    )


def length_totals(histogram: DataFrame) -> DataFrame:
    """Return one row of `total_docs`, `total_tokens` and `max_tokens` (0, 0 and null if empty)."""
    return histogram.agg(
        total("n_docs").alias("total_docs"),
        total(F.col("n_docs") * F.col("n_tokens")).alias("total_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` that fits each requested fraction (`share`) of documents.

    An empty corpus yields no rows.
    """
    if not quantiles or not all(0 <= q <= 1 for q in quantiles):
        raise ValueError("give one or more shares between 0 and 1")
    # Use decimals, since 0.07 * 100 is slightly greater than 7 in floating point.
    decimal_quantiles = F.array(
        *(F.lit(Decimal(str(q))).cast("decimal(13, 12)") for q in quantiles)
    )
    limits_df = context_limit_table(histogram).withColumn(
        "share", F.explode(decimal_quantiles)
    )
    docs_within_limit = F.col("total_docs") - F.col("longer_docs")
    candidates_df = limits_df.filter(
        docs_within_limit >= F.col("share") * F.col("total_docs")
    )
    by_quantile = candidates_df.groupBy(F.col("share").cast("double").alias("share"))
    return by_quantile.agg(F.min("n_tokens").alias("n_tokens"))
