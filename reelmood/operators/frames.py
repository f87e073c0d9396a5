"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: dict[object, DataFrame]) -> DataFrame:
    """Union `dfs`, prepending a `label_col` column with each DataFrame's dictionary key."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def constant_rows(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from literal columns, such as a report's fixed row labels."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def materialize_locally(df: DataFrame) -> DataFrame:
    """Collect a fixed-size result, such as one row per check, into a driver-local DataFrame."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column. Unlike with `withColumn`, later filters do not re-evaluate it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def total(column: Column | str) -> Column:
    """Sum `column`, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a leading 1-based `position` column.

    Each task keeps only its local top `n`, which avoids a global sort.
    """
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position` column.

    Spark applies the limit in each task before the shuffle, so skewed groups are not a bottleneck.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_by` values (nulls lowest).

    Uses an aggregate instead of a window, so each task shuffles only one row even for a hot key.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    latest = df.groupBy(key).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("latest")
    )
    return latest.select(key, "latest.*").select(df.columns)
