"""Validate the constraints declared in `schemas`, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.sentiment import NEGATIVE, POSITIVE
from reelmood.operators.frames import constant_rows, total, union_all, union_labelled
from reelmood.schemas import CLASS_COLUMN, DIMENSION_BY_KEY, STAR, TableSpec

Tables = Mapping[str, DataFrame]


def check_primary_keys(
    tables: Tables, specs: Mapping[str, TableSpec] = STAR
) -> DataFrame:
    """Count duplicate primary keys in each table, treating nulls as equal."""
    duplicate_key_count = F.count_if(F.col("count") > 1)
    metrics = [
        total("count").alias("row_count"),
        duplicate_key_count.alias("repeated_keys"),
        total(F.col("count") - 1).alias("surplus_rows"),
        (duplicate_key_count == 0).alias("passed"),
    ]
    return union_labelled(
        "table_name",
        {
            name: df.groupBy(*specs[name].primary_key).count().agg(*metrics)
            for name, df in tables.items()
        },
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """For each star schema foreign key, count the non-null values missing from its dimension.

    Each table's keys are counted in a single pass, and all keys are checked with one join.
    """
    foreign_keys = {
        name: spec.foreign_keys for name, spec in STAR.items() if spec.foreign_keys
    }
    child_key_counts = union_labelled(
        "table_name",
        {name: _key_counts(tables[name], keys) for name, keys in foreign_keys.items()},
    )
    parent_key_counts = union_all(
        _key_counts(tables[parent], [key]) for key, parent in DIMENSION_BY_KEY.items()
    )
    parent_keys = parent_key_counts.select(
        "column_name", "value", F.lit(True).alias("found")
    )
    joined_df = child_key_counts.join(parent_keys, ["column_name", "value"], "left")
    declared_keys = constant_rows(
        child_key_counts.sparkSession,
        table_name=[name for name, keys in foreign_keys.items() for _ in keys],
        column_name=[key for keys in foreign_keys.values() for key in keys],
    )
    parent_by_key = F.create_map(
        *(F.lit(item) for entry in DIMENSION_BY_KEY.items() for item in entry)
    )
    orphan_count = F.when(F.col("found").isNull(), F.col("count"))
    return (
        union_all([joined_df, declared_keys])
        .groupBy(
            "table_name",
            "column_name",
            parent_by_key[F.col("column_name")].alias("parent_table"),
        )
        .agg(
            total("count").alias("checked_rows"),
            total(orphan_count).alias("orphan_rows"),
            F.count(orphan_count).alias("orphan_keys"),
            (F.count(orphan_count) == 0).alias("passed"),
        )
    )


def check_columns(tables: Tables, specs: Mapping[str, TableSpec] = STAR) -> DataFrame:
    """Count nulls and values exceeding the byte limit in each column, with one pass per table."""

    def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        metrics = F.array(*(_column_metrics(name, spec) for name in spec.columns))
        return df.agg(metrics.alias("findings")).select(F.inline("findings"))

    return union_labelled(
        "table_name",
        {name: check_table(df, specs[name]) for name, df in tables.items()},
    )


def get_distinct_classes(*fact_dfs: DataFrame) -> DataFrame:
    """Return the distinct sentiment classes across `fact_dfs`."""
    return union_all(df.select(CLASS_COLUMN) for df in fact_dfs).distinct()


def check_class_domain(*fact_dfs: DataFrame) -> DataFrame:
    """Check that the classes are exactly -1 and 1. Unscored rows and single-class output fail."""
    allowed_classes = constant_rows(
        fact_dfs[0].sparkSession, value=[NEGATIVE, POSITIVE]
    )
    all_classes = union_labelled(
        "observed",
        {
            True: union_all(df.select(CLASS_COLUMN) for df in fact_dfs),
            False: allowed_classes.select(
                F.col("value").cast("int").alias(CLASS_COLUMN)
            ),
        },
    )
    is_expected = F.coalesce(F.col(CLASS_COLUMN).isin(NEGATIVE, POSITIVE), F.lit(False))
    return (
        all_classes.groupBy(CLASS_COLUMN)
        .agg(F.bool_or("observed").alias("observed"))
        .withColumns(
            {"expected": is_expected, "passed": is_expected & F.col("observed")}
        )
    )


def _key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row `count` per `column_name` and non-null `value` for the columns in `keys`."""
    counts = df.groupingSets([[key] for key in keys], *keys).count()
    string_key_counts = counts.select(
        "count", *(F.col(key).cast("string") for key in keys)
    )
    return string_key_counts.unpivot(
        "count", list(keys), "column_name", "value"
    ).filter(F.isnotnull("value"))


def _column_metrics(name: str, spec: TableSpec) -> Column:
    byte_length = (
        F.octet_length(name)
        if spec.columns[name] == "string"
        else F.lit(None).cast("int")
    )
    null_count = F.count_if(F.isnull(name))
    too_long_count = (
        F.count_if(byte_length > spec.widths[name]) if name in spec.widths else F.lit(0)
    )
    violation_count = (
        too_long_count + null_count if name in spec.required else too_long_count
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        null_count.alias("null_rows"),
        too_long_count.cast("bigint").alias("too_long_rows"),
        F.max(byte_length).cast("bigint").alias("max_bytes"),
        (violation_count == 0).alias("passed"),
    )
