"""Profiling metrics for monitoring the star schema tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.sentiment import UNSCORED, net_sentiment
from reelmood.operators.frames import total, union_all, union_labelled
from reelmood.operators.star import StarSchema
from reelmood.schemas import (
    CAST_FACTS,
    CLASS_COLUMN,
    FILM_FACTS,
    DIMENSION_BY_KEY,
    STAR,
)

_FACTS = (FILM_FACTS, CAST_FACTS)
_ID_COLUMNS = {table: key for key, table in DIMENSION_BY_KEY.items()} | {
    FILM_FACTS: "review_id",
    CAST_FACTS: "cast_id",
}


def row_counts(star: StarSchema) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    counts = {name: df.agg(row_count) for name, df in star.tables().items()}
    return union_labelled("table_name", counts)


def profile_tables(star: StarSchema) -> DataFrame:
    """Count the rows, distinct values of the main id column and unscored rows in each table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(_ID_COLUMNS[table_name]).alias("distinct_ids"),
            (
                _count_unscored_rows()
                if CLASS_COLUMN in df.columns
                else total(F.lit(0)).alias("unscored_rows")
            ),
        )

    return union_labelled(
        "table_name",
        {name: profile_table(name, df) for name, df in star.tables().items()},
    )


def profile_facts_by_class(star: StarSchema) -> DataFrame:
    """Count rows and distinct reviews by fact table and sentiment class."""
    return (
        _union_facts(star)
        .groupBy("table_name", CLASS_COLUMN)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("review_id").alias("distinct_reviews"),
        )
    )


def profile_facts_by_year(star: StarSchema) -> DataFrame:
    """Return total and unscored row counts and net sentiment by fact table and release year."""
    return (
        _union_facts(star)
        .groupBy("table_name", F.year("date_id").alias("year"))
        .agg(F.count("*").alias("fact_rows"), _count_unscored_rows(), net_sentiment())
    )


def profile_facts_by_review(star: StarSchema) -> DataFrame:
    """Count rows by fact table, review id and sentiment class."""
    by_review = _union_facts(star).groupBy("table_name", "review_id", CLASS_COLUMN)
    return by_review.agg(F.count("*").alias("fact_rows"))


def profile_growth(before: StarSchema, after: StarSchema) -> DataFrame:
    """Compare two snapshots by table and release year: row counts, plus net sentiment for facts."""

    def aggregate_by_year(df: DataFrame, suffix: str) -> DataFrame:
        year = F.year("date_id") if "date_id" in df.columns else F.lit(None).cast("int")
        sentiment_class = (
            F.col(CLASS_COLUMN) if CLASS_COLUMN in df.columns else F.lit(0)
        )
        return df.groupBy(year.alias("year")).agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.sum(sentiment_class).alias(f"sentiment_{suffix}"),
        )

    snapshots = {"before": before, "after": after}
    is_fact = F.col("table_name").isin(*_FACTS)
    counts = union_all(
        union_labelled(
            "table_name",
            {name: aggregate_by_year(df, suffix) for name, df in star.tables().items()},
        )
        for suffix, star in snapshots.items()
    )
    return counts.groupBy("table_name", "year").agg(
        *(total(f"rows_{suffix}").alias(f"rows_{suffix}") for suffix in snapshots),
        *(
            F.when(is_fact, total(f"sentiment_{suffix}")).alias(f"sentiment_{suffix}")
            for suffix in snapshots
        ),
    )


def profile_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return the type, row count and distinct count of each star table column in `database`."""

    def profile_columns(df: DataFrame) -> DataFrame:
        metrics = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_distinct(name).alias("distinct_values"),
            )
            for name, data_type in df.dtypes
        )
        return df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))

    return union_labelled(
        "table_name",
        {name: profile_columns(spark.table(f"{database}.{name}")) for name in STAR},
    )


def _union_facts(star: StarSchema) -> DataFrame:
    return union_labelled(
        "table_name", {FILM_FACTS: star.film_facts, CAST_FACTS: star.cast_facts}
    )


def _count_unscored_rows() -> Column:
    return F.count_if(F.col(CLASS_COLUMN) == UNSCORED).alias("unscored_rows")
