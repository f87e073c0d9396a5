"""Build and publish the dated sentiment report, with all sections in a single table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmood.functions.sentiment import REPORT_SCALE
from reelmood.operators import distribution, rankings, sentiment
from reelmood.operators.frames import union_labelled
from reelmood.operators.star import StarSchema
from reelmood.runtime import materialized
from reelmood.sources.stored import Table

SECTION_COLUMNS = {
    "position": "int",
    "label": "string",
    "sentiment": "double",
    "value": "double",
}


class ReportSql(NamedTuple):
    """Optional SQL queries against the star tables that override the default aggregations.

    Each statement returns two columns: a title, year or name, and its sentiment.
    """

    films: str | None = None
    years: str | None = None
    cast: str | None = None


def publish_report(
    star: StarSchema,
    report_dir: str,
    as_of: datetime,
    scale: float = REPORT_SCALE,
    sql_overrides: ReportSql = ReportSql(),
) -> DataFrame:
    """Write the report to `<report_dir>/<as_of in epoch seconds>` and return its rows.

    `as_of` labels the report and does not filter the data; a naive datetime is treated as UTC.
    Republishing with the same timestamp overwrites only that report.

    The sections are 'headline', 'top_films', 'worst_films' and 'top_cast', whose `value` is the
    normalized score; 'density', the distribution curve; and 'years', the yearly series.
    """

    def resolve_totals(statement: str | None, default_df: DataFrame) -> DataFrame:
        return (
            star.sql(statement).toDF(*default_df.columns) if statement else default_df
        )

    facts = star.summed_film_facts
    film_totals = resolve_totals(
        sql_overrides.films, sentiment.aggregate_by_title(facts, star.dim_films)
    )
    year_totals = resolve_totals(
        sql_overrides.years, sentiment.aggregate_by_year(facts)
    )
    cast_totals = resolve_totals(
        sql_overrides.cast, sentiment.aggregate_by_name(facts, star.dim_cast)
    )
    table = report_table(facts.sparkSession, report_dir, as_of)
    with materialized(film_totals) as materialized_film_totals:
        report_df = _build_sections(
            materialized_film_totals, year_totals, cast_totals, scale
        ).repartition(1)
        return table.replace(
            report_df, {"title": f"What audiences think of films ({as_of:%Y-%m-%d})"}
        )


def report_table(spark: SparkSession, report_dir: str, as_of: datetime) -> Table:
    """Return the report table for `as_of`. The title is stored in its `notes` metadata."""
    report_time = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    return Table(spark, f"{report_dir}/{int(report_time.timestamp())}")


def section(df: DataFrame, **column_mapping: str) -> DataFrame:
    """Conform `df` to the section schema. `column_mapping` maps output to source column names."""

    def build_column(name: str) -> Column:
        source_col = column_mapping.get(name, name)
        value = F.col(source_col) if source_col in df.columns else F.lit(None)
        return value.cast(SECTION_COLUMNS[name]).alias(name)

    return df.select(*map(build_column, SECTION_COLUMNS))


def with_position(df: DataFrame, order_col: str) -> DataFrame:
    """Add a `position` row number. The window is unpartitioned, so use only on small sections."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(order_col)))


def _build_sections(
    film_totals: DataFrame, year_totals: DataFrame, cast_totals: DataFrame, scale: float
) -> DataFrame:
    def build_ranking_section(
        rank_fn: Callable[..., DataFrame], totals: DataFrame, label_col: str
    ) -> DataFrame:
        ranked_df = rank_fn(totals, label_col, scale=scale)
        return section(ranked_df, label=label_col, value="normalized_sentiment")

    top_films = build_ranking_section(rankings.best_normalized, film_totals, "title")
    return union_labelled(
        "section",
        {
            "headline": top_films.filter(F.col("position") == 1),
            "top_films": top_films,
            "worst_films": build_ranking_section(
                rankings.worst_normalized, film_totals, "title"
            ),
            "top_cast": build_ranking_section(
                rankings.best_normalized, cast_totals, "full_name"
            ),
            "density": section(distribution.density(film_totals), value="density"),
            "years": section(with_position(year_totals, "year"), label="year"),
        },
    )
