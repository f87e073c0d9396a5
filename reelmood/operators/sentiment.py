"""Net sentiment per title, name and year, as calculated in the published report.

The report joins facts back to their dimension and groups by the display label. As a result,
entities with the same label are merged, and a fact is counted once per matching dimension row,
so a person's total is multiplied by their credit count. See `drilldown` for per-id totals
without double counting.

Facts are pre-aggregated by key to avoid many-to-many joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.sentiment import (
    REPORT_SCALE,
    net_sentiment,
    normalize_sentiment,
)
from reelmood.operators.joins import count_by_key, skew_join
from reelmood.operators.star import dated
from reelmood.schemas import CLASS_COLUMN


def aggregate_by_title(film_facts: DataFrame, dim_films: DataFrame) -> DataFrame:
    """Return net `sentiment` for each `title` that has facts."""
    joined = skew_join(
        dim_films.select("film_id", "title"), _aggregate_by_film(film_facts), "film_id"
    )
    return joined.groupBy("title").agg(F.sum("sentiment").alias("sentiment"))


def aggregate_by_name(film_facts: DataFrame, dim_cast: DataFrame) -> DataFrame:
    """Return net `sentiment` for each `full_name` that has cast facts.

    Cast facts repeat a film's facts for each credit, so the smaller film fact table is enough.
    """
    joined = skew_join(dim_cast, _aggregate_by_film(film_facts), "film_id", "left")
    cast_totals = joined.groupBy("cast_id", "full_name").agg(
        F.sum("sentiment").alias("sentiment"), F.count("*").alias("credits")
    )
    person_total = F.sum("sentiment").over(Window.partitionBy("cast_id"))
    weighted = cast_totals.select(
        "full_name", (person_total * F.col("credits")).alias("sentiment")
    )
    name_totals = weighted.groupBy("full_name").agg(
        F.sum("sentiment").alias("sentiment")
    )
    return name_totals.filter(F.isnotnull("sentiment"))


def aggregate_by_year(facts: DataFrame) -> DataFrame:
    """Return net `sentiment` for each release `year` that has facts."""
    return facts.groupBy(F.year("date_id").alias("year")).agg(net_sentiment())


def weight_by_review_rows(facts: DataFrame, dim_reviews: DataFrame) -> DataFrame:
    """Weight each fact's class by its review row count, so sums match a join to `dim_reviews`."""
    joined = skew_join(
        facts, count_by_key(dim_reviews, "review_id", "copies"), "review_id"
    )
    return joined.withColumn(
        CLASS_COLUMN, F.col(CLASS_COLUMN) * F.col("copies")
    ).select(facts.columns)


def with_normalized_sentiment(
    df: DataFrame, among: DataFrame | None = None, scale: float = REPORT_SCALE
) -> DataFrame:
    """Add `normalized_sentiment`, relative to the maximum sentiment in `among` (default: `df`)."""
    max_sentiment = (df if among is None else among).agg(F.max("sentiment")).scalar()
    score = normalize_sentiment(F.col("sentiment"), F.col("_best"), scale)
    return (
        df.withColumn("_best", max_sentiment)
        .withColumn("normalized_sentiment", score)
        .drop("_best")
    )


def pivot_years(yearly: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot `aggregate_by_year` output to one row: `y<year>` for `years`, plus `other_years`."""
    filters = {f"y{year}": F.col("year") == year for year in years}
    filters["other_years"] = ~F.col("year").isin(*years)
    return yearly.agg(
        *(
            F.sum(F.when(condition, F.col("sentiment"))).alias(name)
            for name, condition in filters.items()
        )
    )


def votes_by_year(films: DataFrame, film_facts: DataFrame) -> DataFrame:
    """Return the mean audience vote and review sentiment per release year."""
    yearly_votes = (
        dated(films)
        .groupBy(F.year("release_date").alias("year"))
        .agg(
            F.count("*").alias("film_rows"),
            F.try_divide(
                F.sum("vote_average").cast("double"), F.count("vote_average")
            ).alias("avg_vote"),
        )
    )
    yearly_sentiment = film_facts.groupBy(F.year("date_id").alias("year")).agg(
        F.count("*").alias("fact_rows"),
        net_sentiment(),
        F.avg(CLASS_COLUMN).alias("mean_sentiment"),
    )
    return yearly_votes.join(yearly_sentiment, "year", "left").fillna(0, "fact_rows")


def _aggregate_by_film(film_facts: DataFrame) -> DataFrame:
    return film_facts.groupBy("film_id").agg(net_sentiment())
