"""Rollups of the two fact tables, each with all aggregation levels in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.sentiment import net_sentiment, sentiment_counts
from reelmood.operators.joins import skew_join


def film_rollup(film_facts: DataFrame) -> DataFrame:
    """Aggregate film facts by release day, month and year, with a grand total."""
    measures = ["fact_rows", "positives", "negatives", "sentiment"]
    per_date = film_facts.groupBy("date_id").agg(
        F.count("*").alias("fact_rows"), *sentiment_counts()
    )
    date_parts = {
        "year": F.year("date_id"),
        "month": F.month("date_id"),
        "day": F.day("date_id"),
    }
    level = _grouping_level(
        {0b000: "day", 0b001: "month", 0b011: "year", 0b111: "total"}
    )
    return (
        per_date.withColumns(date_parts)
        .rollup(*date_parts)
        .agg(level, *(F.sum(name).alias(name) for name in measures))
        .select("level", *date_parts, *measures)
    )


def cast_rollup(film_facts: DataFrame, dim_cast: DataFrame) -> DataFrame:
    """Aggregate cast facts by person and year, by person and by year, with a grand total.

    Credits are joined to pre-aggregated review groups, so the cast fact table is never built.
    An output row covers either all of a review group or none of it, so its distinct review count
    is the sum of the sizes of its distinct review groups.
    """
    credit_counts = dim_cast.groupBy("film_id", "cast_id").agg(
        F.count("*").alias("credits")
    )
    joined = skew_join(_aggregate_review_groups(film_facts), credit_counts, "film_id")
    grouping_sets = [["cast_id", "year"], ["cast_id"], ["year"], []]
    per_review_group = joined.groupingSets(
        [["bundle", *columns] for columns in grouping_sets], "bundle", "cast_id", "year"
    ).agg(
        _grouping_level({0b00: "cast_year", 0b01: "cast", 0b10: "year", 0b11: "total"}),
        F.sum(F.col("fact_rows") * F.col("credits")).alias("fact_rows"),
        F.max("reviews").alias("distinct_reviews"),
        F.sum(F.col("sentiment") * F.col("credits")).alias("sentiment"),
    )
    return per_review_group.groupBy("level", "cast_id", "year").agg(
        *(
            F.sum(name).alias(name)
            for name in ("fact_rows", "distinct_reviews", "sentiment")
        )
    )


def _aggregate_review_groups(film_facts: DataFrame) -> DataFrame:
    """Aggregate facts by film, year and `bundle`, which splits review ids into disjoint groups.

    Reviews that belong to a single film form that film's group. A review id shared by several
    films gets its own group.
    """
    multi_film_reviews = (
        film_facts.groupBy("review_id")
        .agg(F.count_distinct("film_id").alias("films"))
        .filter(F.col("films") > 1)
    )
    group_key = F.when(
        F.col("films").isNull(), F.concat(F.lit("film "), "film_id")
    ).otherwise(F.concat(F.lit("review "), "review_id"))
    return (
        skew_join(film_facts, multi_film_reviews, "review_id", "left")
        .groupBy("film_id", F.year("date_id").alias("year"), group_key.alias("bundle"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("review_id").alias("reviews"),
            net_sentiment(),
        )
    )


def _grouping_level(level_names: dict[int, str]) -> Column:
    """Map `grouping_id`, a bitmask of the rolled-up columns, to a level name. Use inside `agg`."""
    lookup = F.create_map(
        *(F.lit(item) for entry in level_names.items() for item in entry)
    )
    return lookup[F.grouping_id().cast("int")].alias("level")
