"""Deduplicated totals per film and person, grouped by id so identical names are not merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.sentiment import sentiment_counts
from reelmood.functions.strict_json import json_integers
from reelmood.operators.frames import top_n_per_group
from reelmood.operators.joins import skew_join
from reelmood.operators.rankings import RANKING_SIZE
from reelmood.operators.star import dated
from reelmood.schemas import CLASS_COLUMN


def film_totals(film_facts: DataFrame) -> DataFrame:
    """Return each reviewed film's first release `year` and sentiment counts over distinct reviews.

    The other functions in this module take these totals as input.
    """
    reviews = (
        film_facts.filter(F.col("review_id").isNotNull())
        .groupBy("film_id", "review_id")
        .agg(F.max(CLASS_COLUMN).alias(CLASS_COLUMN), F.min("date_id").alias("date_id"))
    )
    return reviews.groupBy("film_id").agg(
        F.year(F.min("date_id")).alias("year"),
        F.count("*").alias("review_count"),
        *sentiment_counts(),
    )


def with_titles(totals: DataFrame, dim_films: DataFrame) -> DataFrame:
    """Add each film's numeric `movie_id` and `title` (first in sort order if it has several)."""
    titles = dim_films.groupBy("film_id").agg(F.min("title").alias("title"))
    return totals.join(titles, "film_id").withColumn(
        "movie_id", F.col("film_id").cast("bigint")
    )


def top_films_by_year(
    totals: DataFrame, dim_films: DataFrame, n: int = RANKING_SIZE
) -> DataFrame:
    """Return the top `n` films per year by net sentiment, breaking ties by ascending id."""
    order_by = [F.desc("sentiment"), "movie_id"]
    return top_n_per_group(with_titles(totals, dim_films), "year", order_by, n).select(
        "year", "position", "movie_id", "title", "review_count", "sentiment"
    )


def aggregate_by_genre(totals: DataFrame, films: DataFrame) -> DataFrame:
    """Aggregate film totals by genre and year.

    A film counts fully in each of its genres. Films with no genre fall under a null `genre_id`.
    """
    genre_id = F.explode(json_integers(F.col("genre_ids"))).alias("genre_id")
    film_genres = dated(films).select("film_id", genre_id).distinct()
    return (
        totals.join(film_genres, "film_id", "left")
        .groupBy("genre_id", "year")
        .agg(
            F.count("*").alias("film_count"),
            *_sums(),
            (F.sum("positives") / F.sum("review_count")).alias("positive_share"),
        )
    )


def aggregate_by_person(totals: DataFrame, dim_cast: DataFrame) -> DataFrame:
    """Aggregate film totals by cast member, keeping the `full_name` that sorts first."""
    names = dim_cast.groupBy("cast_id", "film_id").agg(
        F.min("full_name").alias("full_name")
    )
    return (
        skew_join(names, totals, "film_id")
        .groupBy("cast_id")
        .agg(
            F.min("full_name").alias("full_name"),
            F.count("*").alias("reviewed_films"),
            *_sums(),
        )
    )


def career_trend(totals: DataFrame, dim_cast: DataFrame) -> DataFrame:
    """Return each person's yearly sentiment, running total and change since their previous year.

    The window runs after aggregation, so each partition has one row per year regardless of how
    many roles the person has.
    """
    roles = dim_cast.select("cast_id", "film_id").distinct()
    yearly_totals = (
        skew_join(roles, totals, "film_id").groupBy("cast_id", "year").agg(*_sums())
    )
    window = Window.partitionBy("cast_id").orderBy("year")
    return yearly_totals.withColumns(
        {
            "running_sentiment": F.sum("sentiment").over(window),
            "sentiment_change": F.col("sentiment") - F.lag("sentiment").over(window),
        }
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("review_count", "sentiment")]
