"""Audit of why credits are included in or excluded from the cast dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.joins import skew_join
from reelmood.operators.star import ACTING_CATEGORIES, filter_acting_credits


def classify_credit_matches(
    credits: DataFrame, people: DataFrame, films: DataFrame
) -> DataFrame:
    """Return each credit's `tconst` and `nconst` with its first exclusion reason, or 'matched'."""
    titles = films.groupBy(F.col("id_imdb").alias("tconst")).agg(
        F.bool_or(F.isnotnull("release_date")).alias("dated")
    )
    known_people = people.select("nconst").distinct().withColumn("known", F.lit(True))
    with_films = skew_join(filter_acting_credits(credits), titles, "tconst", "left")
    with_people = skew_join(with_films, known_people, "nconst", "left")
    outcome = (
        F.when(F.col("dated").isNull(), "unknown_title")
        .when(~F.col("dated"), "undated_film")
        .when(F.col("known").isNull(), "unknown_person")
        .otherwise("matched")
    )
    non_acting = credits.filter(
        F.isnull("category") | ~F.col("category").isin(*ACTING_CATEGORIES)
    )
    return with_people.select("tconst", "nconst", outcome.alias("outcome")).union(
        non_acting.select("tconst", "nconst", F.lit("not_acting"))
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count credits, distinct titles and distinct people per outcome."""
    return outcomes.groupBy("outcome").agg(
        F.count("*").alias("credit_rows"),
        F.count_distinct("tconst").alias("distinct_titles"),
        F.count_distinct("nconst").alias("distinct_people"),
    )
