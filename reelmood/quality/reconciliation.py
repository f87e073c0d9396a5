"""Row count reconciliation between the star schema and its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.frames import total, union_all, union_labelled
from reelmood.operators.joins import count_by_key, skew_join
from reelmood.operators.star import (
    StagingSource,
    StarSchema,
    filter_acting_credits,
    dated,
)


def reconcile(staging: StagingSource, star: StarSchema) -> DataFrame:
    """Return `check_name`, `source_count`, `target_count` and `passed` for six row count checks.

    Source films are counted by `id_imdb`, so a dated film without one fails the 'films' check.
    Expected join cardinality is computed from per-key counts, without running the full join.
    """
    films = dated(staging.films)
    reviews_per_film = count_by_key(star.dim_reviews, "film_id", "reviews")

    def count_expected_facts(dimension: DataFrame) -> DataFrame:
        return skew_join(dimension, reviews_per_film, "film_id").agg(total("reviews"))

    counts = {
        "dates": (films.agg(F.count_distinct("release_date")), _count(star.dim_dates)),
        "films": (_count(films, "id_imdb"), _count(star.dim_films, "film_id")),
        "reviews": (
            _count(staging.reviews, "id"),
            _count(star.dim_reviews, "review_id"),
        ),
        "cast": (_expected_cast_rows(staging), _count(star.dim_cast)),
        "film_facts": (count_expected_facts(star.dim_films), _count(star.film_facts)),
        "cast_facts": (count_expected_facts(star.dim_cast), _count(star.cast_facts)),
    }
    combined_counts = {
        name: union_all([source.toDF("source_count"), target.toDF("target_count")])
        for name, (source, target) in counts.items()
    }
    source_count = F.max("source_count")
    target_count = F.max("target_count")
    return (
        union_labelled("check_name", combined_counts)
        .groupBy("check_name")
        .agg(
            source_count.alias("source_count"),
            target_count.alias("target_count"),
            (source_count == target_count).alias("passed"),
        )
    )


def _count(df: DataFrame, column: str = "*") -> DataFrame:
    return df.agg(F.count(column))


def _expected_cast_rows(staging: StagingSource) -> DataFrame:
    titles = dated(staging.films).select(F.col("id_imdb").alias("tconst"))
    roles = skew_join(
        filter_acting_credits(staging.credits),
        count_by_key(titles, "tconst", "films"),
        "tconst",
    )
    matched_roles = skew_join(
        roles, count_by_key(staging.people, "nconst", "names"), "nconst"
    )
    return matched_roles.agg(total(F.col("films") * F.col("names")))
