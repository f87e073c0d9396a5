"""Coverage checks that verify every dimension key is present in the fact tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.operators.frames import total, union_labelled
from reelmood.operators.joins import (
    fanout_join,
    semi_join,
    anti_join,
    count_by_key,
    skew_join,
)
from reelmood.operators.star import (
    StagingSource,
    StarSchema,
    filter_acting_credits,
    dated,
    build_review_dimension,
)


class KeySets(NamedTuple):
    """The expected and actual keys of a coverage check."""

    expected: DataFrame
    actual: DataFrame


def find_missing_keys(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the distinct rows of `expected` that are missing from `actual`.

    The inputs can come from any source. Columns are matched by position, and whole rows are
    compared with null-safe equality.
    """
    return (
        _flag_found_keys(expected, actual)
        .filter(~F.col("_found"))
        .select(expected.columns)
    )


def missing_key_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Like `find_missing_keys`, but add each key's row count in `expected` as `source_rows`."""
    missing_df = _flag_found_keys(expected, actual).filter(~F.col("_found"))
    return missing_df.select(*expected.columns, F.col("_expected").alias("source_rows"))


def summarize_missing_keys(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row with the distinct expected and missing key counts and a `passed` flag."""
    missing_count = F.count_if(~F.col("_found"))
    return _flag_found_keys(expected, actual).agg(
        F.count("*").alias("expected_ids"),
        missing_count.alias("missing_ids"),
        (missing_count == 0).alias("passed"),
    )


def get_gate_keys(star: StarSchema) -> dict[str, KeySets]:
    """Return the key sets for the report's two quality gates.

    Reviews of unknown or undated films fail the first gate.
    """
    reviewed_cast = semi_join(star.dim_cast, star.dim_reviews, "film_id")
    return {
        "reviews_in_film_fact": KeySets(
            star.dim_reviews.select("review_id"), star.film_facts.select("review_id")
        ),
        "cast_in_cast_fact": KeySets(
            reviewed_cast.select("cast_id"), star.cast_fact_people
        ),
    }


def find_uncovered_rows(star: StarSchema) -> DataFrame:
    """Return `kind` and `missing_id` for each fact row lost to a missing film, review or person.

    Null IDs are always included. Missing IDs are found first so only they are joined to reviews.
    """
    reviewed_film_ids = star.dim_reviews.select("film_id")
    films, reviews, cast = _find_unreferenced_ids(star)
    return _union_by_kind(
        films=fanout_join(reviewed_film_ids, films, "film_id"),
        reviews=reviews,
        cast=fanout_join(reviewed_film_ids, cast, "film_id").select("cast_id"),
    )


def count_uncovered_rows(star: StarSchema) -> DataFrame:
    """Count the `rows` per `kind` that `find_uncovered_rows` returns, without generating them."""
    reviews_per_film = count_by_key(star.dim_reviews, "film_id", "rows")
    films, reviews, cast = _find_unreferenced_ids(star)
    uncovered = {
        "films": skew_join(films, reviews_per_film, "film_id"),
        "reviews": reviews.withColumn("rows", F.lit(1)),
        "cast": skew_join(cast, reviews_per_film, "film_id"),
    }
    row_count = total("rows").alias("rows")
    return union_labelled(
        "kind", {kind: df.agg(row_count) for kind, df in uncovered.items()}
    )


def find_stale_ids(staging: StagingSource, star: StarSchema) -> DataFrame:
    """Return the distinct dimension IDs in newer `staging` data missing from the facts, by `kind`.

    Only IDs are needed, so semi joins replace the full dimensions and avoid fan-out on duplicates.
    """
    reviews = build_review_dimension(staging.reviews)
    films = semi_join(dated(staging.films), reviews, "film_id")
    titles = films.select(F.col("id_imdb").alias("tconst"))
    roles = semi_join(filter_acting_credits(staging.credits), titles, "tconst")
    cast = semi_join(roles, staging.people, "nconst")
    return _union_by_kind(
        films=find_missing_keys(
            films.select("film_id"), star.film_facts.select("film_id")
        ),
        reviews=find_missing_keys(
            reviews.select("review_id"), star.film_facts.select("review_id")
        ),
        cast=find_missing_keys(cast.select("nconst"), star.cast_fact_people),
    ).filter(F.col("missing_id").isNotNull())


def _flag_found_keys(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct expected key with a `_found` flag.

    Uses a single aggregation so that hot keys are reduced map-side, before the shuffle.
    """
    key_columns = expected.columns
    combined_df = expected.withColumn("_actual", F.lit(False)).union(
        actual.toDF(*key_columns).withColumn("_actual", F.lit(True))
    )
    flagged_df = combined_df.groupBy(key_columns).agg(
        F.bool_or("_actual").alias("_found"),
        F.count_if(~F.col("_actual")).alias("_expected"),
    )
    return flagged_df.filter(F.col("_expected") > 0)


def _find_unreferenced_ids(star: StarSchema) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the IDs of the film, review and cast rows that no fact references."""
    return (
        anti_join(star.dim_films.select("film_id"), star.film_facts, "film_id"),
        anti_join(star.dim_reviews.select("review_id"), star.film_facts, "review_id"),
        anti_join(
            star.dim_cast.select("film_id", "cast_id"), star.cast_fact_people, "cast_id"
        ),
    )


def _union_by_kind(**ids_by_kind: DataFrame) -> DataFrame:
    return union_labelled(
        "kind", {kind: df.toDF("missing_id") for kind, df in ids_by_kind.items()}
    )
