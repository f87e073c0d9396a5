"""The star schema: four dimensions, and two fact tables linking reviews to films and cast.

Inputs are not deduplicated, so duplicate rows fan out in joins; `quality` reports them.
`date_id` is always a film's release date, since reviews have no date of their own.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.sentiment import UNSCORED
from reelmood.models.base import SentimentModel
from reelmood.operators.joins import (
    Join,
    fanout_join,
    has_hot_key,
    semi_join,
    skew_join,
)
from reelmood.operators.updates import max_score_per_key, with_max_score, with_scores
from reelmood.schemas import CAST_FACTS, CLASS_COLUMN, FILM_FACTS, STAR
from reelmood.sources.buckets import BucketSpec

# The credit categories that count as acting (exact match).
ACTING_CATEGORIES = ("actor", "actress")

_CREDITS_PER_LIST = 64

# Temp view names are session-scoped, and several star schemas may share a session.
_VIEW_NAMING_LOCK = threading.Lock()


class StagingSource(Protocol):
    """A source that provides the four staging tables."""

    films: DataFrame
    reviews: DataFrame
    credits: DataFrame
    people: DataFrame


class StagingFrames(NamedTuple):
    """Staging tables backed by existing DataFrames."""

    films: DataFrame
    reviews: DataFrame
    credits: DataFrame
    people: DataFrame


def dated(films: DataFrame) -> DataFrame:
    """Filter to staged films with a release date and add `film_id`, the id cast to string."""
    films = films.filter(F.col("release_date").isNotNull())
    return films.withColumn("film_id", F.col("id").cast("string"))


def filter_acting_credits(credits: DataFrame) -> DataFrame:
    return credits.filter(F.col("category").isin(*ACTING_CATEGORIES))


def build_date_dimension(films: DataFrame) -> DataFrame:
    """Return one row per distinct release date."""
    dates = dated(films).select(F.col("release_date").alias("date_id")).distinct()
    return dates.withColumns(
        {
            "year": F.year("date_id"),
            "month": F.month("date_id"),
            "day": F.day("date_id"),
        }
    )


def build_film_dimension(films: DataFrame) -> DataFrame:
    """Return one row per staged film that has a release date."""
    return dated(films).select(
        "film_id", F.col("release_date").alias("date_id"), "title"
    )


def build_review_dimension(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per staged review, including reviews with no matching film."""
    return reviews.select(
        F.col("id").alias("review_id"),
        F.col("movie_id").cast("string").alias("film_id"),
        F.col("content").alias("text"),
        *extra_columns,
    )


def cast_dimension(
    credits: DataFrame, people: DataFrame, films: DataFrame, join: Join = skew_join
) -> DataFrame:
    """Return one row per acting credit that matches a person and a film with a release date.

    Credits reference films by title key and reviews by film id; the films table maps between them.
    Films are joined first, because most credits belong to titles outside the catalogue.
    """
    roles = filter_acting_credits(credits).select(
        "tconst", F.col("nconst").alias("cast_id")
    )
    film_keys = dated(films).select(F.col("id_imdb").alias("tconst"), "film_id")
    names = people.select(
        F.col("nconst").alias("cast_id"), F.col("primaryname").alias("full_name")
    )
    joined = join(join(roles, film_keys, "tconst"), names, "cast_id")
    return joined.select(*STAR["dim_cast"].columns)


def film_facts(
    dim_films: DataFrame, review_scores: DataFrame, join: Join = skew_join
) -> DataFrame:
    """Build one fact row per matching pair of film and review rows.

    `review_scores` must contain the film id, review id and sentiment class.
    """
    reviews = review_scores.select("film_id", "review_id", CLASS_COLUMN)
    joined = join(reviews, dim_films.select("film_id", "date_id"), "film_id")
    return joined.select(*STAR[FILM_FACTS].columns)


def unscored_film_facts(
    dim_films: DataFrame, dim_reviews: DataFrame, join: Join = skew_join
) -> DataFrame:
    return film_facts(
        dim_films, dim_reviews.withColumn(CLASS_COLUMN, F.lit(UNSCORED)), join
    )


def cast_facts(dim_cast: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each film fact to every acting credit of its film."""
    joined = fanout_join(facts, dim_cast.select("film_id", "cast_id"), "film_id")
    return joined.select(*STAR[CAST_FACTS].columns)


def bucketed_cast_facts(
    dim_cast: DataFrame, facts: DataFrame, buckets: BucketSpec
) -> DataFrame:
    """Build `cast_facts` bucketed by review id, without shuffling the exploded rows.

    Film facts are shuffled with small arrays of their film's credits, then exploded in place.
    """
    num_chunks = F.ceil(F.count("*") / _CREDITS_PER_LIST).alias("n_lists")
    roles = dim_cast.groupBy("film_id", "cast_id").count()
    roles = skew_join(roles, roles.groupBy("film_id").agg(num_chunks), "film_id")
    chunks = roles.groupBy(
        "film_id", F.pmod(F.hash("cast_id"), "n_lists").alias("list_no")
    )
    chunks = chunks.agg(
        F.sort_array(F.collect_list(F.struct("cast_id", "count"))).alias("roles")
    )
    bucketed = buckets.arrange(fanout_join(facts, chunks.drop("list_no"), "film_id"))
    per_role = bucketed.select(*facts.columns, F.inline("roles"))
    per_credit = per_role.withColumn("credit", F.explode(F.sequence(F.lit(1), "count")))
    return per_credit.select(*STAR[CAST_FACTS].columns)


class StarSchema:
    """Base class exposing the six star schema tables, independent of their source."""

    dim_dates: DataFrame
    dim_films: DataFrame
    dim_cast: DataFrame
    dim_reviews: DataFrame
    film_facts: DataFrame
    cast_facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by their declared names."""
        return {
            "dim_dates": self.dim_dates,
            "dim_films": self.dim_films,
            "dim_cast": self.dim_cast,
            "dim_reviews": self.dim_reviews,
            FILM_FACTS: self.film_facts,
            CAST_FACTS: self.cast_facts,
        }

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Register the tables as temp views and run SQL, binding `parameters` to `:name` markers."""
        with _VIEW_NAMING_LOCK:
            for name, df in self.tables().items():
                df.createOrReplaceTempView(name)
            return self.dim_dates.sparkSession.sql(statement, parameters or None)

    @property
    def summed_film_facts(self) -> DataFrame:
        """Rows with the same class totals per `film_id` and `date_id` as the film fact table."""
        return self.film_facts.drop("review_id")

    @property
    def cast_fact_classes(self) -> DataFrame:
        """The sentiment classes in the cast fact table, possibly with duplicates."""
        return self.cast_facts.select(CLASS_COLUMN)

    @property
    def cast_fact_people(self) -> DataFrame:
        """The `cast_id` values in the cast fact table, possibly with duplicates."""
        return self.cast_facts.select("cast_id")


@dataclass(frozen=True)
class DataFrameStarSchema(StarSchema):
    """A star schema backed by existing DataFrames."""

    dim_dates: DataFrame
    dim_films: DataFrame
    dim_cast: DataFrame
    dim_reviews: DataFrame
    film_facts: DataFrame
    cast_facts: DataFrame


class DerivedStarSchema(StarSchema):
    """A star schema derived lazily from staging. Without a model its facts are unscored.

    Sums and distinct values are computed without building the fact tables.
    """

    def __init__(self, staging: StagingSource, model: SentimentModel | None = None):
        self._staging = staging
        self._model = model

    @cached_property
    def dim_dates(self) -> DataFrame:
        return build_date_dimension(self._staging.films)

    @cached_property
    def dim_films(self) -> DataFrame:
        return build_film_dimension(self._staging.films)

    @cached_property
    def dim_cast(self) -> DataFrame:
        return cast_dimension(
            self._staging.credits, self._staging.people, self._staging.films
        )

    @cached_property
    def dim_reviews(self) -> DataFrame:
        return build_review_dimension(self._staging.reviews)

    @cached_property
    def film_facts(self) -> DataFrame:
        return film_facts(self.dim_films, self._verdicts)

    @cached_property
    def cast_facts(self) -> DataFrame:
        return cast_facts(self.dim_cast, self.film_facts)

    @property
    def summed_film_facts(self) -> DataFrame:
        per_film = self._verdicts.groupBy("film_id").agg(
            F.sum(CLASS_COLUMN).alias(CLASS_COLUMN)
        )
        return skew_join(
            self.dim_films.select("film_id", "date_id"), per_film, "film_id"
        )

    @property
    def cast_fact_classes(self) -> DataFrame:
        per_film = self._verdicts.select("film_id", CLASS_COLUMN).distinct()
        return semi_join(per_film, self.dim_cast, "film_id").select(CLASS_COLUMN)

    @property
    def cast_fact_people(self) -> DataFrame:
        return semi_join(self.dim_cast, self.dim_reviews, "film_id").select("cast_id")

    @cached_property
    def _verdicts(self) -> DataFrame:
        """Each review row's film id, review id and the sentiment class assigned to its facts."""
        reviews = self.dim_reviews
        unscored = reviews.drop("text").withColumn(CLASS_COLUMN, F.lit(UNSCORED))
        if self._model is None:
            return unscored
        if has_hot_key(reviews.filter(F.isnotnull("review_id")), "review_id"):
            return with_scores(
                unscored, max_score_per_key(self._model.classify(reviews))
            )
        return with_max_score(self._model.classify(reviews))
