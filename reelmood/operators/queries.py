"""Predefined star schema and sentiment queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmood.dataset import Dataset
from reelmood.models.base import SHORT_MAX_LENGTH
from reelmood.operators import (
    distribution,
    drilldown,
    estimates,
    identity,
    rankings,
    rollups,
    sentiment,
)
from reelmood.operators.star import DerivedStarSchema

# The release years that the catalogue is meant to cover.
CATALOGUE_YEARS = range(2000, 2021)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: every release date with its year, month and day."""
    return Dataset(spark, data_dir).star.dim_dates


def dim_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film dimension: films that have a release date."""
    return Dataset(spark, data_dir).star.dim_films


def dim_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review dimension, including the review text."""
    return Dataset(spark, data_dir).star.dim_reviews


def dim_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cast dimension: acting credits for films that have a release date."""
    return Dataset(spark, data_dir).star.dim_cast


def fact_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored film fact table: the reviews of each film that has a release date."""
    return Dataset(spark, data_dir).scored_star.film_facts


def fact_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored cast fact table: one row per review and acting credit of its film."""
    return Dataset(spark, data_dir).scored_star.cast_facts


def film_sentiment_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and normalized sentiment per title, highest first."""
    return sentiment.with_normalized_sentiment(
        _title_sentiment(spark, data_dir)
    ).orderBy(rankings.sentiment_desc_order("title"))


def cast_sentiment_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net and normalized sentiment per cast name, inflated by its credit count."""
    normalized = sentiment.with_normalized_sentiment(_name_sentiment(spark, data_dir))
    return normalized.orderBy(rankings.sentiment_desc_order("full_name"))


def year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sentiment per release year, ordered by year."""
    return sentiment.aggregate_by_year(
        Dataset(spark, data_dir).scored_star.summed_film_facts
    ).orderBy("year")


def year_sentiment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot yearly net sentiment into one row with a column per year."""
    yearly = sentiment.aggregate_by_year(
        Dataset(spark, data_dir).scored_star.summed_film_facts
    )
    return sentiment.pivot_years(yearly, CATALOGUE_YEARS)


def votes_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audience vote and review sentiment per release year."""
    dataset = Dataset(spark, data_dir)
    return sentiment.votes_by_year(dataset.films, dataset.scored_star.film_facts)


def describe_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of net sentiment across titles."""
    return distribution.describe(_title_sentiment(spark, data_dir))


def sentiment_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's density curve of net sentiment across titles."""
    return distribution.density(_title_sentiment(spark, data_dir))


def top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by net sentiment."""
    return rankings.best_normalized(_title_sentiment(spark, data_dir), "title")


def top_films_recurrent(
    spark: SparkSession, data_dir: str, max_length: int = SHORT_MAX_LENGTH
) -> DataFrame:
    """Return the top ten titles using predictions from the saved recurrent network.

    The network reads the last `max_length` tokens of each review, by default 30.
    """
    dataset = Dataset(spark, data_dir)
    star = DerivedStarSchema(dataset, dataset.recurrent_model(max_length))
    title_totals = sentiment.aggregate_by_title(star.summed_film_facts, star.dim_films)
    return rankings.best_normalized(title_totals, "title")


def headline_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked title, used as the report's headline."""
    return rankings.best_normalized(_title_sentiment(spark, data_dir), "title", size=1)


def worst_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten titles by net sentiment, lowest first."""
    return rankings.worst_normalized(_title_sentiment(spark, data_dir), "title")


def top_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cast names by the net sentiment of their films."""
    return rankings.best_normalized(_name_sentiment(spark, data_dir), "full_name")


def film_rankings_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten titles by raw sentiment over the fact-film-review join."""
    star = Dataset(spark, data_dir).scored_star
    facts = sentiment.weight_by_review_rows(star.film_facts, star.dim_reviews)
    return rankings.best_and_worst(
        sentiment.aggregate_by_title(facts, star.dim_films), "title"
    )


def top_cast_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cast names by raw sentiment over the fact-cast-review join."""
    star = Dataset(spark, data_dir).scored_star
    facts = sentiment.weight_by_review_rows(star.film_facts, star.dim_reviews)
    return rankings.best(sentiment.aggregate_by_name(facts, star.dim_cast), "full_name")


def film_sentiment_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review totals per film id, without double counting."""
    star = Dataset(spark, data_dir).scored_star
    return drilldown.with_titles(
        drilldown.film_totals(star.film_facts), star.dim_films
    ).select("movie_id", "title", "review_count", "positives", "negatives", "sentiment")


def cast_sentiment_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review totals per person, without double counting."""
    star = Dataset(spark, data_dir).scored_star
    return drilldown.aggregate_by_person(
        drilldown.film_totals(star.film_facts), star.dim_cast
    )


def top_films_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-reviewed films of each release year."""
    star = Dataset(spark, data_dir).scored_star
    return drilldown.top_films_by_year(
        drilldown.film_totals(star.film_facts), star.dim_films
    )


def genre_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review sentiment per genre and release year."""
    dataset = Dataset(spark, data_dir)
    return drilldown.aggregate_by_genre(
        drilldown.film_totals(dataset.scored_star.film_facts), dataset.films
    )


def cast_career_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's review sentiment by year."""
    star = Dataset(spark, data_dir).scored_star
    return drilldown.career_trend(drilldown.film_totals(star.film_facts), star.dim_cast)


def film_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the film fact table from release day to the grand total."""
    return rollups.film_rollup(Dataset(spark, data_dir).scored_star.film_facts)


def cast_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cast fact table by person and release year."""
    star = Dataset(spark, data_dir).scored_star
    return rollups.cast_rollup(star.film_facts, star.dim_cast)


def film_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of film ids connected by shared title keys."""
    return identity.identity_groups(Dataset(spark, data_dir).films)


def approx_fact_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of people, reviews and pairs in the cast fact table."""
    return estimates.distinct_counts_by_year(Dataset(spark, data_dir).star.cast_facts)


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of net sentiment across titles."""
    percentiles = [5, 25, 50, 75, 95]
    return estimates.percentiles(
        _title_sentiment(spark, data_dir), "sentiment", percentiles, count="titles"
    )


def sampled_year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each release year's share of positive reviews by scoring a sample of 400."""
    dataset = Dataset(spark, data_dir)
    star = dataset.star
    return estimates.sampled_positive_share(
        star.dim_films, star.dim_reviews, dataset.word_model
    )


def _title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    star = Dataset(spark, data_dir).scored_star
    return sentiment.aggregate_by_title(star.summed_film_facts, star.dim_films)


def _name_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    star = Dataset(spark, data_dir).scored_star
    return sentiment.aggregate_by_name(star.summed_film_facts, star.dim_cast)
