"""Check that approximate queries stay within their documented error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelmood.dataset import Dataset
from reelmood.models import queries as text_queries
from reelmood.models.base import SentimentModel
from reelmood.operators import estimates, queries
from tests.compare import to_sorted_rows, sql_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Include the large dataset, since most estimates are exact on smaller inputs."""
    return request.getfixturevalue(request.param)


def assert_is_percentile(value, values, percentile, slack):
    assert value in values
    assert (
        sum(v < value for v in values) <= len(values) * (percentile + slack) / 100 + 1
    )
    assert (
        sum(v <= value for v in values) >= len(values) * (percentile - slack) / 100 - 1
    )


def test_distinct_counts(spark, data_dir):
    exact = sql_rows(
        """SELECT year, count(*), count(DISTINCT cast_id), count(DISTINCT review_id),
                  count(DISTINCT (cast_id, review_id)) FILTER (review_id IS NOT NULL)
           FROM unscored_cast_facts JOIN dim_dates USING (date_id)
           GROUP BY ROLLUP (year) HAVING count(*) > 0""",
        data_dir,
    )
    actual = to_sorted_rows(queries.approx_fact_distincts(spark, data_dir))
    for approx_row, exact_row in zip(actual, exact, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_sentiment_percentiles(spark, data_dir):
    values = [
        value for (value,) in sql_rows("SELECT sentiment FROM title_totals", data_dir)
    ]
    actual = to_sorted_rows(queries.approx_sentiment_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (p, len(values)) for p in (5, 25, 50, 75, 95) if values
    ]
    for percentile, _, value in actual:
        assert_is_percentile(value, values, percentile, slack=0.05)


def test_length_percentiles(spark, data_dir):
    lengths = defaultdict(list)
    lengths_sql = """SELECT 'reviews', len(tokens) FROM review_tokens
              UNION ALL SELECT 'labelled_reviews', len(tokens) FROM corpus_tokens"""
    for corpus, length in sql_rows(lengths_sql, data_dir):
        lengths[corpus].append(length)
    actual = to_sorted_rows(text_queries.approx_review_lengths(spark, data_dir))
    assert len(actual) == 5 * len(lengths)
    for corpus, percentile, text_count, value in actual:
        assert text_count == len(lengths[corpus])
        assert_is_percentile(value, lengths[corpus], percentile, slack=0.05)


def test_frequent_words(spark, data_dir):
    exact = dict(
        sql_rows("SELECT word, count(*) FROM review_words GROUP BY word", data_dir)
    )
    vocabulary = {
        word for (word,) in sql_rows("SELECT word FROM model_words", data_dir)
    }
    tokens = sum(exact.values())
    actual = to_sorted_rows(text_queries.approx_frequent_words(spark, data_dir))
    assert {row[0] for row in actual} >= {
        word for word in exact if exact[word] >= tokens / 10_000
    }
    for word, frequency, in_vocabulary, total_tokens in actual:
        assert exact[word] >= tokens / 20_000
        assert 0 <= exact[word] - frequency <= tokens / 40_000
        assert (in_vocabulary, total_tokens) == (word in vocabulary, tokens)


def test_sampled_positive_shares(spark, data_dir):
    exact = sql_rows(
        """SELECT year(release_date), count(*), avg((own_class = 1)::INT)
           FROM scored_reviews JOIN dated_films ON movie_id = dated_films.id GROUP BY ALL""",
        data_dir,
    )
    actual = to_sorted_rows(queries.sampled_year_sentiment(spark, data_dir))
    for row, (year, fact_count, share) in zip(actual, exact, strict=True):
        assert row[:3] == (year, fact_count, min(fact_count, 400))
        assert row[3] == pytest.approx(share, abs=0.1 if fact_count > 400 else 1e-12)


class CountingModel(SentimentModel):
    def __init__(self, model):
        self.model, self.rows_scored = model, 0

    def predict(self, df, text_col="text"):
        self.rows_scored += df.count()
        return self.model.predict(df, text_col)


def test_duplicates_are_sampled_uniformly_and_only_sample_is_scored(spark, tiny_dir):
    dataset = Dataset(spark, tiny_dir)
    text = F.when(F.col("id") % 3 == 0, "good").otherwise(F.concat(F.lit("bad "), "id"))
    reviews_df = spark.range(30_000).select(
        F.lit("1").alias("film_id"), text.alias("text")
    )
    model = CountingModel(dataset.word_model)
    baseline, repartitioned = (
        to_sorted_rows(
            estimates.sampled_positive_share(dataset.star.dim_films, df, model)
        )
        for df in (reviews_df, reviews_df.repartition(3))
    )
    assert (
        baseline
        == repartitioned
        == [(2019, 30_000, 400, pytest.approx(1 / 3, abs=0.08))]
    )
    assert model.rows_scored <= 2 * 400


def test_film_sampling_is_weighted_by_fact_count(spark, tiny_dir):
    # Film 0 has four rows, so its 500 positive reviews fan out to a quarter of the 8,000 fact rows.
    film_id = F.greatest("id", F.lit(0)).cast("string").alias("film_id")
    films_df = spark.range(-3, 6001).select(
        film_id, F.to_date(F.lit("2019-05-01")).alias("date_id")
    )
    text = F.when(F.col("id") <= 0, "good").otherwise("bad").alias("text")
    reviews_df = spark.range(-499, 6001).select(
        F.col("id").alias("review_id"), film_id, text
    )
    model = Dataset(spark, tiny_dir).word_model
    actual = to_sorted_rows(
        estimates.sampled_positive_share(films_df, reviews_df, model, size=1000)
    )
    assert actual == [(2019, 8000, 1000, pytest.approx(1 / 4, abs=0.05))]
