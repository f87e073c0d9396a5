"""Predefined text preprocessing, scoring and training queries over a directory of input tables.

Queries that save a vocabulary or model write to `location`, by default a new working directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.dataset import Dataset
from reelmood.functions.text import UNKNOWN_ID, pad, token_count, tokens
from reelmood.models import selection, vocabulary, word_epochs
from reelmood.models.base import (
    DEFAULT_MAX_LENGTH,
    DEFAULT_VOCAB_SIZE,
    SHORT_MAX_LENGTH,
)
from reelmood.models.embeddings import learn_embeddings
from reelmood.models.store import save_model
from reelmood.models.vocabulary import Tokenizer
from reelmood.operators import estimates
from reelmood.operators.frames import union_labelled
from reelmood.runtime import new_work_folder
from reelmood.schemas import CLASS_COLUMN
from reelmood.sources.stored import Table

SEQUENCE_LENGTHS = [SHORT_MAX_LENGTH, DEFAULT_MAX_LENGTH]


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens and token count of each review."""
    reviews = Dataset(spark, data_dir).star.dim_reviews
    tokenized = reviews.select("review_id", tokens("text").alias("tokens"))
    return tokenized.withColumn("token_count", F.size("tokens"))


def fit_vocabulary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Fit the vocabulary on the labelled corpus and save it."""
    vocab_df = vocabulary.fit_vocabulary(Dataset(spark, data_dir).labelled_reviews)
    return Table(spark, location or new_work_folder(spark, "vocabulary")).replace(
        vocab_df
    )


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review as token ids using the saved tokenizer."""
    data = Dataset(spark, data_dir)
    encoded_df = Tokenizer(data.word_model.words).encode(data.star.dim_reviews)
    unknown_count = F.size("token_ids") - F.size(
        F.array_remove("token_ids", UNKNOWN_ID)
    )
    return encoded_df.select(
        "review_id", "token_ids", unknown_count.alias("unknown_tokens")
    )


def pad_sequences(
    spark: SparkSession, data_dir: str, length: int = SHORT_MAX_LENGTH
) -> DataFrame:
    """Pad or truncate each encoded review to `length` tokens, flagging truncated reviews."""
    data = Dataset(spark, data_dir)
    return (
        Tokenizer(data.word_model.words)
        .encode(data.star.dim_reviews)
        .select(
            "review_id",
            pad("token_ids", length).alias("padded_ids"),
            F.least(F.size("token_ids"), F.lit(length)).alias("kept_tokens"),
            (F.size("token_ids") > length).alias("truncated"),
        )
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved tokenizer's coverage and truncation on the training and live texts."""
    data = Dataset(spark, data_dir)
    return vocabulary.compute_coverage(
        _corpora(data), data.word_model.words, SEQUENCE_LENGTHS
    )


def approx_review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate token count percentiles to help choose the sequence length."""
    texts = union_labelled("corpus", _corpora(Dataset(spark, data_dir)))
    lengths = texts.select("corpus", token_count("text").alias("token_count"))
    percentiles = [50, 75, 90, 95, 99]
    return estimates.percentiles(
        lengths, "token_count", percentiles, count="texts", by=["corpus"]
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in the live reviews. Out-of-vocabulary ones signal a need to retrain."""
    data = Dataset(spark, data_dir)
    vocab_df = data.word_model.words.select("word", F.lit(True).alias("in_vocabulary"))
    return (
        estimates.frequent_words(data.star.dim_reviews)
        .join(vocab_df, "word", "left")
        .fillna(False, "in_vocabulary")
        .select("word", "frequency", "in_vocabulary", "total_tokens")
    )


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's score, probabilities and class with the saved word model."""
    data = Dataset(spark, data_dir)
    return data.word_model.predict(data.star.dim_reviews).select(
        "review_id",
        F.col("score").cast("bigint"),
        "p_positive",
        "p_negative",
        CLASS_COLUMN,
    )


def score_reviews_recurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's probabilities and class with the saved recurrent network."""
    data = Dataset(spark, data_dir)
    reviews = data.star.dim_reviews.select("review_id", "text")
    predictions = data.recurrent_model(SHORT_MAX_LENGTH).predict(reviews)
    return predictions.select("review_id", "p_positive", "p_negative", CLASS_COLUMN)


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a 64-dimensional embedding for each vocabulary word."""
    return learn_embeddings(Dataset(spark, data_dir).labelled_reviews)


def _corpora(data: Dataset) -> dict[str, DataFrame]:
    return {"labelled_reviews": data.labelled_reviews, "reviews": data.star.dim_reviews}
