"""A bag-of-words model that scores a text by summing the weights of its last tokens."""

from __future__ import annotations

import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.functions.sentiment import sentiment_class, sigmoid
from reelmood.models.base import DEFAULT_MAX_LENGTH, SentimentModel
from reelmood.models.lookup import WordLookup
from reelmood.schemas import CLASS_COLUMN


class WordModel(SentimentModel):
    """A linear classifier backed by a table of `word`, `token_id` and `weight`.

    Positive weights indicate positive sentiment. Scores are divided by `weight_scale` to get
    log-odds, so weights can be stored as integer thousandths. Out-of-vocabulary words count
    towards `max_length` but have zero weight.
    """

    def __init__(
        self,
        words: DataFrame,
        max_length: int = DEFAULT_MAX_LENGTH,
        weight_scale: int = 1,
    ):
        self.words = words.select("word", "token_id", "weight")
        self.max_length = max_length
        self.weight_scale = weight_scale
        self._weights = WordLookup(self.words, "weight", default=0)

    @classmethod
    def from_weights(
        cls,
        spark: SparkSession,
        vocabulary: pa.Table,
        weights: np.ndarray,
        max_length: int,
    ) -> WordModel:
        """Build a model from trained `weights` indexed by token id."""
        word_weights = pa.array(weights[vocabulary["token_id"].to_numpy()])
        words = vocabulary.select(["word", "token_id"]).append_column(
            "weight", word_weights
        )
        return cls(spark.createDataFrame(words), max_length)

    def with_max_length(self, max_length: int) -> WordModel:
        """Return a copy with the same weights and the given `max_length`."""
        model = copy.copy(self)
        model.max_length = max_length
        return model

    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the prediction columns and `score`, the unscaled sum of weights."""
        log_odds = F.col("score") / self.weight_scale
        p_positive = sigmoid(log_odds)
        p_negative = sigmoid(-log_odds)
        return self._weights.sums(df, text_col, "score", self.max_length).withColumns(
            {
                "log_odds": log_odds,
                "p_positive": p_positive,
                "p_negative": p_negative,
                CLASS_COLUMN: sentiment_class(p_positive, p_negative),
            }
        )
