"""Base interface for the sentiment classifiers used by the warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from reelmood.schemas import CLASS_COLUMN

# Truncation keeps the last tokens of a text, since reviews usually end with their conclusion.
DEFAULT_MAX_LENGTH = 500
SHORT_MAX_LENGTH = 30

# Total number of token ids, including the padding and unknown tokens.
DEFAULT_VOCAB_SIZE = 10_000


class SentimentModel(ABC):
    """Classifies each row independently by its text. Null text is treated as empty."""

    @abstractmethod
    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the `p_positive`, `p_negative`, `log_odds` and `review_sentiment_class` columns."""

    def classify(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with its predicted class to keep downstream shuffles small."""
        return self.predict(df, text_col).select(
            *(c for c in df.columns if c != text_col), CLASS_COLUMN
        )
