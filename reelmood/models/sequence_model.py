"""Classifiers that take padded sequences of token ids as input."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reelmood.functions.sentiment import sentiment_class
from reelmood.functions.text import UNKNOWN_ID
from reelmood.models.base import SentimentModel
from reelmood.models.lookup import collect_words
from reelmood.models.lstm import Network, make_predictor
from reelmood.models.vocabulary import Tokenizer
from reelmood.runtime import broadcast_model, validate_model_size, spread
from reelmood.schemas import CLASS_COLUMN

# Maps a matrix of padded token ids to a matrix of (positive, negative) class probabilities.
Predictor = Callable[[np.ndarray], np.ndarray]

LAYER_COLUMNS = Network._fields[1:]

_MIN_PROBABILITY = 1e-300


class SequenceModel(SentimentModel):
    """Batch inference for any saved network. `load_predictor` runs once per Python worker."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        max_length: int,
        load_predictor: Callable[[], Predictor],
        batch_size: int = 256,
    ):
        self.tokenizer = tokenizer
        self.max_length = max_length
        self._probabilities = predict_batch_udf(
            load_predictor,
            return_type=ArrayType(DoubleType()),
            batch_size=batch_size,
            input_tensor_shapes=[[max_length]],
        )

    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        encoded = self.tokenizer.encode_padded(spread(df), self.max_length, text_col)
        return self.predict_encoded(encoded).drop("padded_ids")

    def predict_encoded(self, df: DataFrame) -> DataFrame:
        """Add prediction columns to a DataFrame that already has `padded_ids`."""
        p_positive = F.col("_probabilities")[0]
        p_negative = F.col("_probabilities")[1]
        epsilon = F.lit(_MIN_PROBABILITY)
        outputs = {
            "log_odds": F.log(
                F.greatest(p_positive, epsilon) / F.greatest(p_negative, epsilon)
            ),
            "p_positive": p_positive,
            "p_negative": p_negative,
            CLASS_COLUMN: sentiment_class(p_positive, p_negative),
        }
        predictions = df.withColumn("_probabilities", self._probabilities("padded_ids"))
        return predictions.withColumns(outputs).drop("_probabilities")


class RecurrentModel(SequenceModel):
    """An embedding, LSTM and softmax network. Inference uses the precision of the weights."""

    def __init__(self, tokenizer: Tokenizer, max_length: int, network: Network):
        self.network = network
        size_bytes = sum(tensor.nbytes for tensor in network)
        weights = broadcast_model(
            tokenizer.words.sparkSession, tuple(network), size_bytes
        )
        super().__init__(
            tokenizer, max_length, lambda: make_predictor(Network(*weights.value))
        )

    @classmethod
    def from_tables(
        cls, words: DataFrame, layers: DataFrame, max_length: int
    ) -> RecurrentModel:
        """Build a model from its vocabulary and layer weight tables.

        `words` has `word`, `token_id` and `embedding`; `layers` is a single row of `LAYER_COLUMNS`.
        """
        row = layers.select(*LAYER_COLUMNS).first()
        layer_weights = {
            name: np.array(row[name], np.float64) for name in LAYER_COLUMNS
        }
        num_ids = words.agg(F.greatest(F.max("token_id"), F.count("*"))).first()[0]
        validate_model_size(num_ids * layer_weights["kernel"][:, 0].nbytes)
        table = collect_words(words.select("word", "token_id", "embedding"))
        token_ids = table["token_id"].to_numpy()
        embedding = np.zeros(
            (token_ids.max(initial=UNKNOWN_ID) + 1, len(layer_weights["kernel"]))
        )
        vectors = table["embedding"].combine_chunks().flatten().to_numpy()
        embedding[token_ids] = vectors.reshape(len(token_ids), embedding.shape[1])
        return cls(Tokenizer(words), max_length, Network(embedding, **layer_weights))

    def to_tables(self) -> tuple[DataFrame, DataFrame]:
        """Serialize the model to the `words` and `layers` DataFrames expected by `from_tables`."""
        spark = self.tokenizer.words.sparkSession
        words = collect_words(self.tokenizer.words)
        vectors = _to_nested_list_array(
            self.network.embedding[words["token_id"].to_numpy()]
        )
        layers = {
            name: _to_nested_list_array(getattr(self.network, name)[None])
            for name in LAYER_COLUMNS
        }
        return (
            spark.createDataFrame(words.append_column("embedding", vectors)),
            spark.createDataFrame(pa.table(layers)),
        )


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    """Convert `values` to an Arrow array of nested float lists, using the first axis as rows."""
    column = pa.array(values.ravel().astype(np.float32))
    for list_size in values.shape[:0:-1]:
        column = pa.FixedSizeListArray.from_arrays(column, list_size).cast(
            pa.list_(column.type)
        )
    return column
