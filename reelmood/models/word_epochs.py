"""Train word weights with full-batch gradient descent, one step per epoch.

The corpus is encoded once. Each epoch is a single pass in which every task pre-aggregates its rows
to one value per word, so the shuffle does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions import arrow_text
from reelmood.functions.text import FIRST_WORD_ID
from reelmood.models.base import DEFAULT_MAX_LENGTH, DEFAULT_VOCAB_SIZE
from reelmood.models.evaluation import learning_curve
from reelmood.models.examples import training_part
from reelmood.models.lookup import collect_words
from reelmood.models.rmsprop import RMSprop
from reelmood.models.vocabulary import Tokenizer, index_top_words, word_counts
from reelmood.models.word_model import WordModel
from reelmood.operators.frames import materialize_locally
from reelmood.runtime import materialized

# Maps a batch of token id sequences and their labels to one value per text.
TextValue = Callable[[pa.ListArray, np.ndarray], np.ndarray]


def finetune(
    model: WordModel,
    examples: DataFrame,
    epochs: int = 5,
    optimizer: RMSprop = RMSprop(),
) -> WordModel:
    """Fine-tune `model` on labelled `examples`. Words absent from them keep their weights."""
    words = collect_words(model.words)
    token_ids = words["token_id"].to_numpy()
    weights, mean_squares = np.zeros((2, token_ids.max(initial=FIRST_WORD_ID) + 1))
    weights[token_ids] = words["weight"].to_numpy() / model.weight_scale

    encoded = Tokenizer(model.words).encode(examples, last=model.max_length)
    with materialized(encoded.select("token_ids", "sentiment")) as encoded:
        row_count = max(encoded.count(), 1)
        for _ in range(epochs):
            optimizer.step(
                weights, mean_squares, _summed_gradient(encoded, weights) / row_count
            )
    return WordModel.from_weights(
        examples.sparkSession, words, weights, model.max_length
    )


def weight_changes(
    before: WordModel, after: WordModel, tolerance: float = 1e-6
) -> DataFrame:
    """Return each word's `old_weight` and `new_weight` as log-odds.

    New weights with a magnitude below `tolerance` are reported as 0.
    """

    def select_weights(model: WordModel, name: str) -> DataFrame:
        return model.words.select(
            "word", (F.col("weight") / model.weight_scale).alias(name)
        )

    weight = F.col("new_weight")
    joined = select_weights(before, "old_weight").join(
        select_weights(after, "new_weight"), "word"
    )
    return joined.withColumn(
        "new_weight", F.when(F.abs(weight) < tolerance, 0.0).otherwise(weight)
    )


def train_by_epochs(
    examples: DataFrame,
    epochs: int = 5,
    max_length: int = DEFAULT_MAX_LENGTH,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
) -> tuple[WordModel, DataFrame]:
    """Train from scratch on the training `split` and return the model and its learning curve.

    Each word's update is its gradient divided by an upper bound on the loss curvature. Training
    loss therefore never increases, for any corpus, and there is no learning rate to tune.
    """
    spark = examples.sparkSession
    words = index_top_words(word_counts(training_part(examples)), vocab_size).toArrow()
    encoded = Tokenizer(spark.createDataFrame(words)).encode(examples, last=max_length)
    with materialized(encoded.select("split", "token_ids", "sentiment")) as encoded:
        train_df, weights, snapshots = training_part(encoded), np.zeros(vocab_size), []
        curvature = _curvature_bound(train_df, vocab_size)
        for _ in range(epochs):
            weights = weights - _summed_gradient(train_df, weights) / curvature
            snapshots.append(weights)
        curve = materialize_locally(
            learning_curve(_score_per_epoch(encoded, snapshots))
        )
    return WordModel.from_weights(spark, words, weights, max_length), curve


def _summed_gradient(encoded: DataFrame, weights: np.ndarray) -> np.ndarray:
    def compute_residuals(sequences: pa.ListArray, labels: np.ndarray) -> np.ndarray:
        return labels - np.exp(-np.logaddexp(0, _scores(sequences, weights)))

    return _sum_per_word(encoded, compute_residuals, len(weights))


def _curvature_bound(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    """Compute a per-word upper bound on the loss curvature.

    The second derivative with respect to the score is at most 1/4. It is scaled by sequence length
    because all of a text's word weights are updated simultaneously.
    """

    def compute_text_bounds(sequences: pa.ListArray, _: np.ndarray) -> np.ndarray:
        return sequences.value_lengths().to_numpy() / 4

    bound = _sum_per_word(encoded, compute_text_bounds, vocab_size)
    return np.where(bound > 0, bound, np.inf)


def _sum_per_word(
    encoded: DataFrame, value_fn: TextValue, vocab_size: int
) -> np.ndarray:
    """Sum the per-text `value_fn` over all occurrences of each token id. Unknown words get 0."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(vocab_size)
        for batch in batches:
            sequences = batch["token_ids"]
            values = value_fn(sequences, batch["sentiment"].to_numpy())
            token_ids = sequences.flatten().to_numpy()
            sums += np.bincount(
                token_ids, values[arrow_text.parent_indices(sequences)], vocab_size
            )
        sums[:FIRST_WORD_ID] = 0
        nonzero_ids = np.flatnonzero(sums)
        yield pa.record_batch({"token_id": nonzero_ids, "value": sums[nonzero_ids]})

    totals = (
        encoded.select("token_ids", "sentiment")
        .mapInArrow(sum_partition, "token_id bigint, value double")
        .groupBy("token_id")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return np.bincount(
        totals["token_id"].to_numpy(), totals["value"].to_numpy(), vocab_size
    )


def _score_per_epoch(encoded: DataFrame, snapshots: list[np.ndarray]) -> DataFrame:
    """Compute each text's `log_odds` for every `epoch` snapshot in a single pass."""

    def score_snapshots(sequences: pa.Array) -> pa.Array:
        scores = np.column_stack([_scores(sequences, weights) for weights in snapshots])
        offsets = np.arange(0, scores.size + 1, len(snapshots), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    scores = F.arrow_udf(score_snapshots, "array<double>")("token_ids")
    scored = encoded.select(
        "split", "sentiment", F.posexplode(scores).alias("epoch", "log_odds")
    )
    return scored.withColumn("epoch", F.col("epoch") + 1)


def _scores(sequences: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    return arrow_text.row_sums(sequences, weights[sequences.flatten().to_numpy()])
