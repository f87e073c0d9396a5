"""Unsupervised dense word embeddings learned from co-occurrence counts.

The embeddings factorise the positive pointwise mutual information (PPMI) matrix, as the skip-gram
model does implicitly (Levy and Goldberg, "Neural Word Embedding as Implicit Matrix
Factorization", 2014). They depend on the corpus only through exact counts computed in one pass, so
the result is independent of cluster configuration and data layout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrow_text import parent_indices
from reelmood.functions.text import UNKNOWN_ID
from reelmood.models.base import DEFAULT_VOCAB_SIZE
from reelmood.models.vocabulary import Tokenizer, index_top_words, word_counts
from reelmood.runtime import broadcast_model, materialized

_TEXTS_PER_BATCH = 2000
_ITERATIONS = 4

# Fraction of the random initialisation added back, so words with no co-occurrences stay non-zero.
_RESIDUAL_TOLERANCE = 1e-6


def learn_embeddings(
    corpus: DataFrame,
    dimensions: int = 64,
    vocab_size: int = DEFAULT_VOCAB_SIZE,
    window: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return a (`word`, `embedding`) row for each word in the vocabulary of `corpus`.

    Words with similar sentiment tend to co-occur, so they get similar embeddings.
    """
    spark = corpus.sparkSession
    vocab = (
        index_top_words(word_counts(corpus), vocab_size)
        .select("word", "token_id")
        .toArrow()
    )
    encoded_df = Tokenizer(spark.createDataFrame(vocab)).encode(corpus)
    initial = np.random.default_rng(seed).normal(
        size=(max(vocab_size, dimensions), dimensions)
    )

    with materialized(_cooccurrence_counts(encoded_df, window)) as counts_df:
        totals = np.zeros(len(initial))
        totals_table = counts_df.select("token_id", "total").toArrow()
        totals[totals_table["token_id"].to_numpy()] = totals_table["total"].to_numpy()
        vectors = initial
        for _ in range(_ITERATIONS):
            vectors = _multiply_ppmi(counts_df, totals, np.linalg.qr(vectors)[0])

    left_vectors, singular_values, _ = np.linalg.svd(vectors, full_matrices=False)
    vectors = (
        left_vectors * np.sqrt(singular_values) + _RESIDUAL_TOLERANCE * initial
    ).astype(np.float32)
    embeddings = pa.array(
        list(vectors[vocab["token_id"].to_numpy()]), pa.list_(pa.float32())
    )
    return spark.createDataFrame(
        vocab.select(["word"]).append_column("embedding", embeddings)
    )


def _cooccurrence_counts(encoded_df: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences per `token_id`. The vocabulary size bounds each `neighbours` array."""
    in_vocab_df = encoded_df.select(F.array_remove("token_ids", UNKNOWN_ID))
    pairs_df = in_vocab_df.mapInArrow(
        partial(_count_pairs, window), "low long, high long, count long"
    )
    pairs_df = pairs_df.groupBy("low", "high").agg(F.sum("count").alias("count"))
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "token_id", "other"
    )
    by_token = pairs_df.select(symmetric_pairs, "count").groupBy("token_id")
    neighbours = F.sort_array(F.collect_list(F.struct("other", "count")))
    return by_token.agg(neighbours.alias("neighbours"), F.sum("count").alias("total"))


def _count_pairs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _TEXTS_PER_BATCH):
            texts = batch.column(0).slice(offset, _TEXTS_PER_BATCH)
            ids = texts.flatten().to_numpy().astype(np.int64)
            row_idx = parent_indices(texts)
            pair_keys = []
            for gap in range(1, window + 1):
                low = np.minimum(ids[:-gap], ids[gap:])
                high = np.maximum(ids[:-gap], ids[gap:])
                pair_keys.append(
                    (low << 32 | high)[
                        (row_idx[:-gap] == row_idx[gap:]) & (low != high)
                    ]
                )
            pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
            yield pa.record_batch(
                {"low": pairs >> 32, "high": pairs % 2**32, "count": counts}
            )


def _multiply_ppmi(
    counts_df: DataFrame, totals: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the PPMI matrix by `basis`, row by row on the executors."""
    broadcast = broadcast_model(
        counts_df.sparkSession, (totals, basis), totals.nbytes + basis.nbytes
    )

    @F.arrow_udf("array<double>")
    def multiply(neighbours: pa.Array) -> pa.Array:
        totals, basis = broadcast.value
        marginals, products = totals / totals.sum(), []
        for row in neighbours:
            context_ids, counts = (field.to_numpy() for field in row.values.flatten())
            pmi = np.log(counts / counts.sum() / marginals[context_ids])
            products.append(np.maximum(pmi, 0) @ basis[context_ids])
        return pa.array(products, pa.list_(pa.float64()))

    rows = counts_df.select(
        "token_id", multiply("neighbours").alias("product")
    ).toArrow()
    broadcast.destroy()
    product = np.zeros_like(basis)
    values = rows["product"].combine_chunks().flatten().to_numpy()
    product[rows["token_id"].to_numpy()] = values.reshape(-1, basis.shape[1])
    return product
