"""Tests for word model training: optimality, exact updates, held-out accuracy and reloading."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext

from reelmood.dataset import Dataset
from reelmood.models import queries
from reelmood.models.embeddings import learn_embeddings
from reelmood.sources.stored import Table
from tests import brute_force
from tests.compare import to_sorted_rows


def max_abs_gradient(weights: dict, rows: list[dict]) -> float:
    values = np.array(list(weights.values()))
    matrix = brute_force.count_matrix(rows, list(weights))
    return np.abs(brute_force.loss_gradient(matrix, rows, values) + 0.001 * values).max(
        initial=0
    )


def test_words_with_similar_sentiment_have_similar_embeddings(spark, large_dir):
    vectors = dict(to_sorted_rows(queries.word_embeddings(spark, large_dir)))
    rows = brute_force.table(large_dir, "labelled_reviews")
    assert set(vectors) == set(brute_force.vocabulary(rows))
    matrix = np.array(list(vectors.values()))
    assert (
        matrix.shape[1] == 64 and np.isfinite(matrix).all() and matrix.any(axis=1).all()
    )

    positive, negative = counts_by_label = Counter(), Counter()
    for row in brute_force.examples(large_dir):
        counts_by_label[row["sentiment"]].update(brute_force.tokens(row["text"]))
    by_polarity = sorted(
        vectors,
        key=lambda w: (positive[w] - negative[w]) / (positive[w] + negative[w] + 100),
    )
    polar_vectors = np.array(
        [vectors[word] for word in by_polarity[:20] + by_polarity[-20:]]
    )
    polar_vectors /= np.linalg.norm(polar_vectors, axis=1, keepdims=True)
    nearest = (polar_vectors @ polar_vectors.T - 2 * np.eye(40)).argmax(axis=1)
    assert np.sum(nearest // 20 == np.arange(40) // 20) >= 34


def test_embeddings_are_independent_of_parallelism_and_partitioning(
    spark, small_dir, monkeypatch
):
    corpus = Dataset(spark, small_dir).labelled_reviews
    results = []
    for cores in (2, 8):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        results.append(
            to_sorted_rows(
                learn_embeddings(corpus.repartition(cores), 8, vocab_size=300)
            )
        )
    assert results[0] == results[1]
