"""Tests for the LSTM classifier: numerics, Spark inference and training by parameter averaging."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from reelmood.dataset import Dataset
from reelmood.models import queries
from reelmood.models.lstm import Network, backpropagate, initialize_network
from reelmood.models.sequence_model import LAYER_COLUMNS, SequenceModel
from reelmood.models.vocabulary import Tokenizer
from reelmood.operators.queries import top_films_recurrent
from reelmood.operators.star import DerivedStarSchema
from reelmood.plans import build
from reelmood.schemas import CLASS_COLUMN
from reelmood.sources.queries import read_labelled_csv
from tests import brute_force
from tests.compare import assert_rows_equal, sort_rows, to_sorted_rows, sql_rows


def test_scores_match_reference_implementation(spark, data_dir):
    (network_row,) = brute_force.table(data_dir, "model_network")
    layers = {name: np.array(network_row[name]) for name in LAYER_COLUMNS}
    embeddings = {
        row["word"]: row["embedding"]
        for row in brute_force.table(data_dir, "model_words")
    }
    expected = []
    for review in brute_force.table(data_dir, "reviews"):
        tokens = brute_force.tokens(review["content"])[-30:]
        inputs = [embeddings.get(token, embeddings["<oov>"]) for token in tokens]
        positive, negative = brute_force.lstm_probabilities(inputs, layers).tolist()
        expected.append(
            (review["id"], positive, negative, -1 if negative > positive else 1)
        )
    assert_rows_equal(
        to_sorted_rows(queries.score_reviews_recurrent(spark, data_dir)),
        sort_rows(expected),
    )


def test_film_ranking_sums_lstm_predictions(spark, odd_dir):
    scores = to_sorted_rows(
        queries.score_reviews_recurrent(spark, odd_dir).select(
            "review_id", CLASS_COLUMN
        )
    )
    classes = dict(scores) | {None: 0}
    totals = Counter()
    facts_sql = "SELECT title, review_id FROM unscored_film_facts JOIN dim_films USING (film_id)"
    for title, review_id in sql_rows(facts_sql, odd_dir):
        totals[title] += classes[review_id]
    expected = sorted(
        totals.items(), key=lambda entry: (-entry[1], entry[0] is None, entry[0])
    )
    assert [
        row[1:3] for row in to_sorted_rows(top_films_recurrent(spark, odd_dir))
    ] == expected[:10]


@pytest.mark.parametrize("dropout", [0.0, 0.5])
def test_gradients_match_finite_differences(dropout):
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=param.shape) for param in initialize_network(6, 3, 2, 0))
    )
    token_ids = np.array([[2, 0, 0, 0], [0, 0, 0, 0], [1, 5, 5, 3], [4, 2, 0, 0]])
    labels = np.array([0, 1, 1, 0])

    def run_backprop() -> tuple[np.ndarray, Network]:
        return backpropagate(
            network, token_ids, labels, dropout, np.random.default_rng(1)
        )

    def compute_loss() -> float:
        return -np.log(run_backprop()[0][np.arange(4), labels]).mean()

    for weights, gradient in zip(network, run_backprop()[1], strict=True):
        for idx in np.ndindex(weights.shape):
            weights[idx] += 1e-6
            loss_plus = compute_loss()
            weights[idx] -= 1e-6
            assert gradient[idx] == pytest.approx(
                (loss_plus - compute_loss()) / 1e-6, abs=1e-4
            )


def test_sequence_model_scores_facts_with_custom_predictor(spark, tiny_dir):
    def load_stub_predictor():
        return lambda ids: np.where(
            (ids == 2).any(axis=1)[:, None], [0.0, 1.0], [0.5, 0.5]
        )

    dataset = Dataset(spark, tiny_dir)
    model = SequenceModel(Tokenizer(dataset.word_model.words), 3, load_stub_predictor)
    classes_df = DerivedStarSchema(dataset, model).film_facts.select(
        "film_id", CLASS_COLUMN
    )
    assert to_sorted_rows(classes_df.distinct()) == [("1", -1), ("2", 1), ("3", -1)]
