import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmood.errors import NotConvergedWarning
from reelmood.llm.mixing import TemperedTarget, balance_corpus, mix_to_targets
from reelmood.llm.queries import balanced_mixture
from tests.compare import sort_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    make_edge_case_docs,
    with_conflicting_columns,
)


def count_tokens_by(rows, group_column: str, weight_column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row.n_tokens * row[weight_column]
    return totals


def corpus(spark, n_docs: int):
    """Build a corpus skewed towards one source, with language correlated with source."""
    rng, rows = random.Random(0), []
    for doc_id in range(n_docs):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "fr"], [4 if source == "web" else 1, 1])[0]
        rows.append((doc_id, "x" * rng.randint(1, 30), source, lang))
    topic = F.when(F.col("doc_id") % 3 == 0, "law").otherwise("art")
    return make_docs_df(spark, rows).withColumns(
        {"topic": topic, "n_tokens": F.length("text")}
    )


def test_fitting_three_marginals_matches_reference_raking(spark):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {"law": 0.4, "art": 0.6},
    }
    rows = mix_to_targets(
        corpus(spark, 20_000), targets, keep_share=0.25, tolerance=1e-7
    ).collect()
    token_budget = 0.25 * sum(row.n_tokens for row in rows)

    cell_tokens = Counter()
    for row in rows:
        cell_tokens[row.source, row.lang, row.topic] += row.n_tokens
    raked = dict(cell_tokens)
    for axis, shares in [*enumerate(targets.values())] * 50:
        marginals = {
            level: sum(n for c, n in raked.items() if c[axis] == level)
            for level in shares
        }
        raked = {
            c: n * token_budget * shares[c[axis]] / marginals[c[axis]]
            for c, n in raked.items()
        }
    actual = {(row.source, row.lang, row.topic): row.probability for row in rows}
    assert actual == pytest.approx(
        {cell: raked[cell] / cell_tokens[cell] for cell in cell_tokens}, abs=1e-5
    )

    for column, shares in targets.items():
        sampled_shares = {
            level: n / token_budget
            for level, n in count_tokens_by(rows, column, "kept").items()
        }
        assert sampled_shares == pytest.approx(shares, abs=0.03)


@pytest.mark.parametrize("max_cells", [100, 0], ids=["one task", "spread out"])
def test_keeps_all_of_scarce_level_and_drops_level_without_target(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr("reelmood.llm.mixing.MAX_CELLS_IN_ONE_TASK", max_cells)
    targets = {"source": {"web": 1, None: 5, "absent": 3}, "lang": TemperedTarget(1)}
    rows = mix_to_targets(corpus(spark, 2000), targets, keep_share=0.4).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    null_source_tokens = sum(row.n_tokens for row in rows if row.source is None)
    expected = {
        "web": 0.4 * total_tokens - null_source_tokens,
        "books": 0,
        None: null_source_tokens,
    }
    assert count_tokens_by(rows, "source", "probability") == pytest.approx(
        expected, rel=1e-3
    )
    assert not any(row.kept for row in rows if row.source == "books")


def test_infeasible_targets_emit_convergence_warning(spark):
    docs_df = make_docs_df(spark, [(1, "a", "web", "en"), (2, "b", "books", "fr")])
    targets = {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "fr": 3}}
    with pytest.warns(NotConvergedWarning):
        mixed_df = mix_to_targets(
            docs_df.withColumn("n_tokens", F.lit(10)), targets, max_sweeps=3
        )
    assert mixed_df.first().fit_error == pytest.approx(0.5)


def test_every_edge_case_row_gets_a_sampling_decision(spark):
    docs = [
        (*doc, [None, "a"][len(doc[1] or "") % 2], None)
        for doc in make_edge_case_docs()
    ]
    rows = balance_corpus(
        with_conflicting_columns(make_docs_df(spark, docs), "kept", "Topic", "n_tokens")
    ).collect()
    expected = [
        (doc_id, text, len(brute_force.words(text)))
        for doc_id, text in make_edge_case_docs()
    ]
    assert sort_rows((row.doc_id, row.text, row.n_tokens) for row in rows) == sort_rows(
        expected
    )
    assert all(0 <= row.probability <= 1 and row.kept is not None for row in rows)
    assert len({row.kept for row in rows if row.doc_id == 10}) == 1
    assert_conflicting_columns_preserved(rows)


def test_query_rebalances_languages_without_python_udfs(spark, small_dir):
    mixed_df = balanced_mixture(spark, small_dir)
    rows = mixed_df.withColumn("all", F.lit(1)).collect()
    before, after = (
        count_tokens_by(rows, "lang", weight_column)
        for weight_column in ("all", "probability")
    )
    assert len(rows) == 1000 and rows[0].fit_error <= 1e-4
    assert after.total() == pytest.approx(0.7 * before.total(), rel=1e-3)
    assert after["en"] / after["es"] == pytest.approx(
        (before["en"] / before["es"]) ** 0.7, 0.01
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input(spark):
    assert balance_corpus(make_docs_df(spark, [], n_columns=4)).collect() == []
