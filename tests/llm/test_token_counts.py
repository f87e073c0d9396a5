import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmood.llm.encoders import token_count
from reelmood.llm.queries import CONTEXT_LIMITS, token_length_histogram
from reelmood.llm.token_counts import (
    context_limit_table,
    length_histogram,
    length_quantiles,
    length_totals,
)
from tests.compare import sort_rows, to_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import make_docs_df, make_edge_case_docs


def vocabulary(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counts(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(len, SentencePieceProcessor(model_file=vocabulary(name)).encode(texts))
        )
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


def expected_limit_row(lengths: list[int], limit: int) -> tuple:
    n_over = sum(n > limit for n in lengths)
    retained = sum(min(n, limit) for n in lengths)
    docs, tokens = len(lengths), sum(lengths)
    fit_ratio = (docs - n_over) / docs
    return (
        limit,
        lengths.count(limit),
        n_over,
        fit_ratio,
        docs,
        tokens,
        retained,
        tokens - retained,
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    extra_texts = [
        "it 's  a   b",
        "é é   b   c",
        " \n x \n\n",
        "<|endoftext|>",
        "z" * 200_000,
    ]
    docs = make_edge_case_docs() + list(enumerate(extra_texts, 100))
    counts_df = make_docs_df(spark, docs).select(
        "doc_id", token_count("text", vocabulary(name))
    )
    expected = reference_token_counts(
        [text for _, text in docs], name.replace(".tiktoken", ".json")
    )
    assert to_sorted_rows(counts_df) == sort_rows(
        zip((doc_id for doc_id, _ in docs), expected, strict=True)
    )


def test_token_counts_are_exact_for_long_words_and_mixed_whitespace(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("   \n\t\x1c\x85\xa0\u2003aé's1.", k=30))
        for _ in range(2000)
    ]
    texts += ["z" * 1_100_000, " " * 1_100_000 + "z"]
    counts_df = make_docs_df(spark, list(enumerate(texts))).select(
        "doc_id", token_count("text")
    )
    assert to_sorted_rows(counts_df) == list(enumerate(reference_token_counts(texts)))


def test_query_matches_brute_force(spark, small_dir):
    lengths = reference_token_counts(
        [t for (t,) in brute_force.table_rows(small_dir, "documents", "text")]
    )
    expected = [
        expected_limit_row(lengths, limit)
        for limit in sorted({*lengths, *CONTEXT_LIMITS})
    ]
    assert to_sorted_rows(token_length_histogram(spark, small_dir)) == expected


def test_length_stats_handle_nulls_ties_and_merged_histograms(spark):
    lengths = [None, 0, 3, 3, 3, *range(10, 55)]
    docs_df = spark.createDataFrame(
        [(n, "mine") for n in lengths], "n_docs int, n_tokens string"
    )
    histogram_df = length_histogram(docs_df, "n_docs")
    merged_df, lengths = histogram_df.union(histogram_df), [n or 0 for n in lengths] * 2
    expected = [
        expected_limit_row(lengths, limit) for limit in sorted({*lengths, 5, 99})
    ]
    assert to_sorted_rows(context_limit_table(merged_df, [3, 5, 99])) == expected
    assert to_sorted_rows(length_totals(merged_df)) == [(100, sum(lengths), 54)]
    quantiles = [(0.0, 0), (0.1, 3), (0.11, 10), (0.14, 11), (1.0, 54)]
    assert (
        to_sorted_rows(length_quantiles(merged_df, [q for q, _ in quantiles]))
        == quantiles
    )


def test_length_stats_handle_empty_input(spark):
    histogram_df = length_histogram(make_docs_df(spark, []), token_count("text"))
    assert to_sorted_rows(context_limit_table(histogram_df, [8])) == [
        (8, 0, 0, None, 0, 0, 0, 0)
    ]
    assert to_sorted_rows(length_totals(histogram_df)) == [(0, 0, None)]
    assert to_sorted_rows(length_quantiles(histogram_df, [0.5])) == []
