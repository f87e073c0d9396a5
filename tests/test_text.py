import sys

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmood.functions import arrow_text
from reelmood.functions.text import pad, token_count, tokens
from reelmood.models.lookup import WordLookup
from reelmood.models.vocabulary import Tokenizer, fit_vocabulary
from tests import brute_force
from tests.compare import to_sorted_rows
from tests.made_up import EDGE_CASE_TEXTS, WEIGHTS

EDGE_CASE_CHARS = st.sampled_from(brute_force.PUNCTUATION + " 'aZ9\r ΣσİIß́🎬")
TEXTS = st.lists(st.none() | st.text(EDGE_CASE_CHARS, max_size=20))


@given(TEXTS, st.none() | st.integers(1, 4), st.integers(0, 2))
def test_arrow_tokenizer_matches_python_reference(texts, last, offset):
    expected = [
        brute_force.tokens(text)[-last if last else 0 :] for text in texts[offset:]
    ]
    for dtype in (pa.string(), pa.large_string()):
        assert (
            arrow_text.tokenize(pa.array(texts, dtype)[offset:], last).to_pylist()
            == expected
        )


@given(TEXTS, st.integers(1, 50))
def test_iter_slices_splits_by_size_at_text_boundaries(texts, size):
    slices = [
        part.to_pylist()
        for part in arrow_text.iter_slices(pa.array(texts, pa.string()), size)
    ]
    assert [text for part in slices for text in part] == texts
    assert all(
        sum(len((text or "").encode()) for text in part[1:]) < size for part in slices
    )


def test_spark_and_arrow_tokenizers_match_on_cased_letters(spark):
    letters = [c for c in map(chr, range(sys.maxunicode)) if c.lower() != c]
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(map(chr, range(256))),
        *(f"a{c} {c}" for c in letters),
    ]
    df = spark.createDataFrame(pa.table({"text": texts}))
    for text, actual, count in df.select(
        "text", tokens("text"), token_count("text")
    ).collect():
        assert actual == brute_force.tokens(text)
        assert (
            actual == arrow_text.tokenize(pa.array([text], pa.string())).to_pylist()[0]
        )
        assert count == len(actual)


def test_pad_right_pads_short_sequences_and_left_truncates_long_ones(spark):
    df = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4, 5],), ([],)], "ids array<int>")
    padded = [row[0] for row in df.select(pad("ids", 4)).collect()]
    assert padded == [[1, 2, 0, 0], [2, 3, 4, 5], [0, 0, 0, 0]]


def test_vocabulary_breaks_ties_by_first_appearance(spark):
    corpus = spark.createDataFrame(
        [(2**63 - 1, "c a"), (-(2**63), "b a b")], ["row_id", "text"]
    )
    vocabulary = fit_vocabulary(corpus, size=4)
    assert to_sorted_rows(vocabulary) == [("<oov>", 1, 1), ("a", 3, 2), ("b", 2, 2)]

    encoded = Tokenizer(vocabulary).encode(
        spark.createDataFrame([("a c z b",)], "text string")
    )
    assert encoded.first()["token_ids"] == [3, 1, 1, 2]


@pytest.mark.parametrize("method", ["sequences", "sums"])
@pytest.mark.parametrize("last", [None, 3])
def test_word_lookup_join_fallback_matches_broadcast(spark, method, last):
    weights_df = spark.createDataFrame(list(WEIGHTS.items()), "word string, weight int")
    df = spark.createDataFrame([(text,) for text in EDGE_CASE_TEXTS * 2], "text string")
    broadcast, joined = (
        getattr(WordLookup(weights_df, "weight", 7, limit), method)(
            df, "text", "found", last
        )
        for limit in (len(WEIGHTS), len(WEIGHTS) - 1)
    )
    assert "Join" in joined._jdf.queryExecution().toString()
    assert joined.dtypes == broadcast.dtypes
    assert to_sorted_rows(joined) == to_sorted_rows(broadcast)
