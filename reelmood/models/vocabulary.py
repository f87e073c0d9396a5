"""Build vocabularies and encode text as token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions import arrow_text
from reelmood.functions.text import FIRST_WORD_ID, UNKNOWN_ID, UNKNOWN_WORD, pad, tokens
from reelmood.models.base import DEFAULT_VOCAB_SIZE
from reelmood.models.lookup import MAX_BROADCAST_WORDS, WordLookup
from reelmood.operators.frames import (
    constant_rows,
    materialize_locally,
    top_n,
    total,
    union_all,
    union_labelled,
)
from reelmood.runtime import materialized

_POSITIONS_PER_TEXT = 2**31


class Tokenizer:
    """Encodes text with a `word` to `token_id` lookup. Out-of-vocabulary words get `UNKNOWN_ID`."""

    def __init__(self, words: DataFrame):
        self.words = words.select("word", "token_id")
        self._ids = WordLookup(self.words, "token_id", default=UNKNOWN_ID)

    def encode(
        self, df: DataFrame, text_col: str = "text", last: int | None = None
    ) -> DataFrame:
        """Add a `token_ids` column, optionally truncated to the final `last` tokens."""
        return self._ids.sequences(df, text_col, "token_ids", last)

    def encode_padded(
        self, df: DataFrame, length: int, text_col: str = "text"
    ) -> DataFrame:
        """Add a `padded_ids` column, padded or truncated to exactly `length` token ids."""
        encoded = self.encode(df, text_col, last=length)
        return encoded.withColumn("padded_ids", pad("token_ids", length)).drop(
            "token_ids"
        )


def word_counts(corpus: DataFrame, *groups: str) -> DataFrame:
    """Compute each word's `frequency` and `first_seen` position in `corpus` (`row_id`, `text`).

    Counts are pre-aggregated per slice before the shuffle. Row id and token position are packed
    into one number, because `min` over a struct would force sort-based instead of hash aggregation.
    """
    df = corpus.select(*groups, "row_id", "text")
    schema = (
        f"{df.drop('text').schema.toDDL()}, word string, place long, frequency long"
    )
    counts = df.mapInArrow(partial(_count_words, groups), schema)
    offset = F.col("row_id").cast("decimal(19,0)") * _POSITIONS_PER_TEXT
    return counts.groupBy(*groups, "word").agg(
        F.sum("frequency").alias("frequency"),
        F.min(offset + F.col("place")).alias("first_seen"),
    )


def _count_words(
    groups: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining = batch.sort_by("row_id")
        for texts in arrow_text.iter_slices(remaining["text"]):
            rows, remaining = (
                remaining[: len(texts)].drop_columns("text"),
                remaining[len(texts) :],
            )
            token_lists = arrow_text.tokenize(texts)
            words, row_indices = token_lists.flatten(), arrow_text.parent_indices(
                token_lists
            )
            keys = {name: rows[name].take(row_indices) for name in groups} | {
                "word": words
            }
            indexed = pa.table(keys | {"at": np.arange(len(words))})
            grouped = indexed.group_by(list(keys), use_threads=False)
            counts = grouped.aggregate([("at", "min"), ("at", "count")])
            first_idx = counts["at_min"].to_numpy()
            result = rows.take(row_indices[first_idx]).append_column(
                "word", words.take(first_idx)
            )
            positions = (
                first_idx - token_lists.offsets.to_numpy()[row_indices[first_idx]]
            )
            result = result.append_column("place", pa.array(positions))
            yield result.append_column("frequency", counts["at_count"].combine_chunks())


def index_top_words(counts: DataFrame, size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Assign token ids 2 to `size` - 1 to the most frequent words from `word_counts`.

    Ties are broken by first occurrence, so the ids do not depend on the corpus's storage layout.
    """
    if not FIRST_WORD_ID < size <= MAX_BROADCAST_WORDS:
        raise ValueError(
            f"a vocabulary has 3 to {MAX_BROADCAST_WORDS} entries, not {size}"
        )
    totals = counts.groupBy("word").agg(
        F.sum("frequency").alias("frequency"), F.min("first_seen").alias("first_seen")
    )
    top_words = top_n(
        totals, [F.desc("frequency"), "first_seen", "word"], size - FIRST_WORD_ID
    )
    token_id = F.col("position") + (FIRST_WORD_ID - 1)
    return top_words.select("word", token_id.alias("token_id"), "frequency")


def fit_vocabulary(corpus: DataFrame, size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Build a vocabulary with `index_top_words`, counting other words under the unknown token."""
    with materialized(word_counts(corpus)) as counts:
        words = materialize_locally(index_top_words(counts, size))
        negated_counts = words.select((-F.col("frequency")).alias("frequency"))
        unknown_df = union_all([counts.select("frequency"), negated_counts]).agg(
            F.lit(UNKNOWN_WORD).alias("word"),
            F.lit(UNKNOWN_ID).alias("token_id"),
            total("frequency").alias("frequency"),
        )
        return words.unionByName(materialize_locally(unknown_df)).coalesce(1)


def compute_coverage(
    corpora: dict[str, DataFrame], words: DataFrame, lengths: list[int]
) -> DataFrame:
    """Count out-of-vocabulary tokens and texts exceeding each length, per named corpus (`text`).

    All metrics are computed in one pass. A text is counted by its first token, or by a null row if
    it is empty, and exceeds a length if it has a token at that zero-based position.
    """
    position = F.col("place")
    occurrences = F.col("occurrences")
    exceeds_length = {f"texts_over_{length}": position == length for length in lengths}
    texts = union_labelled(
        "corpus", {name: df.select("text") for name, df in corpora.items()}
    )
    word_stats = (
        texts.select(
            "corpus", F.posexplode_outer(tokens("text")).alias("place", "word")
        )
        .groupBy("corpus", "word")
        .agg(
            F.count("place").alias("occurrences"),
            F.count_if(position.isNull() | (position == 0)).alias("texts"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in exceeds_length.items()
            ),
        )
        .join(words.select("word", F.lit(True).alias("listed")), "word", "left")
    )
    is_unknown = F.col("word").isNotNull() & F.col("listed").isNull()
    unknown_tokens = total(F.when(is_unknown, occurrences))
    corpus_names = constant_rows(words.sparkSession, corpus=list(corpora))
    return (
        union_all([word_stats, corpus_names])
        .groupBy("corpus")
        .agg(
            total("texts").alias("texts"),
            total(F.when(F.col("word").isNull(), F.col("texts"))).alias("empty_texts"),
            total(occurrences).alias("tokens"),
            unknown_tokens.alias("unknown_tokens"),
            F.count_if(is_unknown).alias("unknown_words"),
            F.try_divide(unknown_tokens, total(occurrences)).alias("unknown_share"),
            *(total(name).alias(name) for name in exceeds_length),
        )
    )
