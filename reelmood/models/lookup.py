"""Token lookup against a word table, the hot path of encoding and scoring.

Spark has no constant-time dictionary expression, so using only built-in functions means exploding
each text, joining, and shuffling to regroup the tokens. To avoid the shuffle, a word table within
the size limits is broadcast and probed with Arrow kernels during the scan. Larger tables fall back
to the join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from reelmood.functions import arrow_text
from reelmood.functions.text import last_items, tokens
from reelmood.operators.joins import MAX_BROADCAST_BYTES, skew_join

MAX_BROADCAST_WORDS = 1_000_000

_TYPICAL_WORD_BYTES = MAX_BROADCAST_BYTES // MAX_BROADCAST_WORDS


def collect_words(words: DataFrame) -> pa.Table:
    """Collect a model's word table to the driver, for code that needs its weights as one array."""
    table = _collect_if_small(words, MAX_BROADCAST_WORDS)
    if table is None:
        raise ValueError("this needs a model whose words are few enough to broadcast")
    return table


def _collect_if_small(words: DataFrame, max_words: int) -> pa.Table | None:
    """Collect `words`, or return None if the table exceeds `max_words` or `MAX_BROADCAST_BYTES`.

    Unusually long words are nulled out until the total size is known, so a typical table is
    checked and collected in a single job.
    """
    size = F.octet_length("word")
    short_word = F.when(size <= _TYPICAL_WORD_BYTES, F.col("word"))
    table = (
        words.withColumns({"word": short_word, "_size": size})
        .limit(max_words + 1)
        .toArrow()
    )
    if len(table) > max_words or table["_size"].to_numpy().sum() > MAX_BROADCAST_BYTES:
        return None
    return words.toArrow() if table["word"].null_count else table.drop_columns("_size")


class WordLookup:
    """Maps tokens to the numeric column `value` of `words`, using `default` for unknown tokens."""

    def __init__(
        self,
        words: DataFrame,
        value: str,
        default: int,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        self._words = words.select("word", F.col(value).alias("value"))
        self._type = words.schema[value].dataType
        self._default = default
        self._max_broadcast_words = max_broadcast_words

    def sequences(
        self, df: DataFrame, text_col: str, output_col: str, last_n: int | None = None
    ) -> DataFrame:
        """Add `output_col` with each text's token values in order, optionally only the `last_n`."""
        if self._broadcast is None:
            entry = F.when(F.col("place").isNotNull(), F.struct("place", "value"))
            ordered_values = F.sort_array(F.collect_list(entry))["value"]
            return self._by_join(df, text_col, last_n, ordered_values.alias(output_col))
        probe = self._prober(last_n)
        return df.withColumn(
            output_col, _apply_in_slices(probe, text_col, ArrayType(self._type))
        )

    def sums(
        self, df: DataFrame, text_col: str, output_col: str, last_n: int | None = None
    ) -> DataFrame:
        """Add `output_col` with the sum, as a double, of the values `sequences` would return."""
        if self._broadcast is None:
            value = F.when(F.col("place").isNotNull(), F.col("value")).otherwise(0)
            return self._by_join(
                df, text_col, last_n, F.sum(value).cast("double").alias(output_col)
            )
        probe = self._prober(last_n)

        def sum_tokens(texts: pa.Array) -> pa.Array:
            values = probe(texts)
            return pa.array(arrow_text.row_sums(values, values.flatten().to_numpy()))

        return df.withColumn(
            output_col, _apply_in_slices(sum_tokens, text_col, DoubleType())
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        table = _collect_if_small(self._words, self._max_broadcast_words)
        if table is None:
            return None
        columns = tuple(column.combine_chunks() for column in table.columns)
        return self._words.sparkSession.sparkContext.broadcast(columns)

    def _prober(self, last_n: int | None) -> Callable[[pa.Array], pa.Array]:
        table, default = self._broadcast, self._default

        def probe(texts: pa.Array) -> pa.Array:
            words, values = table.value
            token_lists = arrow_text.tokenize(texts, last_n)
            token_values = values.take(
                pc.index_in(token_lists.flatten(), words)
            ).fill_null(default)
            return pa.ListArray.from_arrays(token_lists.offsets, token_values)

        return probe

    def _by_join(
        self, df: DataFrame, text_col: str, last_n: int | None, agg_expr: Column
    ) -> DataFrame:
        """Look up tokens with a join and aggregate their values per text.

        Texts are keyed by digest, which, unlike a generated id, is stable across task retries.
        """
        keyed_df = df.withColumn(
            "_digest", F.sha2(F.coalesce(text_col, F.lit("")), 256)
        )
        text_tokens = (
            tokens(text_col) if last_n is None else last_items(tokens(text_col), last_n)
        )
        exploded_df = keyed_df.dropDuplicates(["_digest"]).select(
            "_digest", F.posexplode_outer(text_tokens).alias("place", "word")
        )
        joined_df = skew_join(exploded_df, self._words, "word", "left").fillna(
            self._default, "value"
        )
        aggregated_df = joined_df.groupBy("_digest").agg(agg_expr)
        return skew_join(keyed_df, aggregated_df, "_digest").drop("_digest")


def _apply_in_slices(
    func: Callable[[pa.Array], pa.Array], text_col: str, return_type: DataType
) -> Column:
    """Apply `func` to `text_col` as an Arrow UDF, in slices to limit worker memory usage."""

    def look_up_tokens(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in arrow_text.iter_slices(texts)]
        )

    return F.arrow_udf(look_up_tokens, return_type)(text_col)
