"""Helpers for splitting, hashing and removing document lines."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrow_text import iter_slices
from reelmood.llm.hashing import digests
from reelmood.llm.rows import row_key

Normaliser = Callable[[pa.Array], pa.Array]


def split_lines(texts: pa.Array) -> pa.ListArray:
    """Split texts on line feeds. A null or empty text produces one empty line."""
    return pc.split_pattern(texts.fill_null(""), "\n")


def trimmed_and_lowered(lines: pa.Array) -> pa.Array:
    """Trim leading and trailing ASCII whitespace and lowercase ASCII letters."""
    return pc.ascii_lower(pc.ascii_trim_whitespace(lines))


def hashed_lines(
    docs: DataFrame, normalise: Normaliser, *passthrough_cols: Column
) -> DataFrame:
    """Explode documents into one row per line, skipping lines that are empty once normalised.

    Each row has the document's `row_key`, the `passthrough_cols`, a zero-based `line_no`, a
    128-bit `line_hash` and `line_chars`, the line's length before normalisation.
    """

    def hash_slice(texts: pa.Array) -> pa.Array:
        lines = split_lines(texts)
        keys = normalise(lines.flatten())
        hashes = pc.if_else(
            pc.equal(keys, ""), None, pa.array(digests(keys), pa.binary())
        )
        lengths = pc.utf8_length(lines.flatten()).cast(pa.int32())
        line_structs = pa.StructArray.from_arrays(
            [hashes, lengths], ["line_hash", "line_chars"]
        )
        return pa.ListArray.from_arrays(lines.offsets, line_structs)

    @F.arrow_udf("array<struct<line_hash: binary, line_chars: int>>")
    def hash_lines(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([hash_slice(chunk) for chunk in iter_slices(texts)])

    lines = F.posexplode(hash_lines("text")).alias("line_no", "line")
    df = docs.select(row_key().alias("row_key"), *passthrough_cols, lines)
    return df.select("*", "line.*").drop("line").filter(F.col("line_hash").isNotNull())


def text_lines(text: Column | str) -> Column:
    """Split a text column into an array of lines, with the same semantics as `split_lines`."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text` in linear time. A null `line_numbers` is a no-op."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    # Wrap the lines in a single-element array so the text is split once, not once per index.
    cleaned_text = F.transform(F.array(text_lines(text)), join_remaining_lines)[0]
    return F.when(line_numbers.isNull(), text).otherwise(cleaned_text)
