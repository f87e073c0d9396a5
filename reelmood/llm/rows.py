"""Helpers for building row keys and preserving passthrough columns across an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key() -> Column:
    """Build a non-null key from the id and text hash to distinguish rows with null or equal ids.

    The key is cast to the type it has when read from storage, so joins on it preserve partitioning.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def alias_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except `required_cols` to avoid collisions with intermediate columns."""
    return docs.toDF(
        *(
            name if name in required_cols else _passthrough_alias(index)
            for index, name in enumerate(docs.columns)
        )
    )


def restore_columns(df: DataFrame, docs: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `alias_passthrough_columns` on `df`, selecting the `docs` columns then `result_cols`."""
    input_cols = [
        F.col(
            _passthrough_alias(index)
            if _passthrough_alias(index) in df.columns
            else name
        ).alias(name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in result_cols
    ]
    return df.select(*input_cols, *result_cols)


def _passthrough_alias(index: int) -> str:
    return f"_given_{index}"
