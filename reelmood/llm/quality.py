"""Quality rules: per-document text metrics and per-host boilerplate line removal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrow_text import iter_slices, parent_indices
from reelmood.llm.hashing import (
    Words,
    is_in_duplicate_run,
    counts_to_offsets,
    is_run_start,
    mix64,
    split_words,
    window_hashes,
)
from reelmood.llm.lines import (
    hashed_lines,
    split_lines,
    trimmed_and_lowered,
    remove_lines,
)
from reelmood.llm.rows import restore_columns, row_key, alias_passthrough_columns
from reelmood.llm.spans import Spans
from reelmood.operators.joins import skew_join
from reelmood.runtime import materialize, materialized

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate for a host if it appears in more than `max_line_docs` of its documents and
    in more than `max_line_share` of them, so the rule works for both large and small hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 4
    max_line_share: float = 0.005
    max_boilerplate_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate and flag the documents to keep.

    Returns all rows of `docs` with the cleaned `text` and these columns, computed on the input:

    - `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines
      that duplicate an earlier line) and `n_repeat_words` (words in trigrams repeated in the text);
    - `base_failed`: the text has too few words, or too many of them are repeated;
    - `n_boilerplate_lines` and `boilerplate_chars`: the number of lines and characters removed;
    - `depleted`: boilerplate exceeded the allowed percentage of the text's characters;
    - `kept`: neither `base_failed` nor `depleted` is true.

    Lines are compared after applying `normalised`. Identical texts, including duplicate rows, count
    as one document, so a heavily duplicated page is left to deduplication instead of being removed
    as boilerplate. Ids may be null. Documents with a null host are grouped as one host. Null and
    empty texts have zero metrics, are returned unchanged and fail the rules.
    """
    host_key = F.xxhash64(host_col).alias("host_key")
    with materialized(hashed_lines(docs, normalised, host_key)) as lines:
        boilerplate = materialize(_find_boilerplate(lines, limits))
    df = alias_passthrough_columns(docs, "doc_id", "text", host_col).select(
        "*", host_key
    )
    df = df.withColumns(
        {
            "row_key": row_key(),
            "text_chars": F.length("text"),
            "measures": _compute_metrics("text"),
        }
    )
    df = df.join(boilerplate, ["row_key", "host_key"], "left").select("*", "measures.*")

    n_words = F.col("n_words")
    removed_chars = F.coalesce("boilerplate_chars", F.lit(0))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    fails_base_rules = (n_words < limits.min_words) | is_repetitive
    total_chars = F.coalesce("text_chars", F.lit(0)).cast("long")
    exceeds_boilerplate_limit = (
        100 * removed_chars > limits.max_boilerplate_percent * total_chars
    )
    result_cols = {
        "base_failed": fails_base_rules,
        "n_boilerplate_lines": F.coalesce(F.array_size("dropped"), F.lit(0)).cast(
            "long"
        ),
        "boilerplate_chars": removed_chars,
        "depleted": exceeds_boilerplate_limit,
        "kept": ~fails_base_rules & ~exceeds_boilerplate_limit,
    }
    df = df.withColumns(
        result_cols | {"text": remove_lines(F.col("text"), F.col("dropped"))}
    )
    return restore_columns(df, docs, *METRICS, *result_cols)


def normalised(lines: pa.Array) -> pa.Array:
    """Normalise ASCII case, whitespace and numbers (such as a footer's year) for comparison."""
    lines = pc.replace_substring_regex(trimmed_and_lowered(lines), "[0-9]+", "0")
    return pc.replace_substring_regex(lines, r"[\t-\r ]{2,}|[\t-\r]", " ")


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and total line length for each affected `row_key`."""
    doc_count = F.count_distinct("row_key.text_hash")
    host_counts = lines.groupBy("host_key").agg(doc_count.alias("host_docs"))
    line_counts = lines.groupBy("host_key", "line_hash").agg(
        doc_count.alias("line_docs")
    )
    candidates = line_counts.filter(F.col("line_docs") > limits.max_line_docs)
    frequent_lines = skew_join(candidates, host_counts, "host_key").filter(
        F.col("line_docs") > limits.max_line_share * F.col("host_docs")
    )
    boilerplate = lines.join(frequent_lines, ["host_key", "line_hash"], "left_semi")
    boilerplate = boilerplate.select(
        "row_key", "host_key", "line_no", "line_chars"
    ).distinct()
    return boilerplate.groupBy("row_key", "host_key").agg(
        F.collect_list("line_no").alias("dropped"),
        F.sum("line_chars").alias("boilerplate_chars"),
    )


def _compute_metrics(text_col: str) -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in METRICS))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_slice_metrics(chunk) for chunk in iter_slices(texts, 1 << 19)]
        )

    # Mark the UDF nondeterministic so that filtering on a quality flag does not evaluate it twice.
    return metrics_udf.asNondeterministic()(text_col)


def _compute_slice_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)

    def sum_per_text(values_by_code: pa.Array) -> np.ndarray:
        return np.diff(
            counts_to_offsets(values_by_code.to_numpy()[words.codes])[words.offsets]
        )

    metrics = [
        words.counts,
        sum_per_text(pc.utf8_length(words.dictionary)),
        sum_per_text(pc.count_substring_regex(words.dictionary, SYMBOL_PATTERN)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(metrics, METRICS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_lines(texts)
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), ""))
    codes = pc.dictionary_encode(lines.flatten()).indices.to_numpy()
    pairs = np.sort((parent_indices(lines) << 32 | codes)[has_word])
    return np.bincount(pairs[~is_run_start(pairs)] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    # Combine each word's dictionary code with its text index so windows only match within a text.
    codes = words.owners().astype(np.uint64) << 32 | words.codes.astype(np.uint64)
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(mix64(mix64(codes)), REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    repeated_starts = np.sort(
        starts[order[is_in_duplicate_run(is_run_start(hashes[order]))]]
    )
    repeated_spans = Spans.covering(repeated_starts, REPEAT_WINDOW, words.offsets)
    return np.diff(repeated_spans.covered_before(words.offsets))
