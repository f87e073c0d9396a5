"""Cross-document passage deduplication with a count-min sketch prefilter."""

from __future__ import annotations

from collections.abc import Generator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmood.llm.blocks import ShardRequests, ExchangeStep, rewrite_in_blocks
from reelmood.llm.hashing import Words, is_run_start, mix64, split_words, window_hashes
from reelmood.llm.spans import SPANS_TYPE, Bytes, Spans


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    sketch_depth: int = 3,
    counters_per_window: float = 3.0,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a smaller `doc_id`.

    1. Each block of documents builds a sparse count-min sketch of its windows. These are merged in
       shards by hash range, so the sketch scales with the corpus instead of saturating and is never
       held on one machine. It has `sketch_depth` rows, each sized by `counters_per_window`.
    2. Only windows with an estimated count of at least two are grouped, by a 96-bit fingerprint
       within their shard, to find their first document. Count-min never underestimates, so there
       are no false negatives: the sketch size affects the cost but never the result.

    Returns the rows of `docs` with the deduplicated `text`, `n_words`, `n_removed` and
    `removed_spans` (word indices, end exclusive). Words are removed with their trailing whitespace;
    other formatting is preserved. Words are compared without normalisation, on the input only.

    Null texts stay null, and texts shorter than a window are unchanged. Rows with the same `doc_id`
    are not deduplicated against each other. Rows with a null id are unchanged and never matched.
    """
    if window < 1 or sketch_depth < 1 or counters_per_window <= 0:
        raise ValueError("the window and both sizes of the sketch must be positive")
    prefilter = partial(
        estimated_repeated, depth=sketch_depth, load=1 / counters_per_window
    )
    steps = [
        ExchangeStep({"code": "int"}, prefilter, blocks_per_shard=2),
        ExchangeStep(
            {"code": "int", "rest": "long", "doc_id": "long"},
            _has_earlier_occurrence,
            blocks_per_shard=2,
        ),
    ]
    result_schema = f"n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    return rewrite_in_blocks(
        docs,
        partial(_deduplicate_block, width=window),
        steps,
        result_schema,
        block_bytes,
    )


def estimated_repeated(codes: pa.Array, depth: int, load: float) -> pa.Array:
    """Merge sparse sketches and flag the entries with an estimated count of at least two.

    Each entry is a 32-bit hash code that maps to one counter in each of `depth` rows.
    """
    codes = codes.to_numpy().astype(np.uint64)
    width = int(len(codes) / load) + 1
    is_repeated = np.ones(len(codes), bool)
    for row in range(depth):
        counter_indices = ((mix64(mix64(codes), row) >> 32) * width >> 32).view(
            np.int64
        )
        is_repeated &= (np.bincount(counter_indices, minlength=width) >= 2)[
            counter_indices
        ]
    return pa.array(is_repeated)


def _has_earlier_occurrence(
    codes: pa.Array, rests: pa.Array, doc_ids: pa.Array
) -> pa.Array:
    """Return whether each fingerprint also occurs with a smaller document id."""
    codes, rests, doc_ids = (column.to_numpy() for column in (codes, rests, doc_ids))
    ranks = np.unique(rests, return_inverse=True)[1]
    unique_keys, group_ids = np.unique(
        ranks << 32 | codes.view(np.uint32), return_inverse=True
    )
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return pa.array(min_doc_ids[group_ids] < doc_ids)


def _deduplicate_block(doc_ids: pa.Array, texts: pa.Array, width: int) -> Generator:
    """Yield one block's sketch and fingerprint requests, then its deduplicated output columns."""
    words = split_words(texts)
    doc_indices = words.owners()
    starts = words.window_starts(width)
    if doc_ids.null_count:
        starts = starts[np.asarray(doc_ids.is_valid())[doc_indices[starts]]]
    primary_hashes, secondary_hashes = words.hashes(lanes=2)
    shard_keys = window_hashes(primary_hashes, width)[starts]
    order = np.argsort(shard_keys)
    starts = starts[order]
    shard_keys = shard_keys[order]

    # The prefilter only checks for a count of at least two, so send at most two copies of each key.
    in_sketch = np.ones(len(shard_keys), bool)
    in_sketch[2:] = shard_keys[2:] != shard_keys[:-2]
    entries = shard_keys[in_sketch]
    is_candidate = np.ones(len(shard_keys), bool)
    is_candidate[in_sketch] = yield ShardRequests(
        entries, {"code": entries.astype(np.int32)}
    )

    starts = starts[is_candidate]
    shard_keys = shard_keys[is_candidate]
    fingerprint_suffixes = window_hashes(secondary_hashes, width)[starts].view(np.int64)
    window_doc_ids = (
        doc_ids.fill_null(0).to_numpy().astype(np.int64)[doc_indices[starts]]
    )
    run_starts = is_run_start(shard_keys, fingerprint_suffixes)
    min_doc_ids = np.minimum.reduceat(window_doc_ids, np.flatnonzero(run_starts))
    fingerprints = {
        "code": shard_keys[run_starts].astype(np.int32),
        "rest": fingerprint_suffixes[run_starts],
    }
    in_other_block = yield ShardRequests(
        shard_keys[run_starts], fingerprints | {"doc_id": min_doc_ids}
    )

    group_ids = np.cumsum(run_starts) - 1
    is_duplicate = in_other_block[group_ids] | (window_doc_ids > min_doc_ids[group_ids])
    removed_spans = Spans.covering(np.sort(starts[is_duplicate]), width, words.offsets)
    yield {
        "text": _remove_words(texts, words, removed_spans),
        "n_words": words.counts,
        "n_removed": np.diff(removed_spans.covered_before(words.offsets)),
        "removed_spans": removed_spans.per_text(words.offsets),
    }


def _remove_words(texts: pa.Array, words: Words, word_spans: Spans) -> pa.Array:
    raw = Bytes.of(texts)
    is_space = (raw.data == 0x20) | ((raw.data >= 0x09) & (raw.data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[raw.offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(raw.data)
    )
    text_ends = raw.offsets[np.searchsorted(words.offsets, word_spans.starts, "right")]
    byte_spans = Spans(
        word_starts[word_spans.starts],
        np.minimum(word_starts[word_spans.ends], text_ends),
    )
    return raw.without(byte_spans, like=texts)
