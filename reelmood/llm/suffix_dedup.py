"""Exact substring deduplication using a suffix array built by bucket-pointer refinement.

Shuffling every suffix of a corpus is too expensive, so suffixes are grouped into segments. A
window's anchor is the minimum hash of its 64-byte n-grams. Adjacent windows usually share an
anchor and form one segment, and identical windows always share one. Partitioning segments by
anchor therefore lets each shard sort its suffixes locally without missing a match.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007), and
Schleimer et al., "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Generator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from reelmood.llm.blocks import ShardRequests, ExchangeStep, rewrite_in_blocks
from reelmood.llm.hashing import (
    is_in_duplicate_run,
    counts_to_offsets,
    concat_ranges,
    is_run_start,
    mix64,
    window_hashes,
)
from reelmood.llm.spans import SPANS_TYPE, Bytes, Spans

_ANCHOR_BYTES = 64
_INITIAL_GRAM = 8

# Batch sizes that keep the working arrays for hashing and sorting in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    crowded_at: int = 8192,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document.

    1. Count anchors. A segment whose anchor occurs only once has no duplicates and is skipped.
    2. Shuffle the remaining segments by anchor. Identical segments are marked as fully duplicated,
       and the rest are resolved by `bucket_pointers`. An anchor with at least `crowded_at` segments
       is a hot key that would overload its shard, so its windows are spread across all shards and
       matched by 128-bit hash. This threshold affects partitioning only, not the result.

    Returns the rows of `docs` with `n_bytes`, `n_removed`, `removed_spans` (maximal byte ranges,
    end exclusive) and the remaining `kept_bytes`. A span boundary may fall inside a character; the
    new `text` drops such characters entirely, so it stays valid UTF-8.

    A null text stays null and has zero bytes; texts shorter than `length` are unchanged. Ids are
    ignored, so they may be null, and duplicate rows are treated like any other repeated text.
    """
    if length < 1 or crowded_at < 2:
        raise ValueError("length must be at least 1 and crowded_at at least 2")
    count = partial(_count_anchors, crowded_at=crowded_at)
    match = partial(_match_segments, length=length)
    steps = [
        ExchangeStep({"anchor": "long", "weight": "int"}, count, blocks_per_shard=8),
        ExchangeStep(
            {"anchor": "long", "content": "binary", "copies": "int"},
            match,
            blocks_per_shard=1,
        ),
    ]
    result_schema = (
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
    )
    return rewrite_in_blocks(
        docs,
        partial(_deduplicate_block, length=length),
        steps,
        result_schema,
        block_bytes,
    )


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to `depth` bytes.

    Two suffixes share a bucket if and only if their first `depth` bytes match, treating `data` as
    zero-padded. Suffixes are first bucketed by q-gram. Each pass sorts the unresolved buckets by
    the pointer of the suffix at a later offset and updates the pointers in place. The next pass
    reuses them, which doubles the sorted prefix length.
    """
    sorted_depth = min(_INITIAL_GRAM, depth)
    size = len(data) + 1
    padded = np.concatenate([data, np.zeros(_INITIAL_GRAM, np.uint8)])
    keys = np.ndarray(size, ">u8", padded, strides=1) >> 8 * (
        _INITIAL_GRAM - sorted_depth
    )
    suffixes = np.arange(size)
    positions = np.arange(size)
    pointers = np.empty(size, np.int64)
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = is_run_start(keys[order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        unresolved = is_in_duplicate_run(is_bucket_start)
        if sorted_depth == depth or not unresolved.any():
            return pointers[:-1]
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * size + pointers.take(suffixes + offset, mode="clip")
        sorted_depth += offset


class _Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    weights: np.ndarray

    def take(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(column[selector] for column in self))


def _split_into_segments(raw: Bytes, length: int) -> _Segments:
    """Split the windows of all texts into segments.

    A segment has weight 1, or more if its anchor recurs within it, as happens in periodic text.
    """
    gram_size = min(_ANCHOR_BYTES, (length + 1) // 2)
    grams_per_window = length - gram_size + 1
    window_ends = np.maximum(raw.offsets[1:] - length + 1, raw.offsets[:-1])
    is_start = np.zeros(len(raw.data) + 1, bool)
    is_start[raw.offsets] = is_start[window_ends] = is_start[::_HASH_BATCH_SIZE] = True

    n_windows = max(len(raw.data) - length + 1, 0)
    anchors = [np.zeros(0, np.uint64)]
    recurrences = [np.zeros(0, np.int64)]
    for offset in range(0, n_windows, _HASH_BATCH_SIZE):
        batch = raw.data[offset : offset + _HASH_BATCH_SIZE + length - 1]
        gram_hashes = mix64(window_hashes(batch.astype(np.uint64), gram_size))
        minima = _sliding_minimum(gram_hashes, grams_per_window)
        batch_is_start = is_start[offset : offset + len(minima)]
        batch_is_start |= is_run_start(minima)
        anchors.append(minima[batch_is_start])
        after_anchor = (
            offset + 1 + np.flatnonzero(gram_hashes[: len(minima) - 1] == minima[:-1])
        )
        recurrences.append(after_anchor[~is_start[after_anchor]])

    starts = np.flatnonzero(is_start[:n_windows])
    counts = np.diff(starts, append=n_windows)
    periodic = np.searchsorted(starts, np.concatenate(recurrences), "right") - 1
    weights = np.ones(len(starts), np.int64)
    weights[periodic] = 2 + counts[periodic] // grams_per_window
    within_text = (
        starts < window_ends[np.searchsorted(raw.offsets, starts, "right") - 1]
    )
    return _Segments(starts, counts, mix64(np.concatenate(anchors)), weights).take(
        within_text
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _deduplicate_block(_: pa.Array, texts: pa.Array, length: int) -> Generator:
    """Deduplicate one block, yielding its requests for both exchanges and then its results."""
    raw = Bytes.of(texts)
    segments = _split_into_segments(raw, length)
    anchors, anchor_idx = np.unique(segments.anchors, return_inverse=True)
    weights = np.bincount(anchor_idx, segments.weights).astype(np.int32)
    anchor_flags = yield ShardRequests(
        anchors, {"anchor": anchors.view(np.int64), "weight": weights}
    )
    is_shared, is_hot = anchor_flags.reshape(-1, 2)[anchor_idx].T

    windows = yield from _find_repeated_windows(
        raw, segments.take(is_shared), is_hot[is_shared], length
    )
    removed = Spans.covering(windows, length, raw.offsets)
    yield {
        "text": raw.without(_expand_to_char_boundaries(removed, raw), like=texts),
        "n_bytes": np.diff(raw.offsets),
        "n_removed": np.diff(removed.covered_before(raw.offsets)),
        "removed_spans": removed.per_text(raw.offsets),
        "kept_bytes": raw.without(removed, like=pa.repeat(b"", len(texts))),
    }


def _find_repeated_windows(
    raw: Bytes, segments: _Segments, is_hot: np.ndarray, length: int
) -> Generator:
    """Query the shards for duplicates and return the start offsets of repeated windows.

    Each distinct segment is sent whole, or as per-window hashes if its anchor is a hot key.
    """
    data = raw.data.tobytes()
    bounds = zip(
        segments.starts.tolist(),
        (segments.starts + segments.counts).tolist(),
        strict=True,
    )
    contents, content_idx, first_idx = _distinct(
        [data[a : b + length - 1] for a, b in bounds]
    )
    distinct = segments.take(first_idx)
    is_hot = is_hot[first_idx]
    copies = np.bincount(content_idx)

    hot_starts = concat_ranges(
        distinct.starts[is_hot], distinct.counts[is_hot]
    ).tolist()
    hashes, hash_idx, _ = _distinct(
        [xxhash.xxh3_128_digest(data[a : a + length]) for a in hot_starts]
    )
    hash_copies = np.bincount(
        hash_idx, np.repeat(copies[is_hot], distinct.counts[is_hot])
    )

    cold_segments = distinct.take(~is_hot)
    shard_keys = np.concatenate(
        [cold_segments.anchors, Bytes.of(hashes).data.view("<u8")[::2]]
    )
    order = np.argsort(shard_keys, kind="stable")
    columns = {
        "anchor": shard_keys[order].view(np.int64),
        "content": pa.concat_arrays([contents.filter(~is_hot), hashes]).take(order),
        "copies": np.concatenate([copies[~is_hot], hash_copies]).astype(np.int32)[
            order
        ],
    }
    responses = yield ShardRequests(shard_keys[order], columns)

    sizes = np.concatenate([cold_segments.counts, np.ones(len(hashes), np.int64)])
    responses = _take_sublists(responses, sizes[order], np.argsort(order))
    segment_flags, hash_flags = np.split(responses, [cold_segments.counts.sum()])
    is_hot_window = np.repeat(is_hot, distinct.counts)
    repeated = np.empty(len(is_hot_window), bool)
    repeated[~is_hot_window], repeated[is_hot_window] = (
        segment_flags,
        hash_flags[hash_idx],
    )
    return concat_ranges(segments.starts, segments.counts)[
        _take_sublists(repeated, distinct.counts, content_idx)
    ]


def _distinct(
    values: list[bytes] | pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct values, the inverse indices and the first-occurrence indices."""
    encoded = pc.dictionary_encode(pa.array(values, pa.binary()))
    indices = encoded.indices.to_numpy()
    return encoded.dictionary, indices, np.unique(indices, return_index=True)[1]


def _to_list_array(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(counts_to_offsets(sizes), flags)


def _take_sublists(
    flags: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    return np.asarray(_to_list_array(flags, sizes).take(indices).flatten())


def _count_anchors(anchors: pa.Array, weights: pa.Array, crowded_at: int) -> pa.Array:
    """Return two flags per anchor: whether it occurs more than once and whether it is a hot key."""
    groups = np.unique(anchors.to_numpy(), return_inverse=True)[1]
    totals = np.bincount(groups, weights.to_numpy())[groups]
    flags = np.column_stack([totals > 1, totals >= crowded_at])
    return pa.FixedSizeListArray.from_arrays(flags.ravel(), 2)


def _match_segments(
    anchors: pa.Array, contents: pa.Array, copies: pa.Array, length: int
) -> pa.Array:
    """Flag the repeated windows in each segment. A window hash counts as a single window."""
    contents, content_idx, first_idx = _distinct(contents)
    anchors = anchors.to_numpy()[first_idx]
    sizes = pc.binary_length(contents).to_numpy()
    is_hash = _is_window_hash(anchors, contents)
    counts = np.where(is_hash, 1, sizes - length + 1)
    is_duplicate = np.bincount(content_idx, copies.to_numpy()) > 1
    repeated = np.repeat(is_duplicate, counts)
    flag_offsets = counts_to_offsets(counts)

    unresolved = np.flatnonzero(~is_hash & np.isin(anchors, anchors[~is_duplicate]))
    unresolved = unresolved[np.argsort(anchors[unresolved])]
    run_starts = np.flatnonzero(is_run_start(anchors[unresolved]))
    batch_starts = run_starts[
        is_run_start(
            counts_to_offsets(sizes[unresolved])[run_starts] // _SORT_BATCH_SIZE
        )
    ]
    for batch in np.split(unresolved, batch_starts)[1:]:
        raw = Bytes.of(contents.take(batch))
        buckets = bucket_pointers(raw.data, length)[
            concat_ranges(raw.offsets[:-1], counts[batch])
        ]
        repeated[concat_ranges(flag_offsets[batch], counts[batch])] |= (
            np.bincount(buckets)[buckets] > 1
        )
    return _to_list_array(repeated, counts).take(content_idx)


def _is_window_hash(anchors: np.ndarray, contents: pa.Array) -> np.ndarray:
    """Distinguish window hashes from segments: a hash is 16 bytes, the first 8 being its anchor."""
    is_hash = pc.binary_length(contents).to_numpy() == 16
    is_hash[is_hash] = (
        Bytes.of(contents.filter(is_hash)).data.view("<i8")[::2] == anchors[is_hash]
    )
    return is_hash


def _expand_to_char_boundaries(spans: Spans, raw: Bytes) -> Spans:
    """Expand `spans` so that neither boundary splits a multi-byte UTF-8 character."""
    is_continuation = np.append(raw.data & 0xC0 == 0x80, False)
    is_continuation[raw.offsets] = False
    starts, ends = spans
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return Spans(starts, ends)
