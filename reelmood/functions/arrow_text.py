"""Vectorized equivalent of the `functions.text` tokenizer for Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmood.functions.text import SEPARATORS

# Tokenization needs up to sixteen times the memory of its input.
SLICE_BYTES = 4 << 20

_SEPARATORS_TO_SPACES = bytes.maketrans(SEPARATORS.encode(), b" " * len(SEPARATORS))

# The two letters that Arrow's one-to-one case mapping lowercases differently from full Unicode.
_SPECIAL_CASING_CHARS = ("Σ".encode(), "İ".encode())


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield copies of consecutive slices of about `slice_bytes` bytes, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield pa.concat_arrays([texts[start:stop]])


def tokenize(texts: pa.Array, max_tokens: int | None = None) -> pa.ListArray:
    """Tokenize each text, keeping only the last `max_tokens` if set. Nulls become empty lists."""
    parts = pc.split_pattern(_replace_separators(_lower(texts.fill_null(""))), " ")
    token_indices = np.flatnonzero(pc.binary_length(parts.flatten()).to_numpy())
    row_indices = parent_indices(parts)[token_indices]
    counts = np.bincount(row_indices, minlength=len(texts))
    if max_tokens is not None and counts.max(initial=0) > max_tokens:
        rank_from_end = np.cumsum(counts)[row_indices] - np.arange(len(token_indices))
        token_indices = token_indices[rank_from_end <= max_tokens]
        counts = np.minimum(counts, max_tokens)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, parts.flatten().take(token_indices))


def parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of `lists.flatten()`."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def row_sums(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Sum `values` by row. `values` has one number per element of `lists.flatten()`."""
    return np.bincount(parent_indices(lists), values, minlength=len(lists)).astype(
        np.float64
    )


def _lower(texts: pa.Array) -> pa.Array:
    data = _get_data_bytes(texts)
    if any(char[:1] in data and char in data for char in _SPECIAL_CASING_CHARS):
        return pa.array([text.lower() for text in texts.to_pylist()], texts.type)
    return pc.utf8_lower(texts)


def _replace_separators(texts: pa.Array) -> pa.Array:
    """Replace separators with spaces. Separators are ASCII, so the offsets remain valid."""
    data_buffer = pa.py_buffer(_get_data_bytes(texts).translate(_SEPARATORS_TO_SPACES))
    buffers = [None, texts.buffers()[1], data_buffer]
    return pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)


def _get_data_bytes(texts: pa.Array) -> bytes:
    data = texts.buffers()[2]
    return b"" if data is None else data.to_pybytes()
