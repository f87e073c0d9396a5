"""Task-local helpers for removing spans from a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmood.llm.hashing import counts_to_offsets

SPANS_TYPE = "array<struct<start: long, end: long>>"


class Spans(NamedTuple):
    """Sorted word or byte ranges over concatenated texts. No span crosses a text boundary."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def covering(
        cls, window_starts: np.ndarray, width: int, offsets: np.ndarray
    ) -> Spans:
        """Merge overlapping or adjacent windows within each text, given their ascending starts."""
        gaps = np.diff(window_starts, prepend=-2 * width)
        is_span_start = gaps > width
        adjacent = np.flatnonzero(gaps == width)
        is_span_start[adjacent] = np.isin(window_starts[adjacent], offsets)
        return cls(
            window_starts[is_span_start],
            window_starts[np.roll(is_span_start, -1)] + width,
        )

    def covered_before(self, offsets: np.ndarray) -> np.ndarray:
        """Return the cumulative span length before each text offset."""
        return counts_to_offsets(self.ends - self.starts)[
            np.searchsorted(self.starts, offsets)
        ]

    def per_text(self, offsets: np.ndarray) -> pa.Array:
        """Return a list of spans for each text, relative to the start of that text."""
        list_offsets = np.searchsorted(self.starts, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        bounds = [self.starts - text_starts, self.ends - text_starts]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


class Bytes(NamedTuple):
    """A byte buffer of concatenated texts. Text `i` occupies `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Bytes:
        """Build the buffer from an Arrow array, treating null texts as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def without(self, spans: Spans, like: pa.Array) -> pa.Array:
        """Return the texts with `spans` removed, using the type and null mask of `like`."""
        boundaries = np.column_stack(spans).ravel()
        sizes = np.diff(boundaries, prepend=0, append=len(self.data))
        retained = self.data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        offsets = self.offsets - spans.covered_before(self.offsets)
        validity = np.packbits(
            like.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
        )
        buffers = [
            pa.py_buffer(array)
            for array in (validity, offsets.astype(np.int32), retained)
        ]
        is_string = pa.types.is_string(like.type) or pa.types.is_large_string(like.type)
        arrow_type = pa.string() if is_string else pa.binary()
        return pa.Array.from_buffers(arrow_type, len(like), buffers).cast(like.type)
