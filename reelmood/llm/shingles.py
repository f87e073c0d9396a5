"""Task-local word shingle sets, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmood.llm.hashing import (
    is_in_duplicate_run,
    counts_to_offsets,
    concat_ranges,
    is_run_start,
    mix64,
    split_words,
    window_hashes,
)

_SHINGLES_PER_PRODUCT = 4096


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text. Text `i` has `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build shingle sets from the ASCII-lowercased `texts`.

        A text with fewer than `width` words yields one shingle; a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        starts = counts_to_offsets(padded_counts)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()[0]

        counts = np.maximum(padded_counts - width + 1, 0)
        hashes = mix64(window_hashes(padded, width)[concat_ranges(starts[:-1], counts)])
        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        distinct_mask = is_run_start(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(hashes[distinct_mask], counts_to_offsets(distinct_mask)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def identities(self) -> list[bytes | None]:
        """Return a 128-bit fingerprint of each set, or None for an empty set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop]) if stop > start else None
            for start, stop in pairwise(self.offsets.tolist())
        ]

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, keeping the low byte per fixed permutation."""
        multipliers = (
            mix64(mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))) | 1
        )
        values = self.hashes.astype(np.uint32)
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.empty((n_permutations, len(starts)), np.uint32)
        for row, multiplier in zip(
            min_hashes, multipliers.astype(np.uint32), strict=True
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(non_empty), n_permutations), np.uint8)
        signatures[non_empty] = min_hashes.T.astype(np.uint8)
        return signatures

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. The diagonal is not meaningful."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        run_starts = is_run_start(self.hashes[order])
        is_shared = is_in_duplicate_run(run_starts)
        set_indices = np.repeat(np.arange(n_sets), self.sizes)[order[is_shared]]
        chunk_ids, columns = np.divmod(
            np.cumsum(run_starts[is_shared]) - 1, _SHINGLES_PER_PRODUCT
        )
        counts = np.zeros((n_sets, n_sets), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(chunk_ids)), len(chunk_ids)]
        ):
            membership = np.zeros((n_sets, columns[stop - 1] + 1), np.float32)
            membership[set_indices[start:stop], columns[start:stop]] = 1
            counts += (membership @ membership.T).astype(np.int64)
        return counts
