"""Hashes of words and of sliding windows, for a whole Arrow batch of texts inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that spreads its input over all bits.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of many texts, end to end. Those of text `i` lie in `offsets[i]:offsets[i + 1]`."""

    codes: np.ndarray
    dictionary: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def hashes(self, lanes: int = 1) -> list[np.ndarray]:
        """One or two independent 64-bit hashes of each word."""
        return [lane[self.codes] for lane in fingerprints(self.dictionary).T[:lanes]]

    def window_starts(self, width: int) -> np.ndarray:
        """The places from which `width` words follow within one text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pc.dictionary_encode(pieces.flatten())
    codes = encoded.indices.to_numpy()
    offsets = pieces.offsets.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    blanks_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return Words(codes[is_word], encoded.dictionary, offsets - blanks_before)


def digests(values: pa.Array) -> list[bytes]:
    """A 128-bit hash of each string or byte string."""
    raw = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return list(map(xxhash.xxh3_128_digest, raw))


def fingerprints(values: pa.Array) -> np.ndarray:
    """The `digests` as rows of two unsigned numbers."""
    return np.frombuffer(b"".join(digests(values)), "<u8").reshape(-1, 2)


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers that differs for every `salt`."""
    mixed = values * np.uint64(pow(_GOLDEN_RATIO_64, salt + 1, 2**64))
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each `width` consecutive `hashes`, in about log2(width) array operations."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        joined = mix64(hashes[:-step], covered)
        joined += hashes[step:]
        hashes, covered = joined, covered + step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces of these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` consecutive numbers from each `starts[i]`, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first of a run of rows that are equal in all `columns`."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def is_in_duplicate_run(heads: np.ndarray) -> np.ndarray:
    """Given `run_heads`, whether each row's run has more rows than that one."""
    return ~(heads & np.roll(heads, -1))
