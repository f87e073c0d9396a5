"""Token counting with pretrained tokenizers."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmood.functions.arrow_text import iter_slices
from reelmood.llm.hashing import counts_to_offsets
from reelmood.llm.spans import Bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE. The rule that splits off the last character of a
# whitespace run before a word is applied separately, because a lookahead in this pattern makes
# the tokenizer overflow its stack on megabyte-long matches.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
_SPACE = r"[^\S\x1c-\x1f]"
_BEFORE_LAST_SPACE = re.compile(rf"(?<={_SPACE})(?={_SPACE}(?!{_SPACE}|\Z))")

_MAX_CACHED_CHARS = 8 << 20

TokenCounter = Callable[[pa.Array], np.ndarray]


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the exact token count of each text, without truncation or special tokens.

    Null texts count as 0. `vocabulary` is the local path of a `.tiktoken` rank file, a `.json`
    tokenizer or a SentencePiece `.model`, and defaults to `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`.
    The file is size-checked and serialized with the UDF, so executors do not need a local copy.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    loaders = {
        ".tiktoken": _byte_bpe_counter,
        ".json": _tokenizer_json_counter,
        ".model": _sentencepiece_counter,
    }
    if path.suffix not in loaders:
        raise ValueError(f"{path} is none of {', '.join(loaders)}")
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    load_counter = loaders[path.suffix]
    content = path.read_bytes()

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or load_counter(content)
            counts = [counter(chunk.fill_null("")) for chunk in iter_slices(texts)]
            yield pa.array(np.concatenate(counts).astype(np.int64))

    return count_tokens(text)


def _byte_bpe_counter(content: bytes) -> TokenCounter:
    """Build a byte-level BPE token counter.

    Each distinct word is encoded once, which is several times faster than encoding full texts.
    """
    import tiktoken

    entries = map(bytes.split, content.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "byte-bpe", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    length_cache = _TokenLengthCache(encoding.encode_ordinary)

    def count_tokens(texts: pa.Array) -> np.ndarray:
        words, offsets = _split_at_bpe_boundaries(Bytes.of(texts))
        encoded = pc.dictionary_encode(words)
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        lengths = np.fromiter(
            map(length_cache.__getitem__, unique_words), np.int64, len(unique_words)
        )
        return np.diff(counts_to_offsets(lengths[encoded.indices.to_numpy()])[offsets])

    return count_tokens


class _TokenLengthCache(dict):
    """Cache of token counts by word, cleared when it exceeds `_MAX_CACHED_CHARS`."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode, self._chars = encode, 0

    def __missing__(self, word: str) -> int:
        if self._chars > _MAX_CACHED_CHARS:
            self.clear()
            self._chars = 0
        self._chars += len(word)
        self[word] = length = sum(
            map(len, map(self._encode, _BEFORE_LAST_SPACE.split(word)))
        )
        return length


def _split_at_bpe_boundaries(raw: Bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is adjacent to a visible ASCII character.

    Returns the words and each text's offset into them. `BYTE_BPE_PATTERN` always splits at these
    positions, so encoding the words separately gives the same tokens as encoding the full text.
    """
    is_visible = np.pad((raw.data > 0x20) & (raw.data < 0x7F), 1)
    is_boundary = np.append(
        (raw.data == 0x20) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_boundary[raw.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(raw.data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, raw.offsets)


def _tokenizer_json_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return _per_text_counter(
        lambda text: tokenizer.encode(text, add_special_tokens=False)
    )


def _sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    return _per_text_counter(SentencePieceProcessor(model_proto=content).encode)


def _per_text_counter(encode: Callable[[str], list]) -> TokenCounter:
    return lambda texts: np.array(
        [len(encode(text)) for text in texts.to_pylist()], np.int64
    )
