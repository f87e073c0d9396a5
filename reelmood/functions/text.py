"""Tokenization and padding of classifier input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters. Apostrophes, carriage returns and other whitespace do not split tokens.
SEPARATORS = ' !"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n'

PADDING_ID = 0
UNKNOWN_ID = 1
UNKNOWN_WORD = "<oov>"
FIRST_WORD_ID = 2

_TOKEN_PATTERN = "[^" + "".join(f"\\{character}" for character in SEPARATORS) + "]+"


def tokens(text: Column | str) -> Column:
    """Return the lowercased tokens of `text` in order, or an empty array if it is null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def token_count(text: Column | str) -> Column:
    """Return the size of `tokens(text)` without the cost of lowercasing."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN))


def last_items(items: Column | str, count: int) -> Column:
    """Return the last `count` elements of an array, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(items), 1, count))


def pad(token_ids: Column | str, length: int) -> Column:
    """Left-truncate or right-pad `token_ids` to exactly `length` ids."""
    padding = F.array_repeat(F.lit(PADDING_ID), length - F.size(token_ids))
    return F.concat(last_items(token_ids, length), padding)
