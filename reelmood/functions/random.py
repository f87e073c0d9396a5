"""Random values hashed from row contents, deterministic across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def uniform_draw(*key_columns: Column | str, seed: int) -> Column:
    """Return a uniform value strictly between 0 and 1, determined by `key_columns` and `seed`."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / float(2**_FRACTION_BITS)
