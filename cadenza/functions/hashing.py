"""Reproducible pseudo-random choices from a key and a seed.

A hash of (seed, key) depends only on the row's key, never on partitioning, row
order or task retries, unlike ``rand()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(key, seed: int) -> Column:
    """A value in [0, 1) from a 64-bit hash of (seed, key)."""
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), _col(key)), F.lit(1 << 30))
    return bucket.cast("double") / float(1 << 30)


def coin(key, seed: int, heads: str, tails: str) -> Column:
    """A fair, reproducible choice between two labels."""
    return F.when(unit_hash(key, seed) < 0.5, F.lit(heads)).otherwise(F.lit(tails))


def split_label(key, seed: int, fraction: float, small: str = "test",
                large: str = "train") -> Column:
    """``small`` for about ``fraction`` of the keys, ``large`` for the rest."""
    return F.when(unit_hash(key, seed) < fraction, F.lit(small)).otherwise(F.lit(large))
