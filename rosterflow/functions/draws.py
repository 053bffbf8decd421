"""Repeatable pseudo-random draws keyed by row identity.

``rand(seed)`` depends on how rows are partitioned; these draws depend only on
(seed, field, key), so generated data is identical at any parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(key: Column | str, lo: int, hi: int, seed: int, field: str) -> Column:
    """Uniform integer in ``lo..hi`` (both included) from a 64-bit hash of (seed, field, key)."""
    if hi < lo:
        raise ValueError("hi must not be below lo")
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(field)), k)
    span = hi - lo + 1
    return (F.lit(lo) + F.pmod(h, F.lit(span))).cast("int")
