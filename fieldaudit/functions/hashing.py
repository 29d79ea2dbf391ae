"""Salted, deterministic per-key values for masking.

Values derive only from the salt and the key, so reruns, retries after lost executors and any
partitioning give the same output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(salt: str, key, purpose: str) -> Column:
    """Non-negative 63-bit hash of (salt, purpose, key)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.abs(F.xxhash64(F.lit(salt), F.lit(purpose), k.cast("string")) % F.lit(2**62))


def pick(words: list[str], salt: str, key, purpose: str) -> Column:
    """One entry of ``words`` chosen by the key's hash."""
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (key_hash(salt, key, purpose) % F.lit(len(words)) + 1).cast("int"))


def unit_interval(salt: str, key, purpose: str) -> Column:
    """A double in [0, 1] from the key's hash."""
    return (key_hash(salt, key, purpose) % F.lit(1_000_000_001)).cast("double") / F.lit(1_000_000_000.0)
