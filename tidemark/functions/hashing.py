"""Repeatable pseudo-random draws.

Every random choice in the package is a hash of ``(seed, purpose, key)``, never
``rand()``, so a result does not depend on partitioning, task retries or file
order. The hash is MD5, available to Spark and to SQL engines alike; the first
15 hex digits give a 60-bit unsigned integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
_SCALE = float(1 << HASH_BITS)


def hash60(seed: int, purpose: str, *keys: Column) -> Column:
    """60-bit integer draw in [0, 2**60) for the given key columns."""
    text = F.concat_ws(
        ":", F.lit(str(seed)), F.lit(purpose), *[k.cast("string") for k in keys]
    )
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """Uniform draw in [0, 1) for the given key columns."""
    return hash60(seed, purpose, *keys).cast("double") / F.lit(_SCALE)
