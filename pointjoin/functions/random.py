"""Repeatable pseudo-random numbers computed from a seed and a row key.

Spark's rand() and sample() depend on partitioning, so a rerun on another
cluster layout draws other values.  Hashing (seed, key, salt) instead gives
the same value for a row wherever and however often it is computed, which
keeps recomputation after a lost executor consistent as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform01(seed, key, salt: str) -> Column:
    """A uniform number in (0, 1) from 53 hashed bits of (seed, key, salt)."""
    seed_c = seed if isinstance(seed, Column) else F.lit(seed).cast("long")
    key_c = key if isinstance(key, Column) else F.col(key)
    h = F.xxhash64(seed_c.cast("long"), key_c.cast("long"), F.lit(salt))
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed, key, salt: str) -> Column:
    """A standard normal number by the Box-Muller transform of two uniforms."""
    u1 = uniform01(seed, key, salt + ":r")
    u2 = uniform01(seed, key, salt + ":t")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
