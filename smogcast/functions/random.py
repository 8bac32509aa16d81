"""Seeded random numbers that depend only on the row they belong to, never on partitioning.

Each draw hashes (seed, station, row number, purpose) with the JVM's xxhash64,
so any partitioning, retry or executor loss yields the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *parts: Column | str, purpose: str) -> Column:
    """Uniform in (0, 1) from a hash of the seed, the given key columns and a purpose label."""
    cols = [F.lit(str(seed)), *[F.col(p) if isinstance(p, str) else p for p in parts], F.lit(purpose)]
    h = F.xxhash64(*cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, *parts: Column | str, purpose: str) -> Column:
    """Standard normal by the Box-Muller transform of two independent uniforms."""
    u1 = uniform(seed, *parts, purpose=purpose + ":a")
    u2 = uniform(seed, *parts, purpose=purpose + ":b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def index_below(u: Column, n: Column) -> Column:
    """An integer in [0, n) from a uniform u."""
    return F.least(F.floor(u * n), n - 1).cast("long")
