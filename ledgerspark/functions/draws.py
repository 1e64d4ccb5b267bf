"""Seeded pseudo-random draws that do not depend on partitioning.

Each draw hashes (seed, salt, key) with xxhash64, so a row gets the same
value whichever task computes it, however often it is recomputed. Distinct
salts give independent draws for the same key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(2**53)


def _hash(seed: int, salt: str, key: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), key)


def pick(seed: int, salt: str, key: Column, n: Column | int) -> Column:
    """A uniform integer in [0, n)."""
    size = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(_hash(seed, salt, key), size.cast("bigint"))


def uniform(seed: int, salt: str, key: Column) -> Column:
    """A uniform double in (0, 1), from the hash's top 53 bits."""
    bits = F.shiftrightunsigned(_hash(seed, salt, key), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_UNIT)


def lognormal(seed: int, salt: str, key: Column, mu: float, sigma: float) -> Column:
    """exp(mu + sigma * z) with z standard normal by the Box-Muller transform."""
    u1 = uniform(seed, salt + ":u1", key)
    u2 = uniform(seed, salt + ":u2", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.exp(F.lit(mu) + F.lit(sigma) * z)


def choose(options: list[str | None], seed: int, salt: str, key: Column) -> Column:
    """One of ``options`` with equal probability; None entries give NULL."""
    values = F.array(*[F.lit(v).cast("string") for v in options])
    return F.element_at(values, (pick(seed, salt, key, len(options)) + 1).cast("int"))
