"""Repeatable random draws derived from keys, independent of partitioning.

``rand(seed)`` depends on how rows are split into partitions. Here every draw
is a hash of (seed, purpose, keys), so the same keys and seed give the same
value wherever the row lands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 52) - 1
_SCALE = float(1 << 52)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from 52 bits of ``xxhash64(seed, purpose, keys...)``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / _SCALE


def standard_normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = F.lit(1.0) - uniform(seed, purpose + ":radius", *keys)
    u2 = uniform(seed, purpose + ":angle", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
