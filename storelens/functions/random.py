"""Deterministic pseudo-random draws as Column expressions.

Spark's ``rand(seed)`` depends on how rows are partitioned. These draws hash
(seed, stream name, row key) instead, so the same inputs give the same values
on any cluster layout and after any task retry.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_TWO_53 = float(1 << 53)


def uniform(seed: int, stream: str, *keys: Column) -> Column:
    """A uniform double on [0, 1) from a 53-bit hash of seed, stream and keys."""
    hashed = F.xxhash64(F.lit(int(seed)), F.lit(stream), *keys)
    return hashed.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_TWO_53)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """An integer uniform on [low, high) from a uniform draw u."""
    return (F.floor(u * F.lit(high - low)) + F.lit(low)).cast("long")


def weighted_choice(u: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Pick values[i] with probability weights[i] by inverting the CDF at u."""
    total = float(sum(weights))
    cumulative = 0.0
    expr = None
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        branch_cond = u < F.lit(cumulative)
        expr = F.when(branch_cond, F.lit(value)) if expr is None else expr.when(branch_cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def poisson(u: Column, lam: float, tail: float = 1e-15) -> Column:
    """A Poisson(lam) draw by inverting its CDF at u.

    The CDF table is built from the probability mass function until the
    remaining tail is below ``tail``.
    """
    thresholds = []
    pmf = math.exp(-lam)
    cdf = pmf
    k = 0
    while 1.0 - cdf > tail and k < 1000:
        thresholds.append((k, cdf))
        k += 1
        pmf *= lam / k
        cdf += pmf
    expr = None
    for value, bound in thresholds:
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(k)).cast("long")


def standard_normal(u1: Column, u2: Column) -> Column:
    """A standard normal draw from two uniforms (Box-Muller)."""
    safe_u1 = F.greatest(u1, F.lit(1e-300))
    return F.sqrt(F.lit(-2.0) * F.log(safe_u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
