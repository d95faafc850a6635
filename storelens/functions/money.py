"""Money and rounding expressions.

Revenue values are whole cents. Sums are taken over whole numbers of cents, so
they are exact and do not depend on how rows are split across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int = 2) -> Column:
    """Scale by 10**digits, round half to even on the double, scale back.

    This is the rounding of a scaled double (the same as NumPy's ``round``),
    which is what the published figures use.
    """
    scale = 10.0**digits
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def to_cents(col: Column) -> Column:
    """A money value as a whole number of cents.

    The number stays a double: whole doubles add up exactly, in any order, to
    2**53 cents (90 trillion currency units), and one absurd quantity in the
    feed gives an absurd total instead of an overflow error.
    """
    return F.rint(col * F.lit(100.0))


def cents_to_money(col: Column) -> Column:
    """Turn a number of cents back into a money double."""
    return (col / F.lit(100.0)).cast("double")


def growth_pct(current: Column, previous: Column) -> Column:
    """Percent change from previous to current, rounded half to even to 2 places.

    NULL when there is no previous value or it is zero.
    """
    raw = (current - previous) / previous * F.lit(100.0)
    return F.when(previous.isNotNull() & (previous != 0), round_half_even(raw, 2))
