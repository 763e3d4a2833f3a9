"""Half-to-even rounding, as the inventory figures use it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Scale by 10**digits, round half to even, scale back: 0.25 -> 0.2, 0.35 -> 0.4.

    ``rint`` works on the scaled double, which is what the published figures use;
    Spark's ``round`` and ``bround`` work on the decimal value and differ at some ties.
    """
    if digits == 0:
        return F.rint(x)
    scale = 10.0 ** digits
    return F.rint(x * F.lit(scale)) / F.lit(scale)
