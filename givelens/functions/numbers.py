"""Numeric helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round a DOUBLE half-to-even at ``digits`` decimals.

    Computed as ``rint(x * 10**digits) / 10**digits``: the value is scaled in
    binary floating point and ties go to the even neighbour, the convention
    of NumPy, pandas and SQL engines' ``round_even``.
    """
    x = F.col(c) if isinstance(c, str) else c
    if digits == 0:
        return F.rint(x)
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
