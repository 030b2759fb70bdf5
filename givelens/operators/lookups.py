"""Joins to small lookup tables with a size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones are joined
# with a shuffle, so a broadcast never grows with the data.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df``.

    The count stops reading after ``limit + 1`` rows.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
