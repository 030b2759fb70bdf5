"""Calendar expressions over DATE columns.

Weeks run Monday to Sunday. Festival months are the months in which giving
traditionally peaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months flagged as festival months (March, October, November, December).
FESTIVAL_MONTHS = (3, 10, 11, 12)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d: str | Column) -> Column:
    """Monday of the week holding ``d``."""
    return F.trunc(col_(d), "week")


def week_end(d: str | Column) -> Column:
    """Sunday closing the week holding ``d``."""
    return F.date_add(F.trunc(col_(d), "week"), 6)


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def next_sunday_or_same(d: str | Column) -> Column:
    """The first Sunday on or after ``d``."""
    return F.date_add(F.trunc(col_(d), "week"), 6)


def last_sunday_or_same(d: str | Column) -> Column:
    """The last Sunday on or before ``d``."""
    return F.date_sub(F.trunc(F.date_add(col_(d), 1), "week"), 1)


def is_festival(month: str | Column) -> Column:
    return F.when(col_(month).isin(*FESTIVAL_MONTHS), 1).otherwise(0).cast("int")


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """ISO week, month, quarter, calendar year, weekday (Monday = 0) and the
    festival flag of ``d``."""
    d = col_(d)
    return {
        "week": F.weekofyear(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "dayofweek": F.weekday(d).cast("int"),
        "is_festival": is_festival(F.month(d)),
    }
