"""Lengths of the periods that giving is forecast in: weeks, fortnights and months.

A period is labelled by its last day: a Sunday, or the end of a month.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Frequency:
    """``days`` is the mean length of a period."""

    name: str
    days: float
    per_year: int

    @property
    def by_month(self) -> bool:
        return self.per_year == 12

    def after(self, last: Column, step: Column) -> Column:
        """Label of the ``step``-th period after the one labelled ``last``."""
        if self.by_month:
            return F.last_day(F.add_months(last, step))
        return F.date_add(last, step * int(self.days))

    def dates_after(self, last: pd.Series, step: int) -> pd.Series:
        """The same for a column of labels in pandas."""
        ahead = pd.offsets.MonthEnd(step) if self.by_month else pd.Timedelta(days=int(self.days) * step)
        return pd.to_datetime(last) + ahead

    def place(self, label: Column) -> Column:
        """Place of a period in its year, from 0: the month, or the weeks since January 1st."""
        return F.month(label) - 1 if self.by_month else F.floor((F.dayofyear(label) - 1) / 7)

    def places(self, days: np.ndarray) -> np.ndarray:
        """The same for days since 1970-01-01."""
        dates = np.asarray(days).astype("datetime64[D]")
        years = dates.astype("datetime64[Y]")
        if self.by_month:
            return (dates.astype("datetime64[M]") - years.astype("datetime64[M]")).astype(int)
        return (dates - years.astype("datetime64[D]")).astype(int) // 7


WEEKLY = Frequency("weekly", 7, 52)
FORTNIGHTLY = Frequency("fortnightly", 14, 26)
MONTHLY = Frequency("monthly", 365.25 / 12, 12)
FREQUENCIES = {f.name: f for f in (WEEKLY, FORTNIGHTLY, MONTHLY)}


def frequency(name: str) -> Frequency:
    if name not in FREQUENCIES:
        raise ValueError(f"unknown frequency {name!r}; expected {', '.join(FREQUENCIES)}")
    return FREQUENCIES[name]
