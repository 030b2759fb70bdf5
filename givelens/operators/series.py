"""Regular time series built from gifts, and the features forecasters use.

A series has one row per key and period. Its length follows the calendar
(about 52 rows a year), not the number of gifts, so windows partitioned by the
key are cheap even when one organization holds a large share of all gifts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givelens.functions.calendar import is_festival, next_sunday_or_same, last_sunday_or_same, week_end
from givelens.functions.periods import FORTNIGHTLY, WEEKLY, Frequency
from givelens.operators.rollups import money_sum

Keys = Sequence[str]



def _week():
    return F.expr("INTERVAL 7 DAYS")


def period_resample(valid: DataFrame, keys: Keys = ("org_id",), date_col: str = "gift_date", value: str = "amount") -> DataFrame:
    """Zero-filled weekly series: ``value`` summed into Monday-to-Sunday weeks
    labelled by their closing Sunday (``period_end``), from the week of the
    first gift to the week of the last."""
    agg = money_sum(value) if value == "amount" else F.coalesce(F.sum(value), F.lit(0)).cast("double")
    weekly = valid.groupBy(*keys, week_end(date_col).alias("period_end")).agg(agg.alias(value))
    spine = weekly.groupBy(*keys).agg(
        F.explode(F.sequence(F.min("period_end"), F.max("period_end"), _week())).alias("period_end")
    )
    return spine.join(weekly, [*keys, "period_end"], "left").select(
        *keys, "period_end", F.coalesce(F.col(value), F.lit(0.0)).cast("double").alias(value)
    )


def giving_series(daily: DataFrame, frequency: Frequency, keys: Keys = ("org_id",)) -> DataFrame:
    """Zero-filled series of ``amount`` per period of ``frequency``, from the first gift's to the last gift's.

    The first fortnight ends with the first week, the others two weeks after the one before.
    """
    if frequency.by_month:
        months = daily.groupBy(*keys, F.last_day("date").alias("period_end")).agg(money_sum().alias("amount"))
        ends = F.transform(F.sequence(F.min("period_end"), F.max("period_end"), F.expr("INTERVAL 1 MONTH")), F.last_day)
        every = months.groupBy(*keys).agg(F.explode(ends).alias("period_end"))
        return every.join(months, [*keys, "period_end"], "left").fillna(0.0, ["amount"])
    weeks = period_resample(daily, keys, date_col="date")
    if frequency == WEEKLY:
        return weeks
    pairs = with_position(weeks, keys).groupBy(*keys, F.floor((F.col("t") + 1) / 2).alias("pair")).agg(
        F.min("period_end").alias("first"), F.sum("amount").alias("amount")
    )
    end = F.date_add("first", F.when(F.col("pair") == 0, 0).otherwise(7))
    return pairs.select(*keys, end.alias("period_end"), "amount")


def holiday_periods(series: DataFrame, holidays: DataFrame, frequency: Frequency, keys: Keys = ("org_id",)) -> DataFrame:
    """``holidays`` (keys, holiday_date, holiday) with the label of the series' period that holds each."""
    if frequency.by_month:
        return holidays.select(*keys, F.last_day("holiday_date").alias("period_end"), "holiday")
    week = week_end("holiday_date")
    if frequency == FORTNIGHTLY:
        holidays = holidays.join(series.groupBy(*keys).agg(F.min("period_end").alias("_first")), list(keys))
        week = F.date_add(week, F.pmod(F.datediff("_first", week), F.lit(14)))
    return holidays.select(*keys, week.alias("period_end"), "holiday")


def asof_resample(daily: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Backward as-of sampling of daily totals at every Sunday anchor.

    Anchors run from the first Sunday on or after a key's first date to the
    last Sunday on or before its last date. Each takes the total of the
    latest day on or before it; days after the last anchor are not sampled.
    Anchor rows are unioned with the data and filled by ``last(ignorenulls)``
    over the key's date order, so no range join is needed.
    """
    bounds = daily.groupBy(*keys).agg(
        next_sunday_or_same(F.min("date")).alias("_a0"), last_sunday_or_same(F.max("date")).alias("_a1")
    )
    anchors = bounds.filter(F.col("_a0") <= F.col("_a1")).select(
        *keys, F.explode(F.sequence("_a0", "_a1", _week())).alias("date"), F.lit(1).alias("_anchor"),
        F.lit(None).cast("double").alias("amount"),
    )
    data = daily.select(*keys, "date", F.lit(0).alias("_anchor"), F.col("amount").cast("double"))
    w = Window.partitionBy(*keys).orderBy("date", "_anchor").rowsBetween(Window.unboundedPreceding, 0)
    return (
        data.unionByName(anchors)
        .withColumn("_v", F.last("amount", ignorenulls=True).over(w))
        .filter(F.col("_anchor") == 1)
        .select(*keys, F.col("date").alias("anchor"), F.col("_v").alias("amount"))
    )


def future_dates(last: Column, step: Column, freq: str = "W") -> Column:
    """Date of forecast step ``step`` after the last observed date.

    ``W``: the first Sunday on or after ``last`` plus ``7 * step`` days;
    ``2W``: plus ``14 * step``; ``ME``: the ``step``-th month end after the
    first month end on or after ``last``.
    """
    if freq == "W":
        return F.date_add(next_sunday_or_same(last), step * 7)
    if freq == "2W":
        return F.date_add(next_sunday_or_same(last), step * 14)
    if freq == "ME":
        return F.last_day(F.add_months(F.last_day(last), step))
    raise ValueError(f"unknown frequency {freq!r}")


def future_calendar(last_dates: DataFrame, keys: Keys = ("org_id",), horizon: int = 12, freq: str = "W", last_col: str = "last_date") -> DataFrame:
    """``horizon`` future step dates per key after its last date."""
    return last_dates.select(
        *keys, last_col, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).select(*keys, F.col("step").cast("int"), future_dates(F.col(last_col), F.col("step"), freq).alias("date"))


def holiday_weeks(series: DataFrame, org_country: DataFrame, holidays: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """One row per series week and holiday of the key's country in that week.

    Holidays are mapped to the Sunday closing their week and joined on
    (country, period_end): an equi-join, no range condition.
    """
    h = holidays.select("country", "holiday", "holiday_date", week_end("holiday_date").alias("period_end"))
    return (
        series.join(org_country, list(keys))
        .join(h, ["country", "period_end"])
        .select(*keys, "period_end", "holiday", "holiday_date")
    )


def with_position(series: DataFrame, keys: Keys = ("org_id",), order: str = "period_end") -> DataFrame:
    """Adds ``t`` (0-based position in date order) and ``n`` (series length)."""
    g = Window.partitionBy(*keys)
    return series.withColumn("t", (F.row_number().over(g.orderBy(order)) - 1).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(g)
    )


def train_size(n: Column, test_frac: float = 0.2, holdout: str = "fraction") -> Column:
    """Rows in the training part: ``max(floor((1 - test_frac) * n), 1)``, or
    with ``holdout='last'`` all rows but the last (at least one)."""
    if holdout == "last":
        return F.greatest(n - 1, F.lit(1)).cast("int")
    return F.greatest(F.floor(n * F.lit(1.0 - test_frac)), F.lit(1)).cast("int")


def holdout_split(series: DataFrame, keys: Keys = ("org_id",), test_frac: float = 0.2, value: str = "amount",
                  holdout: str = "fraction") -> DataFrame:
    """Chronological split: the first ``max(floor(0.8 n), 1)`` rows train, the
    rest test; ``holdout='last'`` holds out only the last row."""
    p = with_position(series, keys)
    return p.select(
        *keys, "period_end", value, "t",
        F.when(F.col("t") < train_size(F.col("n"), test_frac, holdout), "train").otherwise("test").alias("part"),
    )


def lag_features(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", include_current: bool = False) -> DataFrame:
    """Feature rows of the boosted-tree forecaster.

    ``lag1`` and ``lag4`` are the values 1 and 4 rows back; before the series
    has that many rows they repeat the first value, and they are null when the
    whole series is that short. ``roll4`` is the mean of up to four earlier
    rows (or of the current and three earlier ones with ``include_current``).
    """
    p = with_position(series, keys)
    w = Window.partitionBy(*keys).orderBy("t")
    first = F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def lag(k: int) -> Column:
        return F.when(F.col("n") <= k, F.lit(None).cast("double")).otherwise(
            F.coalesce(F.lag(value, k).over(w), first)
        )

    frame = w.rowsBetween(-3, 0) if include_current else w.rowsBetween(-4, -1)
    m = F.month("period_end")
    return p.select(
        *keys, "period_end", value, "t",
        m.cast("int").alias("month"),
        F.quarter("period_end").cast("int").alias("quarter"),
        is_festival(m).alias("festival"),
        lag(1).alias("lag1"),
        lag(4).alias("lag4"),
        F.avg(value).over(frame).alias("roll4"),
    )
