"""Exponential smoothing, the naive one-step backtest, the seasonally
adjusted smoothing forecaster, and hold-out error metrics.

All of it is native Spark: the smoothing recurrence
``s[0] = x[0]; s[i] = a x[i] + (1 - a) s[i-1]`` is expanded into its weighted
sum, which an ordinary grouped aggregate evaluates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givelens.functions.periods import WEEKLY, Frequency
from givelens.operators.series import with_position

Keys = Sequence[str]

ALPHA = 0.3
TREND_SPAN = 12
Z_BAND = 1.64
EPS = 1e-9


def smoothing_weight(t: Column, k: Column, alpha: float = ALPHA) -> Column:
    """Weight of row ``t`` in ``s[k]`` (zero for rows after ``k``)."""
    decay = 1.0 - alpha
    return (
        F.when(t > k, F.lit(0.0))
        .when(t == 0, F.pow(F.lit(decay), k))
        .otherwise(F.lit(alpha) * F.pow(F.lit(decay), k - t))
    )


def exponential_smoothing(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", alpha: float = ALPHA) -> DataFrame:
    """Smoothed value of every row, in time proportional to the length of the series.

    A series is cut into pieces after which a value has a billionth of its
    weight left. A piece is smoothed on its own by a running sum, and takes over
    what the three before it leave; all that is older is below double precision.
    """
    decay = max(1.0 - alpha, 1e-15)
    length = max(math.ceil(math.log(1e-9) / math.log(decay)), 1)
    position, piece = F.pmod("t", F.lit(length)), F.floor(F.col("t") / length)
    weighted = F.when(F.col("t") == 0, 1.0).otherwise(alpha) * F.col(value).cast("double")
    rows = with_position(series, keys).withColumns({"_i": position, "_piece": piece, "_x": weighted})

    left = rows.groupBy(*keys, "_piece").agg(F.sum(F.col("_x") * F.pow(F.lit(decay), length - 1 - F.col("_i"))).alias("_left"))
    before = Window.partitionBy(*keys).orderBy("_piece")
    older = [F.coalesce(F.lag("_left", k).over(before), F.lit(0.0)) * decay ** (length * (k - 1)) for k in (1, 2, 3)]
    carried = left.select(*keys, "_piece", (older[0] + older[1] + older[2]).alias("_carried"))

    so_far = Window.partitionBy(*keys, "_piece").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    own = F.sum(F.col("_x") * F.pow(F.lit(decay), -F.col("_i"))).over(so_far) * F.pow(F.lit(decay), F.col("_i"))
    smoothed = F.col("_own") + F.col("_carried") * F.pow(F.lit(decay), F.col("_i") + 1)
    return rows.withColumn("_own", own).join(carried, [*keys, "_piece"]).select(
        *keys, "period_end", value, smoothed.alias("smoothed")
    )


def series_state(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", alpha: float = ALPHA) -> DataFrame:
    """One row per key with everything the smoothing forecaster needs: length
    ``n``, last period, smoothed level, trend, and the naive one-step
    backtest (rmse, mae, mape, sigma)."""
    p = with_position(series, keys)
    k = F.col("n") - 1
    m = F.greatest(F.col("n") - TREND_SPAN, F.lit(0))
    e = F.col(value) - F.lag(value).over(Window.partitionBy(*keys).orderBy("t"))
    p = p.withColumn("_e", e)
    agg = p.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.max("period_end").alias("last_end"),
        F.sum(F.col(value) * smoothing_weight(F.col("t"), k, alpha)).alias("level"),
        F.sum(F.col(value) * smoothing_weight(F.col("t"), m, alpha)).alias("_s_m"),
        F.min_by(value, "t").alias("_x0"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.avg(F.abs("_e")).alias("mae"),
        (100.0 * F.avg(F.abs(F.col("_e") / (F.col(value) + EPS)))).alias("mape"),
        F.stddev_pop("_e").alias("_sd"),
    )
    return agg.select(
        *keys, "n", "last_end", "level",
        ((F.col("level") - F.col("_s_m")) / F.greatest(F.lit(TREND_SPAN), F.col("n") - TREND_SPAN)).alias("trend"),
        "rmse", "mae", "mape",
        F.when(F.col("n") == 1, 0.1 * F.col("_x0")).otherwise(F.col("_sd")).alias("sigma"),
    )


def naive_backtest(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount") -> DataFrame:
    """Predict-the-previous-row errors and the spread of first differences."""
    return series_state(series, keys, value).select(*keys, F.col("n").cast("bigint"), "rmse", "mae", "mape", "sigma")


def smoothing_forecast(
    state: DataFrame,
    season: DataFrame,
    keys: Keys = ("org_id",),
    horizon: int | None = 12,
    horizon_col: str | None = None,
    model: str = "smoothing",
    frequency: Frequency = WEEKLY,
) -> DataFrame:
    """Seasonally adjusted smoothing forecast with ±1.64σ bounds.

    ``state`` comes from :func:`series_state`; ``season`` holds
    ``(keys, month_num, seasonal_index)``. Step ``i`` is the ``i``-th period
    after the last; its forecast is ``max((level + i trend) * index, 0)``.
    The horizon is ``horizon`` or, per key, the column ``horizon_col``.
    """
    h = F.col(horizon_col) if horizon_col else F.lit(horizon)
    steps = state.filter(h >= 1).withColumn("step", F.explode(F.sequence(F.lit(1), h.cast("int"))))
    steps = steps.withColumn("date", frequency.after(F.col("last_end"), F.col("step"))).withColumn(
        "month_num", F.month("date").cast("int")
    )
    j = steps.join(season, [*keys, "month_num"], "left")
    index = F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    fc = F.greatest((F.col("level") + F.col("step") * F.col("trend")) * index, F.lit(0.0))
    return j.select(*keys, "step", "date", fc.alias("forecast"), "sigma").select(
        *keys, "step", "date", "forecast",
        F.greatest(F.col("forecast") - Z_BAND * F.col("sigma"), F.lit(0.0)).alias("lower"),
        (F.col("forecast") + Z_BAND * F.col("sigma")).alias("upper"),
        F.lit(model).alias("model"),
    )


def forecast_errors(paired: DataFrame, keys: Keys = ("org_id",), actual: str = "actual", predicted: str = "forecast") -> DataFrame:
    """RMSE, MAE and MAPE of paired actual and predicted rows per key, with the
    number of zero actuals (which inflate MAPE through its 1e-9 guard)."""
    e = F.col(actual) - F.col(predicted)
    return paired.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (100.0 * F.avg(F.abs(e / (F.col(actual) + EPS)))).alias("mape"),
        F.count_if(F.col(actual) == 0).alias("zero_actuals"),
    )
