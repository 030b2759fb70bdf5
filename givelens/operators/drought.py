"""Shortfall ("drought") detection on monthly totals.

Each monthly total is scored against its key's whole history with the
population standard deviation. Months scoring below ``-threshold`` are alerts;
below ``-critical`` they are critical. A flat history scores 0 everywhere.

Input is a monthly rollup (keys, month, amount[, donors]); windows partition
by the keys over that small table, never over raw gifts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givelens.functions.numbers import round_half_even

Keys = Sequence[str]

DEFAULT_THRESHOLD = 1.5
CRITICAL = 2.5
#: Thresholds that staff can choose from: 0.5 to 3.0 in steps of 0.1.
THRESHOLDS = tuple(Decimal(n) / 10 for n in range(5, 31))
#: A score this close to a threshold is taken to lie on it, and is no alert.
TIE = 1e-9


def monthly_zscore(monthly: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Adds ``mean``, ``deviation`` (population) and ``z`` to every monthly total."""
    g = Window.partitionBy(*keys)
    dev = F.stddev_pop("amount").over(g)
    return (
        monthly.withColumn("mean", F.avg("amount").over(g))
        .withColumn("deviation", dev)
        .withColumn(
            "z",
            F.when(F.col("deviation") == 0, F.lit(0.0)).otherwise(
                (F.col("amount") - F.col("mean")) / F.col("deviation")
            ),
        )
    )


def severity(z: str = "z", threshold: float = DEFAULT_THRESHOLD, critical: float = CRITICAL):
    return (
        F.when(F.col(z) < -critical, "Critical")
        .when(F.col(z) < -threshold, "Warning")
        .otherwise("Normal")
    )


def pct_drop():
    return round_half_even(F.try_divide(100.0 * (F.col("mean") - F.col("amount")), F.col("mean")), 1)


def drought_alerts(scored: DataFrame, keys: Keys = ("org_id",), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Months with ``z < -threshold``, with their label, drop and severity."""
    return scored.filter(F.col("z") < -threshold).select(
        *keys,
        "month",
        F.date_format("month", "MMM yyyy").alias("period"),
        "amount",
        "z",
        pct_drop().alias("pct_drop"),
        severity("z", threshold).alias("severity"),
    )


def drought_report(scored: DataFrame, keys: Keys = ("org_id",), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every monthly total with z, alert flag, severity and a fixed display band."""
    return scored.select(
        *keys,
        "month",
        "amount",
        "donors",
        "z",
        (F.col("z") < -threshold).alias("alert"),
        severity("z", threshold).alias("severity"),
        F.when(F.col("z") < -1.5, "drop").when(F.col("z") < -0.5, "dip").otherwise("normal").alias("band"),
    )


def drought_status(scored: DataFrame, keys: Keys = ("org_id",), threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per key: worst severity among alerts, alert count, baseline and
    the alert periods in month order."""
    is_alert = F.col("z") < -threshold
    is_critical = is_alert & (F.col("z") < -CRITICAL)
    periods = F.transform(
        F.sort_array(F.collect_list(F.when(is_alert, F.struct("month", F.date_format("month", "MMM yyyy").alias("p"))))),
        lambda s: s["p"],
    )
    return scored.groupBy(*keys).agg(
        F.when(F.max(is_critical.cast("int")) == 1, "Critical")
        .when(F.max(is_alert.cast("int")) == 1, "Warning")
        .otherwise("Normal")
        .alias("status"),
        F.count_if(is_alert).cast("bigint").alias("alert_count"),
        round_half_even(F.first("mean"), 0).alias("baseline"),
        periods.alias("periods"),
    )


def drought_sensitivity(scored: DataFrame, keys: Keys = ("org_id",), thresholds: Sequence[Decimal] = THRESHOLDS) -> DataFrame:
    """Number of months, alerts and critical alerts per key that each threshold would give.

    One aggregate counts for all thresholds, so months aren't repeated for each.
    """

    def below(threshold: float) -> Column:
        return F.count_if(F.col("z") < -float(threshold) - TIE)

    counts = F.array(*[
        F.struct(
            F.lit(t).cast("decimal(2,1)").alias("threshold"), F.count("*").alias("months"),
            below(t).alias("alerts"), below(max(float(t), CRITICAL)).alias("critical"),
        )
        for t in thresholds
    ])
    return scored.groupBy(*keys).agg(counts.alias("counts")).select(*keys, F.inline("counts"))


def drought_outlook(forecast: DataFrame, monthly: DataFrame, plans: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Forecast months scored against the key's past monthly totals, with the campaigns planned to start in each.

    ``forecast`` has (keys, month, forecast) and ``plans`` (keys, month, campaign_id).
    """
    keys = list(keys)
    usual = monthly.groupBy(*keys).agg(F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("deviation"))
    starts = plans.groupBy(*keys, "month").agg(F.sort_array(F.collect_list("campaign_id")).alias("campaigns"))
    score = F.when(F.col("deviation") == 0, 0.0).otherwise((F.col("forecast") - F.col("mean")) / F.col("deviation"))
    return forecast.join(usual, keys).join(starts, [*keys, "month"], "left").withColumn("z", score).select(
        *keys, "month", "forecast", "z", (100 * (F.col("mean") - F.col("forecast")) / F.col("mean")).alias("pct_drop"),
        severity().alias("severity"), F.coalesce("campaigns", F.array().cast("array<bigint>")).alias("campaigns"),
    )


def worst_drought(alerts: DataFrame, keys: Keys = ("org_id",), pick: str = "largest") -> DataFrame:
    """The alert with the largest rounded drop per key, earliest month on ties.

    ``pick='smallest'`` selects the smallest drop instead.
    """
    order = F.col("pct_drop").desc() if pick == "largest" else F.col("pct_drop").asc()
    w = Window.partitionBy(*keys).orderBy(order, F.col("month").asc())
    return (
        alerts.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(*keys, "month", "amount", "pct_drop", "severity")
    )
