"""Donor analytics: trailing donor trend and month-to-month churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givelens.functions.calendar import month_start
from givelens.functions.numbers import round_half_even
from givelens.operators.rollups import MONEY, money_sum

Keys = Sequence[str]

EPS = 1e-9
CHURN_CAP = 45.0
AT_RISK_SHARE = 0.6


def donor_trend(weekly: DataFrame, keys: Keys = ("org_id",), min_rows: int = 4) -> DataFrame:
    """Mean donors over each weekly row and up to three before it, for keys
    with at least ``min_rows`` weekly rows. Rows, not calendar weeks, form the
    frame."""
    g = Window.partitionBy(*keys)
    w = g.orderBy("week").rowsBetween(-3, 0)
    return (
        weekly.withColumn("_n", F.count(F.lit(1)).over(g))
        .filter(F.col("_n") >= min_rows)
        .select(*keys, "week", "donors", F.avg("donors").over(w).alias("trend"))
    )


def donor_churn(monthly: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Churn from consecutive monthly donor counts.

    Each consecutive pair gives ``clip(100 * (prev - cur) / (prev + 1e-9), 0, 100)``;
    churn is their mean capped at 45, to one decimal. Fewer than three months
    give the defaults 15 / 85 / 0 and no trend.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    steps = monthly.withColumn("_prev", F.lag("donors").over(w)).withColumn(
        "_change",
        F.when(
            F.col("_prev").isNotNull(),
            F.least(
                F.greatest(100.0 * (F.col("_prev") - F.col("donors")) / (F.col("_prev") + EPS), F.lit(0.0)),
                F.lit(100.0),
            ),
        ),
    )
    agg = steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("_change").alias("_mean_change"),
        F.max_by("donors", "month").alias("_last"),
        F.max_by(F.col("donors") > F.col("_prev"), "month").alias("_rose"),
    )
    short = F.col("months") < 3
    churn = F.when(short, F.lit(15.0)).otherwise(round_half_even(F.least(F.col("_mean_change"), F.lit(CHURN_CAP)), 1))
    out = agg.withColumn("churn_rate", churn).select(
        *keys,
        "months",
        "churn_rate",
        (F.lit(100.0) - F.col("churn_rate")).alias("retention_rate"),
        F.when(short, F.lit(0))
        .otherwise(F.floor(F.col("_last") * F.col("churn_rate") / 100 * AT_RISK_SHARE))
        .cast("bigint")
        .alias("at_risk"),
        F.when(short, F.lit(None).cast("string"))
        .when(F.col("_rose"), "Improving")
        .otherwise("Declining")
        .alias("trend"),
    )
    return out.withColumn(
        "risk_level",
        F.when(F.col("churn_rate") > 25, "high").when(F.col("churn_rate") > 15, "moderate").otherwise("low"),
    )


#: Days without a gift after which a donor counts as lapsed.
LAPSED_DAYS = 60


def lapsed_donors(valid: DataFrame, keys: Keys = ("org_id",), days: int = LAPSED_DAYS) -> DataFrame:
    """Named donors whose last gift to the key is at least ``days`` before the latest gift of all.

    Anonymous gifts only count for that latest day.
    """
    today = valid.agg(F.max("gift_date").alias("_today"))
    donors = valid.filter("donor_id IS NOT NULL").groupBy(*keys, "donor_id").agg(
        F.max("gift_date").alias("last_gift"), F.count("*").alias("gifts"), money_sum().alias("total")
    )
    inactive = F.datediff("_today", "last_gift")
    # One row with the latest day goes to every task.
    return donors.join(F.broadcast(today)).withColumn("days_inactive", inactive).filter(F.col("days_inactive") >= days).select(
        *keys, "donor_id", "last_gift", "days_inactive", "gifts", "total"
    )


def retention_cohorts(valid: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """How many of the named donors won in each month gave again so many months later, and how much.

    Gifts shrink to one row per donor and month before donors are followed.
    """
    keys = list(keys)
    months = valid.filter("donor_id IS NOT NULL").groupBy(*keys, "donor_id", month_start("gift_date").alias("month")).agg(
        F.sum(F.col("amount").cast(MONEY)).alias("amount")
    )
    first = F.min("month").over(Window.partitionBy(*keys, "donor_id"))
    since = F.months_between("month", "cohort").cast("int")
    cohorts = months.withColumn("cohort", first).groupBy(*keys, "cohort", since.alias("months_since")).agg(
        F.count("*").alias("donors"), F.sum("amount").cast("double").alias("amount")
    )
    # All donors of a cohort gave in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("donors"))).over(Window.partitionBy(*keys, "cohort"))
    return cohorts.withColumn("cohort_size", size).select(
        *keys, "cohort", "months_since", "cohort_size", "donors", (F.col("donors") / F.col("cohort_size")).alias("retention"), "amount"
    )
