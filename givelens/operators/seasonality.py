"""Seasonality of monthly giving: month-of-year averages, seasonal index,
spike months, month profile and seasonal return.

Input is a monthly rollup (keys, month, amount). ``avg`` of a calendar month
number is the mean of its totals across years; ``grand_mean`` is the mean of
all monthly totals of the key (not the mean of the twelve averages).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givelens.functions.numbers import round_half_even
from givelens.functions.formatting import month_number_name

Keys = Sequence[str]

SPIKE_RATIO = 1.15
HIGHLIGHT_UPLIFT = 30.0


def month_of_year_average(monthly: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    g = Window.partitionBy(*keys)
    with_mean = monthly.withColumn("grand_mean", F.avg("amount").over(g))
    return with_mean.groupBy(*keys, F.month("month").cast("int").alias("month_num")).agg(
        F.avg("amount").alias("avg_amount"),
        F.count(F.lit(1)).alias("months"),
        F.first("grand_mean").alias("grand_mean"),
    )


def twelve_months(moy: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """All twelve month numbers per key, with ``seen`` and the key's grand mean."""
    spine = (
        moy.groupBy(*keys)
        .agg(F.first("grand_mean").alias("grand_mean"))
        .withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    return spine.join(moy.drop("grand_mean"), [*keys, "month_num"], "left").withColumn(
        "seen", F.col("avg_amount").isNotNull()
    )


def seasonal_index(moy: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """avg / grand mean for all twelve months; an unseen month gets 1 and a
    zero grand mean is replaced by 1."""
    t = twelve_months(moy, keys)
    base = F.when(F.col("grand_mean") == 0, F.lit(1.0)).otherwise(F.col("grand_mean"))
    return t.select(
        *keys, "month_num",
        F.coalesce(F.col("avg_amount") / base, F.lit(1.0)).alias("seasonal_index"),
    )


def above_average(monthly: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Months at or above the key's mean; compared as exact decimals, so that
    equal months are at their mean."""
    g = Window.partitionBy(*keys)
    exact = F.col("amount").cast("decimal(28,10)")
    above = exact * F.count("amount").over(g).cast("decimal(9,0)") >= F.sum(exact).over(g)
    return monthly.select(*keys, "month", "amount", F.avg("amount").over(g).alias("mean_amount"), above.alias("above"))


def festival_lookup(df: DataFrame, festivals: DataFrame, month_num: str = "month_num") -> DataFrame:
    """Attach the festival label of ``month_num``; 'Seasonal' without one."""
    f = festivals.select(F.col("month").alias("_fm"), F.col("festival"))
    return (
        df.join(f, F.col(month_num) == F.col("_fm"), "left")
        .drop("_fm")
        .withColumn("festival", F.coalesce(F.col("festival"), F.lit("Seasonal")))
    )


def seasonal_spikes(moy: DataFrame, festivals: DataFrame, keys: Keys = ("org_id",), ratio: float = SPIKE_RATIO) -> DataFrame:
    """Month numbers whose average exceeds ``ratio`` times the grand mean."""
    spikes = moy.filter(F.col("avg_amount") > ratio * F.col("grand_mean")).select(
        *keys,
        "month_num",
        month_number_name("month_num").alias("month_name"),
        round_half_even("avg_amount", 0).alias("avg_amount"),
        round_half_even(100.0 * (F.col("avg_amount") - F.col("grand_mean")) / F.col("grand_mean"), 1).alias("uplift_pct"),
    )
    return festival_lookup(spikes, festivals).withColumn("highlight", F.col("uplift_pct") > HIGHLIGHT_UPLIFT).select(
        *keys, "month_num", "month_name", "avg_amount", "uplift_pct", "festival", "highlight"
    )


def top_spikes(spikes: DataFrame, keys: Keys = ("org_id",), k: int = 6) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("avg_amount").desc(), F.col("month_num").asc())
    return (
        spikes.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*keys, "rank", "month_num", "month_name", "avg_amount", "uplift_pct", "festival")
    )


def with_baseline(moy: DataFrame, baseline: DataFrame | None, keys: Keys) -> DataFrame:
    """Replace the grand monthly mean by another per-key baseline, such as the
    mean of raw gift rows (``keys, baseline``)."""
    if baseline is None:
        return moy
    return moy.drop("grand_mean").join(baseline.withColumnRenamed("baseline", "grand_mean"), list(keys))


def month_profile(moy: DataFrame, keys: Keys = ("org_id",), ratio: float = SPIKE_RATIO,
                  baseline: DataFrame | None = None) -> DataFrame:
    """All twelve months with their average (the baseline for unseen months),
    spike flag and whether the month was seen."""
    t = twelve_months(with_baseline(moy, baseline, keys), keys)
    return t.select(
        *keys,
        "month_num",
        F.coalesce(F.col("avg_amount"), F.col("grand_mean")).alias("avg_amount"),
        F.coalesce(F.col("avg_amount") > ratio * F.col("grand_mean"), F.lit(False)).alias("is_spike"),
        "seen",
    )


def seasonal_roi(moy: DataFrame, keys: Keys = ("org_id",), baseline: DataFrame | None = None) -> DataFrame:
    """Percentage by which each month's average beats the baseline (the grand
    monthly mean unless another ``baseline`` table is given)."""
    t = twelve_months(with_baseline(moy, baseline, keys), keys)
    b = F.when(F.col("grand_mean") == 0, F.lit(1.0)).otherwise(F.col("grand_mean"))
    roi = F.when(F.col("seen"), 100.0 * (F.col("avg_amount") - b) / b).otherwise(F.lit(0.0))
    return t.select(*keys, "month_num", roi.alias("roi_pct")).withColumn(
        "band",
        F.when(F.col("roi_pct") > 15, "high").when(F.col("roi_pct") > 0, "positive").otherwise("low"),
    )


def seasonal_summary(moy: DataFrame, spikes: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Per key: spike count, and the leading spike's month, uplift and festival."""
    top = top_spikes(spikes, keys, 1)
    counts = spikes.groupBy(*keys).agg(F.count(F.lit(1)).alias("spike_count"))
    base = moy.groupBy(*keys).agg(F.first("grand_mean").alias("grand_mean"))
    return (
        base.join(counts, list(keys), "left")
        .join(top, list(keys), "left")
        .select(
            *keys,
            F.coalesce(F.col("spike_count"), F.lit(0)).cast("bigint").alias("spike_count"),
            F.coalesce(F.col("month_name"), F.lit("N/A")).alias("peak_month"),
            F.coalesce(F.col("uplift_pct"), F.lit(0.0)).alias("peak_uplift"),
            F.coalesce(F.col("festival"), F.lit("N/A")).alias("peak_festival"),
            "grand_mean",
        )
    )
