"""Headline figures and simple breakdowns of donation history.

Everything here starts from daily totals per key (one partial aggregate over
the gifts), so later steps touch a table whose size follows the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givelens.functions.numbers import round_half_even
from givelens.functions.calendar import month_start, week_start
from givelens.operators.rollups import MONEY, money_sum
from givelens.functions.formatting import compact_currency, delta_label, grouped_integer, month_name, month_year

Keys = Sequence[str]

EPS = 1e-9


def daily_profile(valid: DataFrame, keys: Keys = ("org_id",), date_col: str = "gift_date") -> DataFrame:
    """Per key and day: amount, donors, gift count and largest gift."""
    return valid.groupBy(*keys, F.col(date_col).alias("date")).agg(
        F.sum(F.col("amount").cast(MONEY)).alias("amount"),
        F.sum("donors").alias("donors"),
        F.count(F.lit(1)).alias("rows"),
        F.max("amount").alias("max_amount"),
    )


def average_weekly(daily: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Total over the number of Monday-to-Sunday weeks from the first gift's
    week to the last one's, empty weeks included."""
    weeks = (F.datediff(week_start(F.max("date")), week_start(F.min("date"))) / 7 + 1).cast("bigint")
    return daily.groupBy(*keys).agg(weeks.alias("weeks"), money_sum("amount").alias("_total")).select(
        *keys, "weeks", (F.col("_total") / F.col("weeks")).alias("avg_weekly")
    )


def month_growth(daily: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Latest calendar month against the month before it (0 when empty)."""
    monthly = daily.groupBy(*keys, month_start("date").alias("month")).agg(money_sum("amount").alias("amount"))
    last = monthly.groupBy(*keys).agg(F.max("month").alias("last_month"), F.count(F.lit(1)).alias("_n"))
    j = monthly.join(last, list(keys))
    out = j.groupBy(*keys, "last_month", "_n").agg(
        F.sum(F.when(F.col("month") == F.col("last_month"), F.col("amount"))).alias("last_amount"),
        F.coalesce(
            F.sum(F.when(F.col("month") == F.add_months("last_month", -1), F.col("amount"))), F.lit(0.0)
        ).alias("prev_amount"),
    )
    growth = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(
        100.0 * (F.col("last_amount") - F.col("prev_amount")) / (F.col("prev_amount") + EPS)
    )
    return out.select(*keys, "last_month", "last_amount", "prev_amount", growth.alias("month_growth"))


def summary_kpis(daily: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Totals, donors, per-donor amount, largest gift and its first date, gift
    count, weekly average and latest month-on-month growth."""
    base = daily.groupBy(*keys).agg(
        money_sum("amount").alias("total_amount"),
        F.coalesce(F.sum("donors"), F.lit(0)).cast("bigint").alias("total_donors"),
        F.max("max_amount").alias("max_amount"),
        F.min_by("date", F.struct(-F.col("max_amount"), F.col("date"))).alias("max_date"),
        F.sum("rows").cast("bigint").alias("rows"),
    ).withColumn("per_donor", F.col("total_amount") / F.greatest(F.col("total_donors"), F.lit(1)))
    return (
        base.join(average_weekly(daily, keys), list(keys))
        .join(month_growth(daily, keys), list(keys))
        .select(
            *keys, "total_amount", "total_donors", "per_donor", "max_amount", "max_date", "rows",
            "avg_weekly", "month_growth",
        )
    )


def dimension_share(labelled: DataFrame, label: str, keys: Keys = ("org_id",)) -> DataFrame:
    """Amount per key and non-null label, and its share of the key's total."""
    per = labelled.filter(F.col(label).isNotNull()).groupBy(*keys, label).agg(
        F.sum(F.col("amount").cast(MONEY)).alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy(*keys))
    return per.select(
        *keys, label, F.col("amount").cast("double").alias("amount"), (F.col("amount").cast("double") / total.cast("double")).alias("share")
    )


def nested_shares(labelled: DataFrame, outer: str, inner: str, keys: Keys = ("org_id",)) -> DataFrame:
    """Gifts and amount per key and pair of labels, the ``outer`` label's share of
    the key's amount, and the ``inner`` label's share of the outer one's."""
    pairs = labelled.groupBy(*keys, outer, inner).agg(F.count("*").alias("gifts"), F.sum(F.col("amount").cast(MONEY)).alias("exact"))
    whole, part = (F.sum("exact").over(Window.partitionBy(*keys, *more)).cast("double") for more in ([], [outer]))
    amount = F.col("exact").cast("double")
    return pairs.select(
        *keys, outer, inner, "gifts", amount.alias("amount"), (part / whole).alias(f"{outer}_share"), (amount / part).alias(f"{inner}_share")
    )


def weekday_pattern(daily: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Mean total of each weekday (0 is Monday), and that mean against an ordinary day's.

    Days without gifts between a key's first and last count as zero; they are
    counted by arithmetic on the dates, not made.
    """
    span = daily.groupBy(*keys).agg(F.min("date").alias("_from"), F.max("date").alias("_to"), F.sum("amount").alias("_all"))
    days = span.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))).withColumn("_length", F.datediff("_to", "_from") + 1)
    wait = F.pmod(F.col("weekday") - F.weekday("_from"), F.lit(7))
    days = days.withColumn("days", F.floor((F.col("_length") - wait + 6) / 7)).filter("days > 0")
    given = daily.groupBy(*keys, F.weekday("date").alias("weekday")).agg(F.sum("amount").alias("_given"))
    average = F.coalesce(F.col("_given").cast("double"), F.lit(0.0)) / F.col("days")
    return days.join(given, [*keys, "weekday"], "left").select(
        *keys, "weekday", "days", average.alias("avg_amount"),
        (average / (F.col("_all").cast("double") / F.col("_length"))).alias("weekday_index"),
    )


def year_month_pivot(valid: DataFrame, keys: Keys = ("org_id",), date_col: str = "gift_date") -> DataFrame:
    """Year by month matrix of amounts; empty cells are null; all twelve
    month columns are always present."""
    months = list(range(1, 13))
    p = (
        valid.withColumn("_m", F.month(date_col))
        .groupBy(*keys, F.year(date_col).cast("int").alias("year"))
        .pivot("_m", months)
        .agg(money_sum("amount"))
    )
    return p.select(*keys, "year", *[F.col(str(m)).cast("double").alias(f"m{m:02d}") for m in months])


def compact_totals(daily: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    return daily.groupBy(*keys).agg(money_sum("amount").alias("total")).withColumn("text", compact_currency("total"))


def period_delta(monthly: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Change of each monthly total over the nearest earlier one."""
    w = Window.partitionBy(*keys).orderBy("month")
    pct = round_half_even(F.try_divide(100.0 * (F.col("amount") - F.col("previous")), F.abs(F.col("previous"))), 1)
    return (
        monthly.withColumn("previous", F.lag("amount").over(w))
        .filter(F.col("previous").isNotNull())
        .withColumn("pct", pct)
        .select(
            *keys, "month", "amount", "previous", "pct",
            F.when(F.col("pct") > 0, "up").otherwise("down").alias("direction"),
            delta_label("pct").alias("label"),
        )
    )


def report_labels(monthly: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    return monthly.select(
        *keys,
        "month",
        month_name("month").alias("month_name"),
        month_year("month").alias("month_year"),
        F.date_format("month", "yyyy-MM-dd").alias("date_label"),
        grouped_integer("amount").alias("amount_text"),
        F.when(F.col("donors").isNull(), F.lit("—")).otherwise(F.format_number(F.col("donors"), 0)).alias("donors_text"),
    )
