"""Period rollups of valid gifts: daily, weekly (Monday label), monthly.

Every rollup is a grouped aggregate that Spark runs as a partial aggregate on
the map side and a final aggregate after the shuffle, so a hot key (one very
large organization) reaches the shuffle as one row per map task and period.
Results are small: their size follows the calendar and the number of keys,
not the number of gifts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givelens.functions.calendar import month_start, week_start

Keys = Sequence[str]


def money_sum(c: str = "amount"):
    """Exact sum of money: summed as DECIMAL(38,10), returned as DOUBLE.

    Summing decimals makes totals independent of row order and partitioning,
    so rounding a total (half-to-even) never depends on the plan.
    """
    return F.sum(F.col(c).cast(MONEY)).cast("double")


MONEY = "decimal(38,10)"


def _sum_donors(mode: str = "sum"):
    """Donors of a period: the sum of the counts, or with
    ``mode='distinct_values'`` the number of distinct count values."""
    if mode == "distinct_values":
        return F.count_distinct("donors").cast("bigint").alias("donors")
    return F.coalesce(F.sum("donors"), F.lit(0)).cast("bigint").alias("donors")


def daily_totals(valid: DataFrame, keys: Keys = ("org_id",), date_col: str = "gift_date") -> DataFrame:
    """Sum of amount and donors per key and day."""
    return valid.groupBy(*keys, F.col(date_col).alias("date")).agg(
        money_sum("amount").alias("amount"), _sum_donors()
    )


def weekly_rollup(valid: DataFrame, keys: Keys = ("org_id",), date_col: str = "gift_date") -> DataFrame:
    """Sum of amount and donors per key and Monday-to-Sunday week, labelled by
    the Monday. Weeks without gifts are absent."""
    return valid.groupBy(*keys, week_start(date_col).alias("week")).agg(
        money_sum("amount").alias("amount"), _sum_donors()
    )


def monthly_rollup(
    valid: DataFrame,
    keys: Keys = ("org_id",),
    date_col: str = "gift_date",
    donor_id: str | None = "donor_id",
    fill_gaps: bool = False,
    donors: str = "sum",
) -> DataFrame:
    """Per key and month (first day): summed amount and donors, and the number
    of distinct named donors when ``donor_id`` is given. A partial month
    counts like a whole one. Months without gifts are absent, or with
    ``fill_gaps`` present with zeros between each key's first and last month.
    ``donors='distinct_values'`` counts distinct donor-count values instead
    of summing them."""
    aggs = [money_sum("amount").alias("amount"), _sum_donors(donors)]
    if donor_id:
        aggs.append(F.count_distinct(donor_id).alias("donor_ids"))
    monthly = valid.groupBy(*keys, month_start(date_col).alias("month")).agg(*aggs)
    if not fill_gaps:
        return monthly
    spine = monthly.groupBy(*keys).agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    zeros = {"amount": F.lit(0.0), "donors": F.lit(0).cast("bigint"), "donor_ids": F.lit(0).cast("bigint")}
    filled = spine.join(monthly, [*keys, "month"], "left")
    return filled.select(
        *keys, "month", *[F.coalesce(F.col(c), zeros[c]).alias(c) for c in monthly.columns if c in zeros]
    )


def approx_monthly_donors(
    valid: DataFrame, keys: Keys = ("org_id",), date_col: str = "gift_date", lg_config_k: int = 14
) -> DataFrame:
    """Monthly amount with an estimate of distinct named donors.

    Donor ids go into a mergeable HyperLogLog sketch (Apache DataSketches),
    merged across map tasks, so no task ever holds the donor ids of a whole
    month. While a month has few donors the sketch keeps their hashed ids in
    a list and the count is exact; larger months switch to the HLL estimate
    with a relative error of about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at
    the default).
    """
    return valid.groupBy(*keys, month_start(date_col).alias("month")).agg(
        money_sum("amount").alias("amount"),
        F.hll_sketch_estimate(F.hll_sketch_agg("donor_id", lg_config_k)).cast("bigint").alias("donor_ids"),
    )
