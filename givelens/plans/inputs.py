"""Shared inputs of the jobs: valid gifts and their rollups, read with only
the columns a job needs so the Parquet scan prunes the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from givelens.operators.gifts import valid_gifts
from givelens.operators.rollups import daily_totals, monthly_rollup
from givelens.sources.tables import read_table

ALL_GIFT_COLUMNS = (
    "org_id", "gift_date", "amount", "donors", "donor_id", "campaign", "category", "region",
)


def gifts_valid(spark: SparkSession, folder: str, columns: Sequence[str] = ALL_GIFT_COLUMNS) -> DataFrame:
    """Valid gifts (one row per gift_id, earliest delivery, amount > 0) with
    ``gift_id``, ``received_at`` and the requested columns."""
    cols = ["gift_id", *[c for c in columns if c not in ("gift_id", "received_at")], "received_at"]
    if "amount" not in cols:
        cols.insert(1, "amount")
    return valid_gifts(read_table(spark, folder, "gifts").select(*cols))


def monthly(spark: SparkSession, folder: str, keys: Sequence[str] = ("org_id",), donor_ids: bool = False) -> DataFrame:
    cols = [*keys, "gift_date", "amount", "donors"] + (["donor_id"] if donor_ids else [])
    return monthly_rollup(
        gifts_valid(spark, folder, cols), keys, donor_id="donor_id" if donor_ids else None
    )


def daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donors"]))


def reusable(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate that several branches of a job read.

    The table is written once to the session's checkpoint folder (shared by
    all executors), so the gift log is scanned and de-duplicated once per
    job, and a lost executor never replays the scan.
    """
    from givelens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def daily_exact(spark: SparkSession, folder: str, reuse: bool = False, *more: Column) -> DataFrame:
    """Per organization and day: the exact (DECIMAL) amount of valid gifts, and ``more`` aggregates of them.

    Weekly series and monthly totals are both derived from this small table.
    With ``reuse`` it is checkpointed for jobs that read it more than once.
    """
    from pyspark.sql import functions as F

    from givelens.operators.rollups import MONEY

    v = gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donors"])
    daily = v.groupBy("org_id", F.col("gift_date").alias("date")).agg(
        F.sum(F.col("amount").cast(MONEY)).alias("amount"), *more
    )
    return reusable(daily) if reuse else daily
