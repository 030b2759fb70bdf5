"""Cleaning of the donation log.

The log holds exact copies of entries and re-deliveries of the same gift with
a later ``received_at``. A gift is identified by ``gift_id``; its copies agree
on everything except ``received_at``, and the earliest delivery is kept.
A gift is valid when its amount is present and positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givelens.functions.calendar import calendar_columns

GIFT_COLUMNS = [
    "gift_id", "org_id", "gift_date", "amount", "donors", "donor_id",
    "campaign", "category", "region", "received_at",
]

DONATION_COLUMNS = [
    "gift_id", "org_id", "date", "amount", "donors", "donor_id", "campaign",
    "category", "region", "received_at", "week", "month", "quarter", "year",
    "dayofweek", "is_festival",
]
#: Types of the same columns; a written table without rows can only be read with them.
DONATION_SCHEMA = (
    "gift_id BIGINT, org_id BIGINT, date DATE, amount DOUBLE, donors BIGINT, donor_id BIGINT, campaign STRING, "
    "category STRING, region STRING, received_at TIMESTAMP, week INT, month INT, quarter INT, year INT, "
    "dayofweek INT, is_festival INT"
)


def dedupe_gifts(gifts: DataFrame, *extra: Column) -> DataFrame:
    """One row per ``gift_id``: the copy with the earliest ``received_at``.

    Each column is taken with ``min_by(column, received_at)``. Rows that share
    ``gift_id`` and ``received_at`` are exact copies, so every column comes
    from the same delivery. Per-column aggregates keep fixed-width buffers for
    numeric and date columns, so Spark runs a hash aggregate with a map-side
    partial step: a gift copied many times reaches the shuffle as one row
    per map task, and no task sorts the raw log.
    """
    cols = [c for c in gifts.columns if c not in ("gift_id", "received_at")]
    return gifts.groupBy("gift_id").agg(
        *[F.min_by(c, "received_at").alias(c) for c in cols],
        F.min("received_at").alias("received_at"),
        *extra,
    )


def is_valid_amount(amount: str | Column = "amount") -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return a.isNotNull() & (a > 0)


def valid_gifts(gifts: DataFrame) -> DataFrame:
    """De-duplicated gifts whose amount is present and positive."""
    return dedupe_gifts(gifts).filter(is_valid_amount("amount"))


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns(calendar_columns(date_col))


def donation_table(valid: DataFrame) -> DataFrame:
    """Valid gifts in the donation-table layout: ``date`` plus calendar columns."""
    return with_calendar(valid.withColumnRenamed("gift_date", "date")).select(*DONATION_COLUMNS)


def quarantine(gifts: DataFrame) -> DataFrame:
    """Rejected entries with a reason, one row per (gift_id, received_at).

    ``copies`` is how many log rows the record stands for. Extra copies of a
    gift are counted rather than repeated, so a heavily copied gift never
    expands into one task. Reasons: ``duplicate`` for every copy beyond the
    kept one, ``missing_amount`` or ``non_positive_amount`` for the kept copy
    of an invalid gift.
    """
    cols = [c for c in gifts.columns if c not in ("gift_id", "received_at")]
    # Rows equal in (gift_id, received_at) are exact copies: group on all columns.
    per_delivery = gifts.groupBy(*gifts.columns).agg(F.count(F.lit(1)).alias("rows")).select(
        "gift_id", "received_at", "rows", F.struct(*cols).alias("g")
    )
    first = gifts.groupBy("gift_id").agg(F.min("received_at").alias("first_received_at"))
    joined = per_delivery.join(first, "gift_id")
    is_kept = F.col("received_at") == F.col("first_received_at")
    amount = F.col("g.amount")
    dup = joined.select(
        "gift_id", "received_at", *[F.col(f"g.{c}").alias(c) for c in cols],
        F.lit("duplicate").alias("reason"),
        (F.col("rows") - F.when(is_kept, 1).otherwise(0)).alias("copies"),
    ).filter(F.col("copies") > 0)
    bad = joined.filter(is_kept & ~is_valid_amount(amount)).select(
        "gift_id", "received_at", *[F.col(f"g.{c}").alias(c) for c in cols],
        F.when(amount.isNull(), "missing_amount").otherwise("non_positive_amount").alias("reason"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    return dup.unionByName(bad)


def impute_donors(df: DataFrame, amount: str = "amount", divisor: float = 280.0) -> DataFrame:
    """Add ``donors = floor(max(amount / 280, 1))`` only when the column is absent.

    A present ``donors`` column is never touched.
    """
    if "donors" in df.columns:
        return df
    return df.withColumn(
        "donors", F.floor(F.greatest(F.col(amount) / F.lit(divisor), F.lit(1.0))).cast("bigint")
    )


# Labels given to dimension columns that an upload lacks.
DIMENSION_DEFAULTS = {"campaign": "Default", "category": "General", "region": "All"}


def default_dimensions(df: DataFrame) -> DataFrame:
    """Add absent campaign, category and region columns with their default
    labels; present columns, nulls included, are left as they are."""
    missing = {c: F.lit(v) for c, v in DIMENSION_DEFAULTS.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def normalized_label(c: str | Column, unknown: tuple[str, ...] = ("",)) -> Column:
    """Trimmed, lower-cased label; null for null text and for the ``unknown``
    spellings (by default only empty text)."""
    col = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(col))
    return F.when(t.isin(*unknown), F.lit(None).cast("string")).otherwise(t)
