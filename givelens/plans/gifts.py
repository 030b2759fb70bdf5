"""Loading jobs: the clean donation table and its column-level steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.functions.calendar import calendar_columns, month_start
from givelens.operators import gifts as G
from givelens.operators.profile import column_profile
from givelens.operators.rollups import approx_monthly_donors, weekly_rollup
from givelens.plans.inputs import gifts_valid
from givelens.plans.sql_common import MONTHLY_CTE, VALID_GIFTS_CTE
from givelens.session import scratch_dir
from givelens.sources.tables import read_table

# Valid gifts in the donation-table layout with calendar columns.
GIFT_LOAD_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT gift_id, org_id, gift_date AS date, amount, donors, donor_id, campaign, category, region,
       received_at, weekofyear(gift_date)::INT AS week, month(gift_date)::INT AS month,
       quarter(gift_date)::INT AS quarter, year(gift_date)::INT AS year,
       (isodow(gift_date) - 1)::INT AS dayofweek,
       CASE WHEN month(gift_date) IN (3, 10, 11, 12) THEN 1 ELSE 0 END AS is_festival
FROM valid"""

# Donor counts estimated from amounts for data without a donors column.
IMPUTE_DONORS_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT gift_id, amount, floor(greatest(amount / 280, 1))::BIGINT AS donors FROM valid"""

# Default labels for absent dimension columns.
DEFAULT_DIMENSIONS_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT gift_id, 'Default' AS campaign, category, 'All' AS region FROM valid"""

CALENDAR_FEATURES_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT gift_id, gift_date AS date, weekofyear(gift_date)::INT AS week, month(gift_date)::INT AS month,
       quarter(gift_date)::INT AS quarter, year(gift_date)::INT AS year,
       (isodow(gift_date) - 1)::INT AS dayofweek,
       CASE WHEN month(gift_date) IN (3, 10, 11, 12) THEN 1 ELSE 0 END AS is_festival
FROM valid"""

# Exact profile of the amount and donors columns of the valid gifts.
COLUMN_PROFILE_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT 'amount' AS "column", count(amount)::BIGINT AS count, avg(amount) AS mean, stddev_samp(amount) AS std,
       min(amount)::DOUBLE AS min, quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50,
       quantile_cont(amount, 0.75) AS q75, max(amount)::DOUBLE AS max FROM valid
UNION ALL
SELECT 'donors', count(donors)::BIGINT, avg(donors), stddev_samp(donors), min(donors)::DOUBLE,
       quantile_cont(donors, 0.25), quantile_cont(donors, 0.5), quantile_cont(donors, 0.75),
       max(donors)::DOUBLE FROM valid"""

WEEKLY_ROLLUP_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT org_id, date_trunc('week', gift_date)::DATE AS week, sum(amount::DECIMAL(38,10))::DOUBLE AS amount,
       coalesce(sum(donors), 0)::BIGINT AS donors
FROM valid GROUP BY 1, 2"""

# The exact rows of the monthly rollup; donor_ids is exact here and the job
# itself estimates it.
APPROX_MONTHLY_DONORS_SQL = "WITH " + MONTHLY_CTE + """
SELECT org_id, month, amount, donor_ids FROM monthly"""


def gift_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the donation log into the clean donation table.

    Reads gifts with their declared schema, writes rejected entries (extra
    copies, missing or non-positive amounts) with a reason to a quarantine
    table, writes the valid gifts partitioned by month of their date, and
    returns the written table.
    """
    gifts = read_table(spark, folder, "gifts")
    out = scratch_dir(spark, "gift-load")
    G.quarantine(gifts).write.mode("overwrite").parquet(f"{out}/quarantine")
    table = G.donation_table(G.valid_gifts(gifts)).withColumn("gift_month", month_start("date"))
    (
        table.repartitionByRange("gift_month", "gift_id")
        .write.mode("overwrite")
        .partitionBy("gift_month")
        .parquet(f"{out}/donations")
    )
    return spark.read.schema(G.DONATION_SCHEMA).parquet(f"{out}/donations").select(*G.DONATION_COLUMNS)


def impute_donors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Donor counts estimated from amounts, for data without a donors column."""
    stand_in = gifts_valid(spark, folder, ["amount"]).select("gift_id", "amount")
    return G.impute_donors(stand_in).select("gift_id", "amount", "donors")


def default_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Default campaign and region labels added to data that lacks them."""
    stand_in = gifts_valid(spark, folder, ["gift_date", "amount", "category"]).select(
        "gift_id", F.col("gift_date").alias("date"), "amount", "category"
    )
    return G.default_dimensions(stand_in).select("gift_id", "campaign", "category", "region")


def calendar_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar columns of every valid gift."""
    v = gifts_valid(spark, folder, ["gift_date"])
    return v.select("gift_id", F.col("gift_date").alias("date")).withColumns(calendar_columns("date"))


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of amount and donors."""
    return column_profile(gifts_valid(spark, folder, ["amount", "donors"]), ["amount", "donors"])


def approx_column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same profile with approximate quartiles, for very large logs."""
    return column_profile(gifts_valid(spark, folder, ["amount", "donors"]), ["amount", "donors"], exact=False)


def approx_monthly_donors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly amount with an estimated number of distinct named donors."""
    v = gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donor_id"])
    return approx_monthly_donors(v)


def weekly_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly amount and donors per organization, weeks labelled by Monday."""
    return weekly_rollup(gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donors"]))
