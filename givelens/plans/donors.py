"""Donor jobs: weekly donor trend and month-to-month churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from givelens.operators import donors as DN
from givelens.operators.rollups import weekly_rollup
from givelens.plans.inputs import gifts_valid, monthly
from givelens.plans.sql_common import MONTHLY_CTE, VALID_GIFTS_CTE
from givelens.session import scratch_dir

DONOR_TREND_SQL = "WITH " + VALID_GIFTS_CTE + """,
w AS (
  SELECT org_id, date_trunc('week', gift_date)::DATE AS week, coalesce(sum(donors), 0)::BIGINT AS donors
  FROM valid GROUP BY 1, 2
)
SELECT org_id, week, donors,
       avg(donors) OVER (PARTITION BY org_id ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS trend
FROM w WHERE org_id IN (SELECT org_id FROM w GROUP BY 1 HAVING count(*) >= 4)"""

# Churn from consecutive monthly donor sums.
CHURN_CTE = MONTHLY_CTE + """,
steps AS (
  SELECT org_id, month, donors, lag(donors) OVER (PARTITION BY org_id ORDER BY month) AS prev FROM monthly
),
agg AS (
  SELECT org_id, count(*)::BIGINT AS months,
         avg(CASE WHEN prev IS NOT NULL THEN least(greatest(100 * (prev - donors) / (prev + 1e-9), 0), 100) END) AS mc,
         arg_max(donors, month) AS last_donors, arg_max(donors > prev, month) AS rose
  FROM steps GROUP BY 1
),
churn AS (
  SELECT org_id, months, CASE WHEN months < 3 THEN 15.0 ELSE round_even(least(mc, 45), 1) END AS churn_rate,
         last_donors, rose FROM agg
)"""

DONOR_CHURN_SQL = "WITH " + CHURN_CTE + """
SELECT org_id, months, churn_rate, 100 - churn_rate AS retention_rate,
       CASE WHEN months < 3 THEN 0 ELSE floor(last_donors * churn_rate / 100 * 0.6) END::BIGINT AS at_risk,
       CASE WHEN months < 3 THEN NULL WHEN rose THEN 'Improving' ELSE 'Declining' END AS trend,
       CASE WHEN churn_rate > 25 THEN 'high' WHEN churn_rate > 15 THEN 'moderate' ELSE 'low' END AS risk_level
FROM churn"""


LAPSED_DONORS_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT org_id, donor_id, max(gift_date) AS last_gift, ((SELECT max(gift_date) FROM valid) - max(gift_date))::INT AS days_inactive,
       count(*) AS gifts, sum(amount::DECIMAL(38,10))::DOUBLE AS total
FROM valid WHERE donor_id IS NOT NULL GROUP BY 1, 2 HAVING days_inactive >= 60"""

RETENTION_COHORTS_SQL = "WITH " + VALID_GIFTS_CTE + """,
given AS (
  SELECT org_id, donor_id, amount, date_trunc('month', gift_date)::DATE AS month,
         date_trunc('month', min(gift_date) OVER (PARTITION BY org_id, donor_id))::DATE AS cohort
  FROM valid WHERE donor_id IS NOT NULL
),
sizes AS (SELECT org_id, cohort, count(DISTINCT donor_id) AS cohort_size FROM given GROUP BY ALL)
SELECT org_id, cohort, date_diff('month', cohort, month)::INT AS months_since, cohort_size,
       count(DISTINCT donor_id) AS donors, count(DISTINCT donor_id) / cohort_size AS retention,
       sum(amount::DECIMAL(38,10))::DOUBLE AS amount
FROM given JOIN sizes USING (org_id, cohort) GROUP BY org_id, cohort, month, cohort_size"""


def lapsed_donors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Named donors of each organization who gave nothing for 60 days or more, to win back.

    Also writes their number per organization.
    """
    out = scratch_dir(spark, "lapsed-donors")
    DN.lapsed_donors(gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donor_id"])).write.parquet(f"{out}/donors")
    lapsed = spark.read.parquet(f"{out}/donors")
    lapsed.groupBy("org_id").count().write.parquet(f"{out}/numbers")
    return lapsed


def retention_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the donors that an organization won in each month gave again in later months."""
    return DN.retention_cohorts(gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donor_id"]))


def donor_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-week mean of weekly donor counts per organization."""
    weekly = weekly_rollup(gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donors"]))
    return DN.donor_trend(weekly)


def donor_churn_job(spark: SparkSession, folder: str) -> DataFrame:
    """Churn, retention, donors at risk and trend per organization."""
    return DN.donor_churn(monthly(spark, folder))
