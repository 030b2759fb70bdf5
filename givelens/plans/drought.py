"""Drought jobs: months in which giving fell far below its norm.

Gifts are rolled up per organization and month (map-side partial aggregates,
so one huge organization never lands in one task), then scored against the
organization's history on that small monthly table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.operators import drought as D
from givelens.operators.gifts import normalized_label
from givelens.operators.rollups import monthly_rollup
from givelens.plans.inputs import gifts_valid, monthly
from givelens.plans.sql_common import MONTHLY_CTE, VALID_GIFTS_CTE, ZSCORE_CTE
from givelens.session import scratch_dir
from givelens.sources.csv_files import write_csv_folder, read_csv_folder

MONTHLY_ROLLUP_SQL = "WITH " + MONTHLY_CTE + """
SELECT org_id, month, amount, donors, donor_ids FROM monthly"""

# Monthly amount and donors per organization, as kept current by the stream.
STREAM_MONTHLY_TOTALS_SQL = "WITH " + MONTHLY_CTE + """
SELECT org_id, month, amount, donors FROM monthly"""

MONTHLY_ZSCORE_SQL = "WITH " + ZSCORE_CTE + """
SELECT org_id, month, amount, mean, deviation, z FROM scored"""

DROUGHT_ALERTS_SQL = "WITH " + ZSCORE_CTE + """
SELECT org_id, month, strftime(month, '%b %Y') AS period, amount, z,
       round_even(100 * (mean - amount) / mean, 1) AS pct_drop,
       CASE WHEN z < -2.5 THEN 'Critical' ELSE 'Warning' END AS severity
FROM scored WHERE z < -1.5"""

DROUGHT_REPORT_SQL = "WITH " + ZSCORE_CTE + """
SELECT org_id, month, amount, donors, z, z < -1.5 AS alert,
       CASE WHEN z < -2.5 THEN 'Critical' WHEN z < -1.5 THEN 'Warning' ELSE 'Normal' END AS severity,
       CASE WHEN z < -1.5 THEN 'drop' WHEN z < -0.5 THEN 'dip' ELSE 'normal' END AS band
FROM scored"""

DROUGHT_STATUS_SQL = "WITH " + ZSCORE_CTE + """
SELECT org_id,
       CASE WHEN bool_or(z < -2.5) THEN 'Critical' WHEN bool_or(z < -1.5) THEN 'Warning' ELSE 'Normal' END AS status,
       count(*) FILTER (WHERE z < -1.5)::BIGINT AS alert_count,
       round_even(any_value(mean), 0) AS baseline,
       coalesce(list(strftime(month, '%b %Y') ORDER BY month) FILTER (WHERE z < -1.5), []) AS periods
FROM scored GROUP BY org_id"""

DROUGHT_SENSITIVITY_SQL = "WITH " + ZSCORE_CTE + """
SELECT org_id, (i / 10)::DECIMAL(2,1) AS threshold, count(*) AS months,
       count(*) FILTER (WHERE z < -i / 10 - 1e-9) AS alerts,
       count(*) FILTER (WHERE z < -i / 10 - 1e-9 AND z < -2.5 - 1e-9) AS critical
FROM scored, range(5, 31) AS t(i) GROUP BY org_id, i"""

WORST_DROUGHT_SQL = "WITH " + ZSCORE_CTE + """,
alerts AS (
  SELECT org_id, month, amount, round_even(100 * (mean - amount) / mean, 1) AS pct_drop,
         CASE WHEN z < -2.5 THEN 'Critical' ELSE 'Warning' END AS severity
  FROM scored WHERE z < -1.5
)
SELECT org_id, month, amount, pct_drop, severity FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY pct_drop DESC, month) AS rn FROM alerts
) WHERE rn = 1"""

DROUGHT_ALERT_JOB_SQL = "WITH " + ZSCORE_CTE + """,
alerts AS (
  SELECT org_id, month, round_even(100 * (mean - amount) / mean, 1) AS pct_drop FROM scored WHERE z < -1.5
),
worst AS (
  SELECT org_id, month AS worst_month, pct_drop AS worst_drop FROM (
    SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY pct_drop DESC, month) AS rn FROM alerts
  ) WHERE rn = 1
),
status AS (
  SELECT org_id,
         CASE WHEN bool_or(z < -2.5) THEN 'Critical' WHEN bool_or(z < -1.5) THEN 'Warning' ELSE 'Normal' END AS status,
         count(*) FILTER (WHERE z < -1.5)::BIGINT AS alert_count,
         round_even(any_value(mean), 0) AS baseline
  FROM scored GROUP BY org_id
)
SELECT s.org_id, status, alert_count, baseline, worst_month, worst_drop
FROM status s LEFT JOIN worst w USING (org_id)"""

REGION_DROUGHT_ALERTS_SQL = "WITH " + VALID_GIFTS_CTE + """,
labelled AS (
  SELECT lower(trim(region)) AS region, gift_date, amount FROM valid
),
monthly AS (
  SELECT region, date_trunc('month', gift_date)::DATE AS month, sum(amount::DECIMAL(38,10))::DOUBLE AS amount
  FROM labelled WHERE region IS NOT NULL AND region NOT IN ('', 'n/a') GROUP BY 1, 2
),
scored AS (
  SELECT *, avg(amount) OVER (PARTITION BY region) AS mean,
         stddev_pop(amount) OVER (PARTITION BY region) AS deviation FROM monthly
),
z AS (
  SELECT *, CASE WHEN deviation = 0 THEN 0.0 ELSE (amount - mean) / deviation END AS z FROM scored
)
SELECT region, month, amount, z, round_even(100 * (mean - amount) / mean, 1) AS pct_drop,
       CASE WHEN z < -2.5 THEN 'Critical' ELSE 'Warning' END AS severity
FROM z WHERE z < -1.5"""


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return D.monthly_zscore(monthly(spark, folder))


def monthly_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly amount, donor count and distinct named donors per organization."""
    return monthly(spark, folder, donor_ids=True).select("org_id", "month", "amount", "donors", "donor_ids")


def monthly_zscore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly total with the organization's mean, deviation and z-score."""
    return _scored(spark, folder).select("org_id", "month", "amount", "mean", "deviation", "z")


def drought_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alert months (z below -1.5) per organization."""
    return D.drought_alerts(_scored(spark, folder))


def drought_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly total with z, alert flag, severity and display band."""
    return D.drought_report(_scored(spark, folder))


def drought_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overall drought status per organization."""
    return D.drought_status(_scored(spark, folder))


def drought_sensitivity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that each threshold from 0.5 to 3.0 would raise per organization, to choose one by."""
    return D.drought_sensitivity(_scored(spark, folder))


def worst_drought_job(spark: SparkSession, folder: str) -> DataFrame:
    """The alert month with the largest drop per organization."""
    return D.worst_drought(D.drought_alerts(_scored(spark, folder)))


def region_drought_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alert months of each region's total giving across organizations.

    Region labels are normalized (trimmed, lower case); unknown labels are
    left out before the rollup.
    """
    g = gifts_valid(spark, folder, ["region", "gift_date", "amount"])
    g = g.withColumn("region", normalized_label("region", ("", "n/a"))).filter(F.col("region").isNotNull())
    m = monthly_rollup(g.withColumn("donors", F.lit(None).cast("bigint")), ["region"], donor_id=None)
    alerts = D.drought_alerts(D.monthly_zscore(m, ["region"]), ["region"])
    return alerts.select("region", "month", "amount", "z", "pct_drop", "severity")


def drought_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the drought report as a CSV folder with a header row and return
    the folder read back with the report's schema."""
    report = drought_report_job(spark, folder)
    out = scratch_dir(spark, "drought-report-csv")
    write_csv_folder(report, out)
    return read_csv_folder(spark, out, report.schema)


def drought_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly drought report, the alert list and its CSV export,
    and return one status row per organization with its worst month.

    The scored monthly table is computed once, written, and read back for the
    report, alert list and status, so the gifts are scanned only once.
    """
    out = scratch_dir(spark, "drought-alert-job")
    D.monthly_zscore(monthly(spark, folder)).write.mode("overwrite").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    report = D.drought_report(scored)
    report.write.mode("overwrite").parquet(f"{out}/report")
    alerts = D.drought_alerts(scored)
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    write_csv_folder(spark.read.parquet(f"{out}/report"), f"{out}/report_csv")
    worst = D.worst_drought(spark.read.parquet(f"{out}/alerts")).select(
        "org_id", F.col("month").alias("worst_month"), F.col("pct_drop").alias("worst_drop")
    )
    status = D.drought_status(scored).select("org_id", "status", "alert_count", "baseline")
    return status.join(worst, "org_id", "left")
