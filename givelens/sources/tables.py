"""Declared schemas of the donation tables and a reader that applies them.

Reading with a declared schema avoids inference passes and lets Spark push
column pruning and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "gifts": (
        "gift_id BIGINT, org_id BIGINT, gift_date DATE, amount DOUBLE, donors BIGINT, "
        "donor_id BIGINT, campaign STRING, category STRING, region STRING, received_at TIMESTAMP"
    ),
    "organizations": (
        "org_id BIGINT, org_name STRING, country STRING, currency STRING, region STRING, joined_on DATE"
    ),
    "upload_files": (
        "upload_id BIGINT, org_id BIGINT, file_name STRING, headers ARRAY<STRING>, uploaded_at TIMESTAMP"
    ),
    "upload_lines": "upload_id BIGINT, line_no INT, fields ARRAY<STRING>",
    "campaign_plans": (
        "campaign_id BIGINT, org_id BIGINT, campaign_name STRING, planned_start DATE, budget DOUBLE, "
        "duration_days INT, historical_avg DOUBLE, month INT, past_campaigns INT, avg_donors DOUBLE, "
        "outcome INT"
    ),
    "holidays": "holiday_date DATE, holiday STRING, country STRING",
    "festival_months": "month INT, festival STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the donation data set from ``folder``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
