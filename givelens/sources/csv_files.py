"""CSV sinks and readers for published reports.

Reports are written as a folder of CSV part files with a header row, dates as
``yyyy-MM-dd`` and booleans as ``true``/``false``. Reading back applies the
report's own schema instead of inferring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_csv_folder(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write ``df`` as CSV with a header row; nulls become ``null_value``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", null_value).option(
        "emptyValue", '""'
    ).csv(path)


def read_csv_folder(spark: SparkSession, path: str, schema: StructType, null_value: str = "") -> DataFrame:
    """Read a CSV folder written by :func:`write_csv_folder` with ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", null_value)
        .option("mode", "FAILFAST")
        .csv(path)
    )


# Canonical layout of a donation CSV export, in column order.
DONATION_CSV_SCHEMA = (
    "org_id BIGINT, gift_id BIGINT, date DATE, amount DOUBLE, donors BIGINT, "
    "campaign STRING, category STRING, region STRING"
)


def read_donation_csv(spark: SparkSession, path: str, schema: str = DONATION_CSV_SCHEMA,
                      date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read CSV files already in the canonical donation layout.

    The schema is declared, so no inference pass runs; dates are parsed with
    ``date_format``; a value that does not fit its column becomes null
    instead of failing the job. Quoted text may hold line breaks, so each
    file is read by one task.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("dateFormat", date_format)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .csv(path)
    )
