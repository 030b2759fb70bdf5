"""Exactly-once merging of gift batches into the donation table.

A batch (a streaming micro-batch or one slice of an incremental load) with
number ``N`` writes only below folders named ``epoch=N``, each overwritten
as a whole, and reads only committed batches below ``N``. Its commit marker
is written last. Replaying a batch after a stop therefore rewrites the same
files, and readers ignore batches without a marker: no gift is lost or
counted twice, whatever the batch sizes or the number of restarts.

Layout below the target folder:

* ``seen``: gift ids first delivered in each batch, with ``received_at``;
* ``gifts``: valid gifts in the donation-table layout, by batch and month;
* ``quarantine``: rejected entries with a reason;
* ``deltas``: per organization and month, amount and donors of new gifts;
* ``drought``: alerts of the organizations touched by each batch;
* ``commits``: one marker per finished batch.

Because batches arrive in ``received_at`` order, the first delivery of a gift
id seen in any batch is its earliest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from givelens.functions.calendar import month_start
from givelens.operators import drought as D
from givelens.operators.gifts import DONATION_COLUMNS, DONATION_SCHEMA, dedupe_gifts, donation_table, is_valid_amount
from givelens.operators.rollups import MONEY

#: Tables that may have no row at all in a batch, or none in any, need their types declared.
SCHEMAS = {
    "commits": "epoch BIGINT",
    "seen": "gift_id BIGINT, received_at TIMESTAMP, epoch BIGINT",
    "gifts": f"{DONATION_SCHEMA}, gift_month DATE, epoch BIGINT",
    "uploads": "org_id BIGINT, upload_id BIGINT, line_no INT, date DATE, amount DOUBLE, donors BIGINT, category STRING, epoch BIGINT",
    "deltas": "org_id BIGINT, month DATE, amount DECIMAL(38,10), donors BIGINT, epoch BIGINT",
}


def _read(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A table below ``target``; None before the first batch has written it."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    try:
        return reader.parquet(f"{target}/{name}")
    except AnalysisException:
        return None


def committed(spark: SparkSession, target: str, below: int | None = None) -> DataFrame:
    """Batch numbers with a commit marker (optionally only those below ``below``)."""
    c = _read(spark, target, "commits")
    if c is None:
        return spark.createDataFrame([], "epoch BIGINT")
    c = c.select(F.col("epoch").cast("bigint"))
    return c if below is None else c.filter(F.col("epoch") < below)


def committed_part(spark: SparkSession, target: str, name: str, below: int | None = None) -> DataFrame | None:
    df = _read(spark, target, name)
    if df is None:
        return None
    return df.withColumn("epoch", F.col("epoch").cast("bigint")).join(
        F.broadcast(committed(spark, target, below)), "epoch", "left_semi"
    )


def mark_committed(spark: SparkSession, target: str, epoch: int) -> None:
    """Write the commit marker of a batch, after all else of it."""
    spark.createDataFrame([(epoch,)], "epoch BIGINT").write.mode("overwrite").parquet(f"{target}/commits/epoch={epoch}")


def merge_batch(batch: DataFrame, epoch: int, target: str, drought: bool = False, totals: bool = True) -> None:
    """Merge one batch of raw gift rows into the tables below ``target``.

    A gift counts once however late a copy of it arrives: ids are looked up
    among those of all earlier batches. ``totals`` keeps monthly deltas; ``drought`` also refreshes the alerts of
    the organizations the batch touches.
    """
    spark = batch.sparkSession
    rows = dedupe_gifts(batch, F.count(F.lit(1)).alias("_rows"))
    # Earlier ids are looked up once; all tables of the batch are written from the marked rows.
    seen = committed_part(spark, target, "seen", epoch)
    if seen is None:
        rows = rows.withColumn("_new", F.lit(True))
    else:
        rows = rows.join(seen.select("gift_id", F.lit(False).alias("_new")), "gift_id", "left").fillna(True, ["_new"])
    rows = rows.persist()
    try:
        rows.filter("_new").select("gift_id", "received_at").write.mode("overwrite").parquet(f"{target}/seen/epoch={epoch}")
        # An entry without id or time can't be told from its copies, so it is never a gift.
        fresh = F.col("_new") & F.col("gift_id").isNotNull() & F.col("received_at").isNotNull()

        valid = donation_table(rows.filter(fresh & is_valid_amount("amount")).drop("_rows", "_new"))
        # A month's gifts are brought together first; otherwise every task writes a file for every month.
        (
            valid.withColumn("gift_month", month_start("date")).hint("rebalance", "gift_month")
            .write.mode("overwrite").partitionBy("gift_month").parquet(f"{target}/gifts/epoch={epoch}")
        )
        reason = (
            F.when(~fresh, "duplicate")
            .when(F.col("amount").isNull(), "missing_amount")
            .when(F.col("amount") <= 0, "non_positive_amount")
        )
        quarantine = rows.select(
            "*", reason.alias("reason"),
            F.when(fresh & is_valid_amount("amount"), F.col("_rows") - 1).otherwise(F.col("_rows")).alias("copies"),
        ).filter(F.col("copies") > 0).drop("_new", "_rows")
        quarantine = quarantine.withColumn(
            "reason", F.when(F.col("reason").isNull(), F.lit("duplicate")).otherwise(F.col("reason"))
        )
        quarantine.write.mode("overwrite").parquet(f"{target}/quarantine/epoch={epoch}")

        if not (totals or drought):
            mark_committed(spark, target, epoch)
            return
        new = spark.read.schema(SCHEMAS["gifts"]).parquet(f"{target}/gifts/epoch={epoch}")
        deltas = new.groupBy("org_id", F.col("gift_month").alias("month")).agg(
            F.sum(F.col("amount").cast(MONEY)).alias("amount"),
            F.coalesce(F.sum("donors"), F.lit(0)).cast("bigint").alias("donors"),
        )
        deltas.write.mode("overwrite").parquet(f"{target}/deltas/epoch={epoch}")
        if drought:
            _refresh_drought(spark, target, epoch)
        mark_committed(spark, target, epoch)
    finally:
        rows.unpersist()


def _totals(spark: SparkSession, target: str, upto: int, orgs: DataFrame | None = None) -> DataFrame:
    d = _read(spark, target, "deltas")
    if d is None:
        return spark.createDataFrame([], "org_id BIGINT, month DATE, amount DOUBLE, donors BIGINT")
    d = d.withColumn("epoch", F.col("epoch").cast("bigint"))
    marks = committed(spark, target).union(spark.createDataFrame([(upto,)], "epoch BIGINT"))
    d = d.filter(F.col("epoch") <= upto).join(F.broadcast(marks), "epoch", "left_semi")
    if orgs is not None:
        d = d.join(orgs, "org_id", "left_semi")
    return d.groupBy("org_id", "month").agg(
        F.sum("amount").cast("double").alias("amount"), F.sum("donors").cast("bigint").alias("donors")
    )


def _refresh_drought(spark: SparkSession, target: str, epoch: int) -> None:
    """Recompute every month of each organization touched by batch ``epoch``."""
    touched = spark.read.parquet(f"{target}/deltas/epoch={epoch}").select("org_id").distinct()
    touched.write.mode("overwrite").parquet(f"{target}/touched/epoch={epoch}")
    touched = spark.read.parquet(f"{target}/touched/epoch={epoch}")
    totals = _totals(spark, target, epoch, touched)
    D.drought_alerts(D.monthly_zscore(totals)).write.mode("overwrite").parquet(f"{target}/drought/epoch={epoch}")


def donation_rows(spark: SparkSession, target: str) -> DataFrame:
    """The merged donation table (committed batches only)."""
    g = committed_part(spark, target, "gifts")
    if g is None:
        return spark.createDataFrame([], DONATION_SCHEMA)
    return g.select(*DONATION_COLUMNS)


def quarantined(spark: SparkSession, target: str) -> DataFrame | None:
    return committed_part(spark, target, "quarantine")


def monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current monthly totals: the sum of every committed batch's deltas."""
    d = committed_part(spark, target, "deltas")
    return d.groupBy("org_id", "month").agg(
        F.sum("amount").cast("double").alias("amount"), F.sum("donors").cast("bigint").alias("donors")
    )


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    """For each organization, the alerts of the last committed batch that touched it."""
    touched = committed_part(spark, target, "touched")
    latest = touched.groupBy("org_id").agg(F.max("epoch").alias("epoch"))
    alerts = committed_part(spark, target, "drought")
    return alerts.join(latest, ["org_id", "epoch"], "left_semi").drop("epoch")


def last_committed(spark: SparkSession, target: str) -> int | None:
    row = committed(spark, target).agg(F.max("epoch")).first()
    return None if row is None or row[0] is None else int(row[0])
