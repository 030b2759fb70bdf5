"""Incremental and streaming loads end equal to the batch load, across stops."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from givelens.operators.gifts import DONATION_COLUMNS
from givelens.plans.gifts import gift_load_job
from givelens.session import scratch_dir
from givelens.sources.tables import SCHEMAS, read_table
from givelens.streaming import gift_merge as GM
from givelens.streaming.gift_stream import run_gift_stream
from givelens.streaming.incremental import incremental_load
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select(*DONATION_COLUMNS).collect())


def test_incremental_load_resumes_without_loss_or_repeats(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    gifts = read_table(spark, folder, "gifts")
    target = scratch_dir(spark, "test-incremental")
    first = incremental_load(spark, gifts, target, slice_days=120, max_batches=3)
    assert first == 3
    incremental_load(spark, gifts, target, slice_days=999)  # the stored plan wins
    assert _rows(GM.donation_rows(spark, target)) == _rows(gift_load_job(spark, folder))


def test_stream_resumes_from_checkpoint(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    gifts = read_table(spark, folder, "gifts").withColumn("_y", F.year("received_at"))
    years = sorted(r[0] for r in gifts.select("_y").distinct().collect())
    work = scratch_dir(spark, "test-stream")
    src, ckpt, target = f"{work}/src", f"{work}/ckpt", f"{work}/target"

    def arrive(ys):
        for y in ys:
            gifts.filter(F.col("_y") == y).drop("_y").coalesce(1).write.mode("append").parquet(src)

    def run():
        s = spark.readStream.schema(SCHEMAS["gifts"]).option("maxFilesPerTrigger", 1).parquet(src)
        run_gift_stream(s, target, ckpt, drought=True)

    arrive(years[:3])
    run()
    arrive(years[3:])
    run()
    assert _rows(GM.donation_rows(spark, target)) == _rows(gift_load_job(spark, folder))
    from givelens.plans.drought import drought_alerts_job, monthly_rollup_job

    totals = sorted(tuple(r) for r in GM.monthly_totals(spark, target).collect())
    batch = sorted(tuple(r) for r in monthly_rollup_job(spark, folder).select("org_id", "month", "amount", "donors").collect())
    assert [t[:2] + (t[3],) for t in totals] == [b[:2] + (b[3],) for b in batch]
    assert all(abs(a[2] - b[2]) < 1e-6 for a, b in zip(totals, batch))
    alerts = sorted((r["org_id"], r["month"]) for r in GM.current_alerts(spark, target).collect())
    expected = sorted((r["org_id"], r["month"]) for r in drought_alerts_job(spark, folder).collect())
    assert alerts == expected
