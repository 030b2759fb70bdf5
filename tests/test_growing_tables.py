"""Work that must not grow with the number of organizations or tasks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import sys
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from givelens.operators import arima as AR
from givelens.operators import boosting as BT
from givelens.operators import forecasters as FC
from givelens.plans.uploads import replace_current
from givelens.session import scratch_dir
from givelens.sources.tables import SCHEMAS
from givelens.streaming.gift_merge import donation_rows, merge_batch, quarantined
from tests.test_forecast_jobs import SUNDAY, weekly


def files_below(folder: str, pattern: str) -> list[Path]:
    return list(Path(urlparse(folder).path).rglob(pattern))


def test_trees_of_an_organization_are_its_own(spark):
    random = np.random.default_rng(4)
    series = {k: 100 * k + 30 * np.sin(np.arange(60 + k) / 8) + random.normal(size=60 + k) for k in range(1, 5)}

    def found(fits):
        return sorted((r.step, r.forecast, r.lower, r.rmse) for r in fits.where("org_id = 2").collect())

    alone = found(FC.boosted_fits(weekly(spark, {2: series[2]}), trees=20))
    assert len(alone) == 12 and found(FC.boosted_fits(weekly(spark, series), trees=20)) == alone


def test_trees_forecast_each_series_only_as_far_as_asked():
    random = np.random.default_rng(6)
    values = [random.random(n) * 100 for n in (40, 55)]
    days = [np.datetime64("2020-01-05") + 7 * np.arange(len(v) + 8) for v in values]
    model = BT.BoostedTrees([BT.history_rows(d[: len(v)], v) for d, v in zip(days, values)], values, 10)
    dates = np.stack([d[-8:] for d in days])
    every, some = (model.ahead(values, dates, np.array(steps)) for steps in ((8, 8), (8, 3)))
    assert np.isfinite(every).all() and np.isnan(some[1, 3:]).all()
    assert (some[0] == every[0]).all() and (some[1, :3] == every[1, :3]).all()


def test_residuals_stay_with_their_series():
    random = np.random.default_rng(8)
    values = [random.random(n) * 100 for n in (30, 5, 44)]
    days = [np.datetime64("2020-01-05") + 7 * np.arange(len(v)) for v in values]
    rows = [BT.history_rows(d, v) for d, v in zip(days, values)]
    model = BT.BoostedTrees(rows, values, 10)
    for i, (r, v) in enumerate(zip(rows, values)):
        assert np.allclose(v - model.predict(r, np.full(len(r), i)), model.residuals[i])


def test_fits_are_spread_after_a_shuffle_by_the_same_keys(spark):
    wanted, before = spark.sparkContext.defaultParallelism * 3, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", wanted)
    try:
        rows = spark.range(3000).groupBy((F.col("id") % 500).alias("org_id")).agg(F.sum("id").alias("amount"))
        assert FC.spread_by_key(rows, ["org_id"]).rdd.getNumPartitions() >= wanted
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_boosted_trees_learn_a_yearly_peak(spark):
    months = [(SUNDAY + dt.timedelta(weeks=i)).month for i in range(52 * 5)]
    level = np.where(np.array(months) > 10, 900.0, 300.0)
    fits = FC.boosted_fits(weekly(spark, {1: level[:-12]})).orderBy("step").collect()
    assert np.allclose([r.forecast for r in fits], level[-12:], rtol=0.1)


def test_pooled_trees_serve_every_organization(spark):
    fits = FC.boosted_fits(weekly(spark, {1: np.arange(30.0), 2: np.array([5.0])}), trees=2, pooled=True)
    assert {r.org_id: r["count"] for r in fits.groupBy("org_id").count().collect()} == {1: 12, 2: 12}


def test_orders_fitted_together_equal_those_fitted_alone():
    random = np.random.default_rng(6)
    series = [100 + np.cumsum(random.normal(size=n)) * (n % 2) + random.normal(size=n) for n in (40, 75, 90, 3)]
    together, alone = FC.best_orders(series), [FC.best_orders([x])[0] for x in series]
    assert isinstance(together[3], Exception) and isinstance(alone[3], Exception)
    for one, other in zip(together[:3], alone[:3]):
        assert (one.p, one.d, one.q, one.aic) == (other.p, other.d, other.q, other.aic)
        assert np.array_equal(AR.forecast(one, series[0], 3)[0], AR.forecast(other, series[0], 3)[0])


def test_fitting_more_series_together_takes_few_more_calls():
    def calls(count: int) -> int:
        random, made = np.random.default_rng(9), []
        series = [100 + random.normal(size=80) for _ in range(count)]
        sys.setprofile(lambda frame, event, what: made.append(event) if event == "call" else None)
        try:
            FC.best_orders(series)
        finally:
            sys.setprofile(None)
        return len(made)

    assert calls(48) < 3 * calls(12)


def test_current_uploads_take_few_files_for_many_organizations(spark):
    target, orgs = scratch_dir(spark, "test-many"), 200
    files = spark.range(orgs).select(F.col("id").alias("upload_id"), F.col("id").alias("org_id"), F.lit(dt.datetime(2024, 1, 1)).alias("uploaded_at"))
    rows = files.select(
        "org_id", "upload_id", F.lit(1).alias("line_no"), F.lit(dt.date(2024, 1, 1)).alias("date"), F.lit(1.0).alias("amount"),
        F.lit(1).cast("bigint").alias("donors"), F.lit("Food").alias("category"),
    )
    assert replace_current(spark, files, rows, target).count() == orgs
    assert len(files_below(target, "*.parquet")) < 50


def test_a_month_of_a_batch_is_one_file(spark):
    target = scratch_dir(spark, "test-months")
    gifts = spark.range(4000).repartition(8).select(
        F.col("id").alias("gift_id"), F.lit(1).cast("bigint").alias("org_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 360).cast("int")).alias("gift_date"), F.lit(5.0).alias("amount"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("donors", "bigint"), ("donor_id", "bigint"), ("campaign", "string"), ("category", "string"), ("region", "string"))],
        F.lit(dt.datetime(2025, 1, 1)).alias("received_at"),
    ).select(*[c.split()[0] for c in SCHEMAS["gifts"].split(", ")])
    merge_batch(gifts, 0, target)
    assert len(files_below(f"{target}/gifts", "*.parquet")) == 12


def test_a_batch_looks_up_earlier_gifts_once(spark):
    target, context = scratch_dir(spark, "test-lookup"), spark.sparkContext
    gifts = spark.range(300).selectExpr(
        "id AS gift_id", "id % 7 AS org_id", "DATE'2024-01-01' AS gift_date", "CAST(5 AS DOUBLE) AS amount", "1L AS donors",
        "id AS donor_id", "'a' AS campaign", "'b' AS category", "'c' AS region", "TIMESTAMP'2024-01-02' AS received_at",
    )
    merge_batch(gifts.filter("gift_id < 200"), 0, target)
    context.setJobGroup("second-batch", "merge")
    try:
        merge_batch(gifts.filter("gift_id >= 100"), 1, target)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("second-batch")]
    assert donation_rows(spark, target).count() == 300
    assert quarantined(spark, target).filter("reason = 'duplicate'").count() == 100
    assert len(jobs) < 12
