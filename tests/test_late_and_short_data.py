"""Late copies, empty batches, later arrivals, short histories and flat histories.

All gifts and campaigns are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from givelens.operators import forecasters, seasonality, summary
from givelens.plans.gifts import gift_load_job
from givelens.plans.uploads import replace_current
from givelens.session import scratch_dir
from givelens.sources.tables import SCHEMAS
from givelens.streaming import gift_merge as GM
from givelens.streaming.incremental import incremental_load


def gifts(spark, *rows):
    """Gifts of ``gift_id, amount, day received``, all given on 1 January 2024."""
    given = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [(i, 7, given, a, 1, None, None, None, None, dt.datetime(2024, 1, 1) + dt.timedelta(days=d)) for i, a, d in rows],
        SCHEMAS["gifts"],
    )


def test_late_copies_and_empty_batches_count_once(spark):
    target = scratch_dir(spark, "test-late")
    batches = [gifts(spark), gifts(spark, (1, 10.0, 0)), gifts(spark, (1, 10.0, 59)), gifts(spark, (2, 5.0, 60), (1, 10.0, 61)), gifts(spark)]
    for epoch, batch in enumerate(batches):
        GM.merge_batch(batch, epoch, target, drought=True)
    assert [r.amount for r in GM.monthly_totals(spark, target).collect()] == [15.0]
    assert sorted(r.gift_id for r in GM.donation_rows(spark, target).collect()) == [1, 2]


def test_later_gifts_are_loaded_by_the_next_run(spark):
    target = scratch_dir(spark, "test-later")
    first = [(1, 10.0, 0), (2, 5.0, 40), (1, 10.0, 40)]
    ids = lambda: sorted(r.gift_id for r in GM.donation_rows(spark, target).collect())
    assert incremental_load(spark, gifts(spark, *first), target, slice_days=30, max_batches=1) == 1
    assert ids() == [1]
    assert incremental_load(spark, gifts(spark, *first), target, slice_days=30) == 1
    assert incremental_load(spark, gifts(spark, *first), target, slice_days=30) == 0
    later = [*first, (3, 1.0, 40), (4, 2.0, 45), (2, 5.0, 60)]
    assert incremental_load(spark, gifts(spark, *later), target, slice_days=30) == 1
    assert ids() == [1, 2, 3, 4]
    assert GM.quarantined(spark, target).agg(F.sum("copies")).first()[0] == 2


def test_load_without_a_valid_gift_is_empty(spark):
    folder = scratch_dir(spark, "test-invalid")
    gifts(spark, (1, None, 0), (2, -5.0, 0)).write.parquet(f"{folder}/gifts.parquet")
    assert gift_load_job(spark, folder).collect() == []


def test_second_upload_replaces_the_first(spark):
    target = scratch_dir(spark, "test-replace")
    files = spark.createDataFrame(
        [(1, 5, dt.datetime(2024, 1, 1)), (2, 5, dt.datetime(2024, 2, 1)), (3, 6, dt.datetime(2024, 1, 1))],
        "upload_id long, org_id long, uploaded_at timestamp",
    )
    rows = spark.createDataFrame(
        [(o, u, 1, dt.date(2024, 1, 1), 1.0, 1, "Food") for u, o in ((1, 5), (3, 6), (2, 5))],
        "org_id long, upload_id long, line_no int, date date, amount double, donors long, category string",
    )
    replace_current(spark, files.where("upload_id != 2"), rows.where("upload_id != 2"), target)
    found = replace_current(spark, files.where("upload_id = 2"), rows.where("upload_id = 2"), target)
    assert dict(found.dtypes)["org_id"] == "bigint"
    assert sorted((r.org_id, r.upload_id) for r in found.collect()) == [(5, 2), (6, 3)]


def test_equal_months_are_at_their_mean(spark):
    rows = [(org, dt.date(2024, m, 1), a) for org, a, n in ((1, 0.1, 3), (2, 100.1, 7)) for m in range(1, n + 1)]
    monthly = spark.createDataFrame(rows, "org_id long, month date, amount double")
    assert all(r.above for r in seasonality.above_average(monthly).collect())


def test_shares_add_up_to_one(spark):
    rows = [(1, c, a) for c, a in (("food", 1.0), ("shelter", 1.0), ("education", 1.0))]
    shares = summary.dimension_share(spark.createDataFrame(rows, "org_id long, category string, amount double"), "category")
    assert sum(r.share for r in shares.collect()) == pytest.approx(1.0, abs=1e-12)


def test_short_histories_get_forecasts(spark):
    start = dt.date(2024, 1, 7)
    rows = [(n, start + dt.timedelta(weeks=w), 100.0 + w) for n in (1, 5, 9, 40) for w in range(n)]
    series = spark.createDataFrame(rows, "org_id long, period_end date, amount double")
    holidays = spark.createDataFrame([], "org_id long, period_end date, holiday string")
    for fits in (forecasters.additive_fits(series, holidays), forecasters.boosted_fits(series, trees=2)):
        steps = {r.org_id: r["count"] for r in fits.where("status = 'ok' and forecast is not null").groupBy("org_id").count().collect()}
        assert steps == {1: 12, 5: 12, 9: 12, 40: 12}
