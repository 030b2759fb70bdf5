"""Forecasts at every frequency, and what is derived from them, on small series with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from givelens.functions.periods import FORTNIGHTLY, FREQUENCIES, MONTHLY, WEEKLY
from givelens.operators import forecasters as FC
from givelens.operators.drought import drought_outlook
from givelens.operators.series import giving_series, holiday_periods
from givelens.plans import models
from givelens.sources.tables import read_table


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def write_gifts(spark, folder: str, gifts: list[tuple[int, str, float]]) -> str:
    """A table folder with these gifts (organization, date, amount), made up for the test."""
    rows = [
        (i, org, day(date), amount, 1, None, None, None, None, dt.datetime.fromisoformat(date))
        for i, (org, date, amount) in enumerate(gifts)
    ]
    spark.createDataFrame(
        rows, "gift_id long, org_id long, gift_date date, amount double, donors long, donor_id long, "
        "campaign string, category string, region string, received_at timestamp",
    ).write.parquet(f"{folder}/gifts.parquet")
    orgs = [(org, "IN") for org in sorted({g[0] for g in gifts})]
    spark.createDataFrame(orgs, "org_id long, country string").write.parquet(f"{folder}/organizations.parquet")
    holidays = [(day("2024-08-15"), "Founders", "IN")]
    spark.createDataFrame(holidays, "holiday_date date, holiday string, country string").write.parquet(f"{folder}/holidays.parquet")
    return folder


def test_series_of_every_frequency(spark):
    # Sundays: 2024-01-07, 14, 21, 28 and February 4.
    gifts = [("2024-01-03", 1.0), ("2024-01-08", 2.0), ("2024-01-21", 4.0), ("2024-01-30", 8.0), ("2024-03-31", 16.0)]
    daily = spark.createDataFrame([(1, day(d), a) for d, a in gifts], "org_id long, date date, amount double")
    series = {f.name: [(str(r.period_end), r.amount) for r in giving_series(daily, f).orderBy("period_end").collect()]
              for f in (WEEKLY, FORTNIGHTLY, MONTHLY)}
    assert series["weekly"][:5] == [("2024-01-07", 1), ("2024-01-14", 2), ("2024-01-21", 4), ("2024-01-28", 0), ("2024-02-04", 8)]
    assert series["fortnightly"][:4] == [("2024-01-07", 1), ("2024-01-21", 6), ("2024-02-04", 8), ("2024-02-18", 0)]
    assert series["fortnightly"][-1] == ("2024-03-31", 16)
    assert series["monthly"] == [("2024-01-31", 15), ("2024-02-29", 0), ("2024-03-31", 16)]


def test_holidays_fall_in_the_periods_of_the_series(spark):
    series = spark.createDataFrame([(1, day("2024-01-07")), (2, day("2024-01-14"))], "org_id long, period_end date")
    holidays = spark.createDataFrame([(o, day("2024-01-10"), "Fair") for o in (1, 2)], "org_id long, holiday_date date, holiday string")
    ends = {f.name: [str(r.period_end) for r in holiday_periods(series, holidays, f).orderBy("org_id").collect()]
            for f in FREQUENCIES.values()}
    assert ends == {"weekly": ["2024-01-14"] * 2, "fortnightly": ["2024-01-21", "2024-01-14"], "monthly": ["2024-01-31"] * 2}


@pytest.mark.parametrize("every", FREQUENCIES.values(), ids=str)
def test_models_keep_the_seasons_and_dates_of_a_frequency(spark, every):
    first, random = day("2018-01-31") if every == MONTHLY else day("2018-01-07"), np.random.default_rng(3)
    ends = [first, *FC._dates_after(first, every.per_year * 5, every)]
    level = [1000 + 400 * np.sin(2 * np.pi * e.timetuple().tm_yday / 365.25) + random.normal() * 10 for e in ends]
    rows = [(1, e, float(v)) for e, v in zip(ends, level)]
    series = spark.createDataFrame(rows[:-6], "org_id long, period_end date, amount double")
    nothing = series.selectExpr("org_id", "period_end", "'' AS holiday").limit(0)
    fits = {
        "additive": FC.additive_fits(series, nothing, horizon=6, frequency=every),
        "arima": FC.arima_fits(series, horizon=6, frequency=every),
        "boosted": FC.boosted_fits(series, horizon=6, frequency=every, trees=5),
    }
    for name, fit in fits.items():
        found = sorted((r.step, r.date, r.forecast) for r in fit.collect())
        assert [r[:2] for r in found] == [(i + 1, e) for i, e in enumerate(ends[-6:])], name
        if name == "additive":
            assert np.allclose([r[2] for r in found], level[-6:], atol=120)


def test_failed_monthly_forecast_is_smoothed(spark, tmp_path):
    folder = write_gifts(spark, str(tmp_path), [(1, "2024-01-10", 100.0), (1, "2024-02-10", 120.0), (1, "2024-03-31", 90.0), (2, "2024-02-29", 50.0)])
    rows = {(r.org_id, r.step): r for r in models.period_forecast_job(spark, folder, horizon=10).collect()}
    assert len(rows) == 20 and all(r.placeholder and r.fallback_reason and r.model == "arima" for r in rows.values())
    assert [str(rows[1, s].date) for s in (1, 2, 10)] == ["2024-04-30", "2024-05-31", "2025-01-31"]
    # Smoothed: 100, 106, 101.2. The trend is 1.2 / 12, and January lies at 100 / (310 / 3) of the mean month.
    assert rows[1, 1].forecast == pytest.approx(101.3)
    assert rows[1, 10].forecast == pytest.approx((101.2 + 10 * 0.1) * 300 / 310)
    # Changes of 20 and -30 deviate by 25.
    assert rows[1, 1].upper - rows[1, 1].forecast == pytest.approx(1.64 * 25)
    assert rows[2, 1].forecast == 50 and rows[2, 1].lower == pytest.approx(50 - 1.64 * 5)


def test_settings_out_of_range_are_refused(spark, tmp_path):
    for wrong in ({"horizon": 3}, {"horizon": 53}, {"every": "daily"}):
        with pytest.raises(ValueError):
            models.period_forecast_job(spark, str(tmp_path), **wrong)


def test_outlook_scores_months_and_lists_campaigns(spark):
    month = "org_id long, month date"
    past = spark.createDataFrame([(1, day("2024-01-01"), 80.0), (1, day("2024-02-01"), 120.0), (2, day("2024-02-01"), 5.0)], f"{month}, amount double")
    ahead = [(1, day("2024-03-01"), 100.0), (1, day("2024-04-01"), 60.0), (1, day("2024-05-01"), 40.0), (2, day("2024-03-01"), 1.0)]
    plans = [(1, day("2024-04-01"), 9), (1, day("2024-04-01"), 7), (2, day("2024-04-01"), 8)]
    outlook = drought_outlook(
        spark.createDataFrame(ahead, f"{month}, forecast double"), past, spark.createDataFrame(plans, f"{month}, campaign_id long")
    )
    assert sorted((r.org_id, r.month.month, r.z, r.pct_drop, r.severity, r.campaigns) for r in outlook.collect()) == [
        (1, 3, 0.0, 0.0, "Normal", []), (1, 4, -2.0, 40.0, "Warning", [7, 9]), (1, 5, -3.0, 60.0, "Critical", []),
        (2, 3, 0.0, 80.0, "Normal", []),
    ]


def test_every_organization_gets_the_whole_horizon(spark, sf0001):
    rows = models.period_forecast_job(spark, sf0001, every="fortnightly", horizon=5, model="additive").collect()
    orgs = {r.org_id for r in read_table(spark, sf0001, "gifts").where("amount > 0").select("org_id").distinct().collect()}
    assert sorted((r.org_id, r.step) for r in rows) == sorted((o, s) for o in orgs for s in range(1, 6))
    assert all(r.lower <= r.forecast <= r.upper and r.date.weekday() == 6 for r in rows)
