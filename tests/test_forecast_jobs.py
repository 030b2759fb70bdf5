"""Forecast jobs on planted gifts with known answers, and fits that are kept between runs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from givelens.operators import forecasters as FC
from givelens.operators.fit_store import kept_fits
from givelens.plans import models
from tests.test_forecast_periods import write_gifts

SUNDAY = dt.date(2022, 1, 2)


def week(i: int) -> str:
    return (SUNDAY + dt.timedelta(weeks=i)).isoformat()


def weekly(spark, series: dict[int, np.ndarray]):
    rows = [(k, SUNDAY + dt.timedelta(weeks=i), float(v)) for k, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "org_id long, period_end date, amount double")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """One organization with a long history, and one with five weeks."""
    random = np.random.default_rng(5)
    gifts = [(1, week(i), 500 + 50 * random.normal()) for i in range(100) for _ in range(2 + i % 3)]
    gifts += [(2, week(i), a) for i, a in enumerate([100.0, 120.0, 90.0, 150.0, 130.0])]
    return write_gifts(spark, str(tmp_path_factory.mktemp("gifts")), gifts)


def test_short_history_falls_back_to_smoothing(spark, folder):
    rows = {(r.org_id, r.step): r for r in models.forecast_with_fallback_job(spark, folder).collect()}
    assert len(rows) == 24
    short = rows[2, 1]
    assert short.placeholder and short.fallback_reason and short.model == "arima" and short.date == dt.date(2022, 2, 6)
    assert (short.forecast, short.lower, short.upper) == pytest.approx((121.762, 63.346, 180.178), abs=1e-3)
    fitted = {r.step: r.forecast for r in models.arima_forecast_job(spark, folder).where("org_id = 1").collect()}
    assert {s: rows[1, s].forecast for s in fitted} == fitted and len(fitted) == 12
    assert not any(rows[1, s].placeholder or rows[1, s].fallback_reason for s in fitted)


def test_report_has_naive_errors_where_the_model_failed(spark, folder):
    report = models.forecast_job(spark, folder).where("org_id = 2").first()
    assert (report.rmse, report.mae, report.mape) == pytest.approx((36.4005, 32.5, 26.3462), abs=1e-4)


def test_donor_forecast_counts_donors_and_needs_six_weeks(spark, folder):
    rows = models.donor_forecast_job(spark, folder).collect()
    assert {r.org_id for r in rows} == {1} and len(rows) == 12
    assert all(1.5 < r.forecast < 4.5 for r in rows)
    analytics = {r.org_id: (r.weeks, r.total_donors, r.forecast_ready) for r in models.donor_analytics_job(spark, folder).collect()}
    assert analytics == {1: (100, 299, True), 2: (5, 5, False)}


def test_stationarity_is_judged_on_the_training_weeks(spark):
    random = np.random.default_rng(2)
    still, walk = 100 + random.normal(size=200), 500 + np.cumsum(random.normal(size=200))
    leaves = np.concatenate([still[:160], 100 + 50 * np.arange(40)])
    found = {r.org_id: r for r in FC.stationarity(weekly(spark, {1: still, 2: walk, 3: leaves, 4: np.array([7.0])})).collect()}
    assert {k: (r.d, r.needs_differencing) for k, r in found.items()} == {1: (0, False), 2: (1, True), 3: (0, False), 4: (1, True)}
    assert found[1].adf_stat == found[3].adf_stat < found[1].critical_5pct < found[2].adf_stat
    assert found[4].adf_stat is None


def test_only_changed_series_are_fitted_again(spark, tmp_path):
    random, asked = np.random.default_rng(9), []
    series = {k: 100 + random.normal(size=60) for k in (1, 2, 3)} | {4: np.array([1.0, 2.0])}

    def run(pooled=False, settings=""):
        def fit(changed):
            asked.append(sorted(r.org_id for r in changed.select("org_id").distinct().collect()))
            return FC.arima_fits(changed)

        fits = kept_fits(fit, weekly(spark, series), str(tmp_path / f"fits-{pooled}"), pooled=pooled, settings=settings)
        return sorted((r.org_id, r.step or 0, r.forecast, r.status) for r in fits.collect())

    first = run()
    assert len(first) == 37 and run() == first
    series[2] = np.append(series[2], 130.0)
    second = run()
    assert [r for r in second if r[0] != 2] == [r for r in first if r[0] != 2]
    assert second == sorted((r.org_id, r.step or 0, r.forecast, r.status) for r in FC.arima_fits(weekly(spark, series)).collect())
    run(settings="other")
    assert asked == [[1, 2, 3, 4], [2], [1, 2, 3, 4]]
    asked.clear()
    run(pooled=True)
    series[3] = series[3][1:]
    assert len(run(pooled=True)) == 37
    run(pooled=True)
    assert asked == [[1, 2, 3, 4]] * 2


@pytest.mark.parametrize("job", [models.forecast_job, models.donor_analytics_job, models.org_forecast_accuracy_job])
def test_jobs_clean_the_gift_log_once(spark, folder, job):
    """All results come from the daily totals written first, so none reads the log again."""
    assert not [f for f in job(spark, folder).inputFiles() if "/gifts" in f]
