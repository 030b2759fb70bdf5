"""Model tests: planted structure is recovered, intervals behave, the forest
ranks its training rows, and failures fall back per key."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from givelens.operators import arima as AR
from givelens.operators import forecasters as FC
from givelens.operators.additive import AdditiveModel


def ar1(n, phi, mu, seed, sd=5.0):
    rng = np.random.default_rng(seed)
    x = np.zeros(n)
    e = rng.normal(size=n) * sd
    for t in range(1, n):
        x[t] = phi * x[t - 1] + e[t]
    return x + mu


def test_unit_root_decision():
    assert AR.adf_test(ar1(300, 0.5, 100, 1))[0] == 0
    walk = np.cumsum(np.random.default_rng(2).normal(size=300)) + 50
    assert AR.adf_test(walk)[0] == 1


def test_ar1_forecast_decays_toward_mean():
    x = ar1(400, 0.7, 1000, 3)
    x[-1] = 1100.0  # end far above the mean
    fit = FC.best_order(x)
    fc, se = AR.forecast(fit, x, 12)
    mean = x.mean()
    gaps = np.abs(fc - mean)
    assert gaps[-1] < gaps[0] and gaps[-1] < 10
    assert np.all(np.diff(se) >= -1e-9)


def test_ma1_coefficient_recovered():
    e = np.random.default_rng(4).normal(size=600)
    x = e[1:] + 0.5 * e[:-1]
    fit = AR.fit_order(x, 0, 0, 1)
    assert fit.theta[0] == pytest.approx(0.5, abs=0.1)


def test_additive_model_shows_wave_and_holiday():
    days = np.arange(18000, 18000 + 7 * 260, 7, dtype=float)
    rng = np.random.default_rng(0)
    y = 1000 + 200 * np.sin(2 * np.pi * days / 365.25) + rng.normal(size=len(days)) * 20
    hol_weeks = set(days[(np.arange(len(days)) % 52) == 10])
    y[np.isin(days, list(hol_weeks))] += 500
    m = AdditiveModel(days[:200], y[:200], {"Fair": hol_weeks})
    future = days[200:]
    pred = m.predict(future)
    wave = np.sin(2 * np.pi * future / 365.25)
    assert np.corrcoef(pred, wave)[0, 1] > 0.8
    bump = np.isin(future, list(hol_weeks))
    assert bump.any() and pred[bump].mean() > pred[~bump].mean() + 300


def _series_frame(spark, series: dict[int, np.ndarray]):
    start = dt.date(2020, 1, 5)
    rows = [(k, start + dt.timedelta(days=7 * i), float(v)) for k, xs in series.items() for i, v in enumerate(xs)]
    return spark.createDataFrame(rows, "org_id BIGINT, period_end DATE, amount DOUBLE")


def test_arima_fits_per_key_with_failure_isolated(spark):
    s = _series_frame(spark, {1: ar1(150, 0.7, 500, 5), 2: ar1(150, 0.2, 300, 6), 3: np.array([5.0, 6.0, 7.0])})
    fits = FC.arima_fits(s).toPandas()
    ok = fits[fits.status == "ok"]
    assert sorted(ok.org_id.unique()) == [1, 2]
    assert (ok.groupby("org_id").size() == 12).all()
    assert (ok.lower <= ok.forecast).all() and (ok.forecast <= ok.upper).all()
    failed = fits[fits.org_id == 3]
    assert failed.status.tolist() == ["failed"] and failed.reason.iloc[0]


def test_interval_coverage_over_many_series(spark):
    rng = np.random.default_rng(7)
    series = {k: ar1(130, 0.6, 200, int(rng.integers(1_000_000))) for k in range(40)}
    s = _series_frame(spark, {k: v[:118] for k, v in series.items()})
    fc = FC.arima_fits(s, test_frac=0.2).filter("status = 'ok'").toPandas()
    hits = []
    for k, g in fc.groupby("org_id"):
        actual = series[k][118:130]
        g = g.sort_values("step")
        hits += list((actual >= g.lower.to_numpy()) & (actual <= g.upper.to_numpy()))
    assert 0.65 <= np.mean(hits) <= 0.95


def test_boosted_pooled_model_runs_per_key(spark):
    rng = np.random.default_rng(8)
    t = np.arange(80)
    series = {1: 100 + 20 * np.sin(t / 4) + rng.normal(size=80), 2: 50 + 5 * np.cos(t / 3) + rng.normal(size=80),
              3: np.array([1.0, 2.0, 3.0])}
    # A small forest keeps this test quick; the job itself uses 200 trees.
    fits = FC.boosted_fits(_series_frame(spark, series), trees=15).toPandas()
    ok = fits[fits.status == "ok"]
    assert sorted(ok.org_id.unique()) == [1, 2, 3] and (ok.groupby("org_id").size() == 12).all()
    assert (ok.forecast >= 0).all() and (ok.lower <= ok.forecast).all() and (ok.forecast <= ok.upper).all()
    assert ok.rmse.notna().all()


def test_forecasts_use_the_order_that_the_search_reports(spark):
    rng = np.random.default_rng(11)
    series = {k: np.abs(np.cumsum(rng.normal(size=40 + k)) * 20 + rng.gamma(0.3, 300, size=40 + k)) for k in range(1, 25)}
    s = _series_frame(spark, series | {90: np.arange(9.0) ** 2 % 7, 91: np.array([4.0])})
    found = {r.org_id: f"order={r.p},{r.d},{r.q}" for r in FC.order_search(s).where("status = 'ok'").collect()}
    used = {r.org_id: r.detail for r in FC.arima_fits(s).where("status = 'ok'").collect()}
    assert set(range(1, 25)) <= set(found) and used == found


def test_tree_arrays_predict_like_the_model(spark):
    rng = np.random.default_rng(12)
    rows = [(*map(float, rng.integers(0, 12, 4)), *map(float, rng.random(3)), float(rng.random() * 5)) for _ in range(400)]
    rows = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*FC.BOOSTED_FEATURES, "label"]))
    model = FC._gbt(12).fit(rows)
    expected = model.transform(rows).toPandas()
    trees = FC.TreeArrays(model.stages[-1].toDebugString)
    assert len(trees.weights) == 12
    assert np.allclose(trees.predict(expected[FC.BOOSTED_FEATURES].to_numpy()), expected["_pred"], rtol=1e-12)
