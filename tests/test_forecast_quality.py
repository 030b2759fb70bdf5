"""Forecasts on series with planted structure: short histories, growing
intervals, sparse trend changes, failed models and long smoothed series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from givelens.operators import evaluation as EV
from givelens.operators import forecasters as FC
from givelens.operators import smoothing as SM
from givelens.operators.additive import AdditiveModel, sparse_solution

AHEAD = 12


def week_days(start: int, count: int) -> np.ndarray:
    return np.arange(18000 + 7 * start, 18000 + 7 * (start + count), 7).astype(float)


@pytest.mark.parametrize("weeks", [9, 20, 40, 80, 300])
def test_flat_series_stay_within_their_spread(weeks):
    random, inside, errors = np.random.default_rng(weeks), [], []
    for _ in range(60):
        days = week_days(int(random.integers(52)), weeks + AHEAD)
        y = 1000 + 100 * random.normal(size=len(days))
        model = AdditiveModel(days[:weeks], y[:weeks], {"Fair": set(days[days // 7 % 52 == 5])})
        low, high = model.interval(days[weeks:])
        inside.append((low <= y[weeks:]) & (y[weeks:] <= high))
        errors.append(np.abs(model.predict(days[weeks:]) - 1000))
    assert 0.7 <= np.mean(inside) <= 0.93
    assert np.median(errors) < 100 and np.mean(np.array(errors) < 200) > 0.95


def test_interval_grows_with_the_horizon():
    days = week_days(0, 200 + 52)
    y = 1000 + np.abs(np.arange(200) - 100) * 8 + np.random.default_rng(1).normal(size=200) * 20
    low, high = AdditiveModel(days[:200], y, {}).interval(days[200:])
    width = high - low
    assert width[-1] > 1.5 * width[0] and (np.diff(width[::13]) > 0).all()


def test_one_break_leaves_few_changes():
    days = week_days(0, 260)
    y = 1000 + np.maximum(np.arange(260) - 104, 0) * 10 + np.random.default_rng(2).normal(size=260) * 10
    model = AdditiveModel(days, y, {})
    assert 1 <= len(model.moving) <= len(model.changepoints) / 3
    near = np.abs(model.changepoints[model.moving] * 260 - 104) < 26
    assert np.abs(model.changes[model.moving][near]).sum() > 0.8 * np.abs(model.changes).sum()


def test_sparse_solution_is_optimal():
    random = np.random.default_rng(3)
    for size in (1, 4, 25):
        X = np.maximum(np.linspace(0, 1, 80)[:, None] - np.sort(random.random(size)), 0)
        quadratic, linear = X.T @ X, X.T @ random.normal(size=80) * 3
        x = sparse_solution(quadratic, linear, 0.4)
        pull = linear - quadratic @ x
        assert (np.abs(pull[x == 0]) <= 0.4 + 1e-6).all()
        assert np.allclose(pull[x != 0], 0.4 * np.sign(x[x != 0]), atol=1e-5)


def frame(spark, series: dict[int, np.ndarray]):
    first = dt.date(2019, 1, 6)
    rows = [(k, first + dt.timedelta(days=7 * i), float(v)) for k, xs in series.items() for i, v in enumerate(xs)]
    return spark.createDataFrame(rows, "org_id BIGINT, period_end DATE, amount DOUBLE")


def test_young_series_follows_the_season_of_the_others(spark):
    """Forty weeks up to October can't show that December is high; the other organizations can."""
    random = np.random.default_rng(4)
    weeks = np.arange(52 * 4 + 40)
    season = np.where((weeks % 52.18) >= 47, 1.8, 1.0)
    series = {k: 500 * k * season * (1 + 0.05 * random.normal(size=len(weeks))) for k in range(1, 9)}
    young = series[8][-40:]
    rows = frame(spark, series).where("org_id < 8")
    start = rows.agg({"period_end": "max"}).first()[0] - dt.timedelta(days=7 * 39)
    own = spark.createDataFrame([(8, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(young)], rows.schema)
    none = spark.createDataFrame([], "org_id BIGINT, period_end DATE, holiday STRING")
    found = {r.date: r.forecast for r in FC.additive_fits(rows.union(own), none).where("org_id = 8").collect()}
    late = [v for d, v in found.items() if d.month == 12]
    early = [v for d, v in found.items() if d.month < 11 or (d.month == 11 and d.day < 20)]
    assert np.mean(late) > 1.3 * np.mean(early)


def test_failed_models_are_scored_by_the_naive_rule(spark):
    series = frame(spark, {1: np.array([1.0, 3.0, 2.0, 5.0]), 2: np.array([4.0, 4.0, 4.0, 8.0])})
    fits = spark.createDataFrame(
        [(1, "ok", 1.5, 1.0, 50.0), (2, "failed", None, None, None)],
        "org_id BIGINT, status STRING, rmse DOUBLE, mae DOUBLE, mape DOUBLE",
    )
    naive = SM.naive_backtest(series)
    board = EV.leaderboard({"arima": fits}, naive, series.select("org_id").distinct())
    rows = {(r.org_id, r.model): (r.eval_method, r.fallback, r.best, r.mae) for r in board.collect()}
    assert rows[1, "arima"] == ("holdout_20pct", False, True, 1.0)
    assert rows[2, "arima"] == ("naive_one_step", True, False, pytest.approx(4 / 3))
    found = {r.org_id: r.mae for r in EV.fallback_metrics(fits, naive).collect()}
    assert found == {1: 1.0, 2: pytest.approx(4 / 3)}


@pytest.mark.parametrize("alpha", [0.3, 0.05, 1.0])
def test_long_series_smoothed_like_a_plain_loop(spark, alpha):
    values = np.random.default_rng(5).normal(size=100_000) * 50
    rows = spark.range(len(values)).selectExpr("1L AS org_id", "date_add(DATE'1900-01-01', CAST(id AS INT)) AS period_end", "id")
    data = spark.createDataFrame([(values.tolist(),)], "v array<double>").selectExpr("posexplode(v) AS (id, amount)")
    found = SM.exponential_smoothing(rows.join(data, "id").drop("id"), alpha=alpha).orderBy("period_end").toPandas()
    expected, s = [], values[0]
    for i, x in enumerate(values):
        s = x if i == 0 else alpha * x + (1 - alpha) * s
        expected.append(s)
    assert np.allclose(found["smoothed"], expected, rtol=1e-9, atol=1e-9)


def test_default_model_per_size_of_organization(spark):
    """Worked by hand: errors are percentages of a mean week of 100."""
    sizes = spark.createDataFrame([(1, 50, 100.0), (2, 99, 100.0), (3, 100, 100.0), (9, 5, 1.0)], "org_id long, gifts long, usual double")
    smoothing = spark.createDataFrame([(1, 40.0), (2, 60.0), (3, 10.0)], "org_id long, rmse double")
    fit = lambda rows: spark.createDataFrame(rows, "org_id long, status string, rmse double")
    fits = {
        "arima": fit([(1, "ok", 20.0), (2, "failed", None), (3, "failed", None)]),
        "additive": fit([(1, "ok", 30.0), (2, "ok", 50.0), (3, "ok", 11.0)]),
        "boosted": fit([(1, "ok", 90.0), (2, "ok", 90.0), (3, "ok", 11.0)]),
    }
    found = {(r.band, r.model): (r.organizations, r.failed, r.error_pct, r.is_default)
             for r in EV.accuracy_by_size(fits, smoothing, sizes).collect()}
    assert found == {
        ("under 100", "arima"): (2, 1, 40.0, True), ("under 100", "additive"): (2, 0, 40.0, False),
        ("under 100", "boosted"): (2, 0, 90.0, False), ("under 100", "smoothing"): (2, 0, 50.0, False),
        ("100-999", "arima"): (1, 1, 10.0, False), ("100-999", "additive"): (1, 0, 11.0, True),
        ("100-999", "boosted"): (1, 0, 11.0, False), ("100-999", "smoothing"): (1, 0, 10.0, False),
    }
