"""Worked cases on small rows built here, with hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from givelens.functions.parsing import clean_amount, parse_date
from givelens.operators import drought as D
from givelens.operators import gifts as G
from givelens.operators import seasonality as SZ
from givelens.operators import series as SR
from givelens.operators import smoothing as SM
from givelens.operators import summary as S
from givelens.operators.donors import donor_churn
from givelens.operators.evaluation import best_model, model_scores, relative_rmse
from givelens.operators.rollups import monthly_rollup

D0 = dt.date


def monthly_frame(spark, amounts, year=2023, donors=None):
    rows = [(1, D0(year, m + 1, 1), float(a), (donors or [0] * 12)[m]) for m, a in enumerate(amounts)]
    return spark.createDataFrame(rows, "org_id BIGINT, month DATE, amount DOUBLE, donors BIGINT")


def test_drought_example(spark):
    amounts = [1000] * 12
    amounts[3], amounts[6] = 400, 100
    scored = D.monthly_zscore(monthly_frame(spark, amounts))
    alerts = {r["month"].month: r for r in D.drought_alerts(scored).collect()}
    assert set(alerts) == {4, 7}
    assert alerts[4]["z"] == pytest.approx(-1.6600, abs=1e-4)
    assert alerts[7]["z"] == pytest.approx(-2.7085, abs=1e-4)
    assert (alerts[4]["pct_drop"], alerts[4]["severity"]) == (54.3, "Warning")
    assert (alerts[7]["pct_drop"], alerts[7]["severity"]) == (88.6, "Critical")
    assert alerts[4]["period"] == "Apr 2023"
    status = D.drought_status(scored).first()
    assert (status["status"], status["alert_count"], status["baseline"]) == ("Critical", 2, 875.0)
    assert status["periods"] == ["Apr 2023", "Jul 2023"]
    worst = D.worst_drought(D.drought_alerts(scored)).first()
    assert worst["month"] == D0(2023, 7, 1)
    smallest = D.worst_drought(D.drought_alerts(scored), pick="smallest").first()
    assert smallest["month"] == D0(2023, 4, 1)


def test_flat_history_has_no_alerts(spark):
    scored = D.monthly_zscore(monthly_frame(spark, [500] * 12))
    assert D.drought_alerts(scored).count() == 0
    report = D.drought_report(scored).collect()
    assert all(r["z"] == 0 and not r["alert"] and r["severity"] == "Normal" for r in report)


def test_seasonality_example(spark):
    amounts = [100] * 12
    amounts[10], amounts[11] = 200, 150
    moy = SZ.month_of_year_average(monthly_frame(spark, amounts))
    fest = spark.createDataFrame([(11, "Autumn"), (12, "Winter")], "month INT, festival STRING")
    spikes = SZ.seasonal_spikes(moy, fest).orderBy("month_num").collect()
    assert [(r["month_num"], r["uplift_pct"], r["festival"]) for r in spikes] == [(11, 77.8, "Autumn"), (12, 33.3, "Winter")]
    assert moy.first()["grand_mean"] == pytest.approx(112.5)
    top = SZ.top_spikes(SZ.seasonal_spikes(moy, fest)).orderBy("rank").collect()
    assert [r["month_name"] for r in top] == ["November", "December"]


def test_churn_example(spark):
    rows = [(1, D0(2023, m, 1), 1.0, d) for m, d in zip(range(1, 5), [100, 80, 90, 45])]
    rows += [(2, D0(2023, m, 1), 1.0, d) for m, d in zip(range(1, 3), [100, 80])]
    m = spark.createDataFrame(rows, "org_id BIGINT, month DATE, amount DOUBLE, donors BIGINT")
    out = {r["org_id"]: r for r in donor_churn(m).collect()}
    a = out[1]
    assert (a["churn_rate"], a["retention_rate"], a["at_risk"], a["trend"], a["risk_level"]) == (23.3, 76.7, 6, "Declining", "moderate")
    b = out[2]
    assert (b["churn_rate"], b["retention_rate"], b["at_risk"], b["trend"], b["risk_level"]) == (15.0, 85.0, 0, None, "low")


def test_smoothing_example(spark):
    days = [D0(2022, 1, d) for d in (2, 9, 16, 23, 30)]
    s = spark.createDataFrame([(1, d, float(a)) for d, a in zip(days, [100, 120, 90, 150, 130])], "org_id BIGINT, period_end DATE, amount DOUBLE")
    sm = [r["smoothed"] for r in SM.exponential_smoothing(s).orderBy("period_end").collect()]
    assert sm == pytest.approx([100, 106, 101.2, 115.84, 120.088])
    st = SM.series_state(s).first()
    assert st["level"] == pytest.approx(120.088) and st["trend"] == pytest.approx(1.674)
    assert st["sigma"] == pytest.approx(35.6195, abs=1e-4)
    nb = SM.naive_backtest(s).first()
    assert (nb["rmse"], nb["mae"], nb["mape"]) == pytest.approx((36.4005, 32.5, 26.3462), abs=1e-4)
    season = spark.createDataFrame([(1, 1, 1.0)], "org_id BIGINT, month_num INT, seasonal_index DOUBLE")
    f = SM.smoothing_forecast(SM.series_state(s), season).orderBy("step").first()
    assert f["date"] == D0(2022, 2, 6)
    assert (f["forecast"], f["lower"], f["upper"]) == pytest.approx((121.762, 63.346, 180.178), abs=1e-3)


def test_one_week_series(spark):
    s = spark.createDataFrame([(1, D0(2022, 1, 2), 50.0)], "org_id BIGINT, period_end DATE, amount DOUBLE")
    nb = SM.naive_backtest(s).first()
    assert nb["rmse"] is None and nb["sigma"] == pytest.approx(5.0)
    split = SR.holdout_split(s).first()
    assert split["part"] == "train"


def test_calendar_and_weeks(spark):
    g = spark.createDataFrame(
        [(1, 1, D0(2022, 1, 3), 1.0), (2, 1, D0(2022, 1, 9), 2.0), (3, 1, D0(2022, 1, 24), 3.0)],
        "gift_id BIGINT, org_id BIGINT, gift_date DATE, amount DOUBLE",
    )
    daily = S.daily_profile(g.withColumn("donors", F.lit(None).cast("bigint")))
    aw = S.average_weekly(daily).first()
    assert (aw["weeks"], aw["avg_weekly"]) == (4, 1.5)
    series = SR.period_resample(g).orderBy("period_end").collect()
    assert [(r["period_end"], r["amount"]) for r in series] == [
        (D0(2022, 1, 9), 3.0), (D0(2022, 1, 16), 0.0), (D0(2022, 1, 23), 0.0), (D0(2022, 1, 30), 3.0)
    ]
    cal = G.with_calendar(spark.createDataFrame([(D0(2023, 1, 1),)], "date DATE")).first()
    assert (cal["week"], cal["year"], cal["dayofweek"], cal["month"], cal["is_festival"]) == (52, 2023, 6, 1, 0)


def test_asof_and_future_calendar(spark):
    daily = spark.createDataFrame(
        [(1, D0(2022, 1, 3), 1.0), (1, D0(2022, 1, 10), 2.0), (1, D0(2022, 1, 17), 3.0)],
        "org_id BIGINT, date DATE, amount DOUBLE",
    )
    rows = SR.asof_resample(daily).orderBy("anchor").collect()
    assert [(r["anchor"], r["amount"]) for r in rows] == [(D0(2022, 1, 9), 1.0), (D0(2022, 1, 16), 2.0)]
    last = spark.createDataFrame([(1, D0(2022, 5, 25))], "org_id BIGINT, last_date DATE")
    assert SR.future_calendar(last).orderBy("step").first()["date"] == D0(2022, 6, 5)
    assert SR.future_calendar(last, freq="2W").orderBy("step").first()["date"] == D0(2022, 6, 12)
    assert SR.future_calendar(last, freq="ME").orderBy("step").first()["date"] == D0(2022, 6, 30)


def test_dirty_amounts_and_dates(spark):
    texts = ["₹1,200.50", "-500", "Rs. 500", "1e5", "1.2.3", "n/a", "0", "$ 45.00", "12,000", "pending", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(clean_amount(F.col("t"))).collect()]
    assert got == [1200.5, -500.0, 500.0, 100000.0, None, None, 0.0, 45.0, 12000.0, None, None, None]
    digits = [r[0] for r in df.select(clean_amount(F.col("t"), "digits_only")).collect()]
    assert digits[:4] == [1200.5, 500.0, 0.5, 15.0]
    dates = ["2023-01-05", "2023/01/05", "01/05/2023", "2023-01-05 08:30:00", " 2023-01-05 ", "2023-13-01", "2023-02-30", "TBD", "5 Jan 2023"]
    dd = spark.createDataFrame([(t,) for t in dates], "t STRING").select(parse_date(F.col("t"))).collect()
    assert [r[0] for r in dd] == [D0(2023, 1, 5)] * 5 + [None] * 4


def test_dedupe_keeps_earliest_copy(spark):
    t = dt.datetime
    rows = [
        (1, 10, D0(2023, 1, 1), 5.0, t(2023, 1, 2)),
        (1, 10, D0(2023, 1, 1), 5.0, t(2023, 1, 1)),  # earlier re-delivery wins
        (1, 10, D0(2023, 1, 1), 5.0, t(2023, 1, 1)),  # exact copy
        (2, 10, D0(2023, 1, 1), None, t(2023, 1, 1)),
        (3, 10, D0(2023, 1, 1), -2.0, t(2023, 1, 1)),
        (4, None, D0(2023, 1, 1), 7.0, t(2023, 1, 1)),
    ]
    g = spark.createDataFrame(rows, "gift_id BIGINT, org_id BIGINT, gift_date DATE, amount DOUBLE, received_at TIMESTAMP")
    v = {r["gift_id"]: r for r in G.valid_gifts(g).collect()}
    assert set(v) == {1, 4} and v[1]["received_at"] == t(2023, 1, 1)
    q: dict = {}
    for r in G.quarantine(g).collect():
        q[(r["gift_id"], r["reason"])] = q.get((r["gift_id"], r["reason"]), 0) + r["copies"]
    assert q == {(1, "duplicate"): 2, (2, "missing_amount"): 1, (3, "non_positive_amount"): 1}


def test_impute_and_default_dimensions(spark):
    df = spark.createDataFrame([(1, 100.0), (2, 1000.0)], "gift_id BIGINT, amount DOUBLE")
    assert [r["donors"] for r in G.impute_donors(df).orderBy("gift_id").collect()] == [1, 3]
    with_cat = spark.createDataFrame([(1, None), (2, " food")], "gift_id BIGINT, category STRING")
    out = G.default_dimensions(with_cat).orderBy("gift_id").collect()
    assert [(r["campaign"], r["category"], r["region"]) for r in out] == [("Default", None, "All"), ("Default", " food", "All")]


CAMPAIGN_SCHEMA = "campaign_id BIGINT, budget DOUBLE, duration_days INT, historical_avg DOUBLE, month INT, past_campaigns INT, avg_donors DOUBLE"


def test_leaderboard_ranking(spark):
    board = spark.createDataFrame(
        [(1, "arima", 20.0, 5.0, 1.0, False), (1, "additive", 10.0, 4.0, 2.0, False),
         (1, "boosted", 10.0, 3.0, None, False), (1, "smoothing", 1.0, 1.0, 1.0, True),
         (2, "arima", 5.0, 5.0, 5.0, True), (2, "smoothing", 4.0, 4.0, 4.0, True)],
        "org_id BIGINT, model STRING, rmse DOUBLE, mae DOUBLE, mape DOUBLE, is_placeholder BOOLEAN",
    )
    best = {(r["org_id"], r["model"]): r["best"] for r in best_model(board).collect()}
    assert [k for k, v in best.items() if v] == [(1, "additive")]
    scores = {r["model"]: r for r in model_scores(board).filter("org_id = 1").collect()}
    assert [scores[m]["rmse_score"] for m in ("arima", "additive", "boosted")] == [0.0, 1.0, 1.0]
    assert scores["boosted"]["mape_score"] is None and "smoothing" not in scores
    rel = {(r["org_id"], r["model"]): r["relative_rmse"] for r in relative_rmse(board).collect()}
    assert rel[(1, "arima")] == pytest.approx(100.0) and rel[(1, "additive")] == pytest.approx(50.0)
    assert rel[(1, "smoothing")] == 0.0 and rel[(2, "arima")] == 0.0


def test_keyed_run_equals_separate_runs(spark):
    rows = [(k, D0(2023, m, 1), float(100 * k + m * (k + 1) ** 2 % 37), 1) for k in (1, 2) for m in range(1, 13)]
    m = spark.createDataFrame(rows, "org_id BIGINT, month DATE, amount DOUBLE, donors BIGINT")
    together = sorted(D.drought_report(D.monthly_zscore(m)).collect())
    apart = sorted(sum((D.drought_report(D.monthly_zscore(m.filter(F.col("org_id") == k))).collect() for k in (1, 2)), []))
    assert together == apart


def test_rollups_conserve_totals_and_ignore_partitioning(spark, sf0001):
    from givelens.plans.inputs import gifts_valid

    v = gifts_valid(spark, sf0001, ["org_id", "gift_date", "amount", "donors", "donor_id"])
    total = v.agg(F.sum("amount")).first()[0]
    m1 = monthly_rollup(v)
    m8 = monthly_rollup(v.repartition(13))
    assert m1.agg(F.sum("amount")).first()[0] == pytest.approx(total)
    assert sorted(m1.collect()) == sorted(m8.collect())


def test_exact_quantiles_match_brute_force(spark, monkeypatch):
    import numpy as np

    import givelens.operators.profile as P

    monkeypatch.setattr(P, "SELECT_LIMIT", 500)  # force several narrowing rounds
    rng = np.random.default_rng(3)
    # Heavy ties: one value holds a third of all rows.
    vals = np.concatenate([rng.lognormal(3, 1.5, 3000), np.full(2000, 7.0), rng.integers(0, 9, 1000).astype(float)])
    df = spark.createDataFrame([(float(x),) for x in vals] + [(None,)], "x DOUBLE")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = P.exact_quantiles(df, "x", len(vals), probs)
    assert got == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12)


def test_monthly_rollup_fill_gaps(spark):
    g = spark.createDataFrame(
        [(1, D0(2023, 1, 5), 10.0, 2, 7), (1, D0(2023, 4, 1), 5.0, None, None), (2, D0(2023, 2, 2), 1.0, 1, 8)],
        "org_id BIGINT, gift_date DATE, amount DOUBLE, donors BIGINT, donor_id BIGINT",
    )
    assert monthly_rollup(g).count() == 3
    rows = monthly_rollup(g, fill_gaps=True).orderBy("org_id", "month").collect()
    assert [(r["org_id"], r["month"].month, r["amount"], r["donors"], r["donor_ids"]) for r in rows] == [
        (1, 1, 10.0, 2, 1), (1, 2, 0.0, 0, 0), (1, 3, 0.0, 0, 0), (1, 4, 5.0, 0, 0), (2, 2, 1.0, 1, 1)
    ]


def test_holdout_split_modes(spark):
    s = spark.createDataFrame(
        [(1, D0(2022, 1, 2) + dt.timedelta(days=7 * i), float(i)) for i in range(10)]
        + [(2, D0(2022, 1, 2), 1.0)],
        "org_id BIGINT, period_end DATE, amount DOUBLE",
    )
    frac = {(r["org_id"], r["t"]): r["part"] for r in SR.holdout_split(s).collect()}
    assert [frac[(1, t)] for t in range(10)] == ["train"] * 8 + ["test"] * 2 and frac[(2, 0)] == "train"
    last = {(r["org_id"], r["t"]): r["part"] for r in SR.holdout_split(s, holdout="last").collect()}
    assert [last[(1, t)] for t in range(10)] == ["train"] * 9 + ["test"] and last[(2, 0)] == "train"


def test_rollup_and_seasonal_options(spark):
    g = spark.createDataFrame(
        [(1, D0(2023, 1, 5), 10.0, 5, None), (1, D0(2023, 1, 9), 30.0, 5, None), (1, D0(2023, 1, 9), 20.0, 7, None)],
        "org_id BIGINT, gift_date DATE, amount DOUBLE, donors BIGINT, donor_id BIGINT",
    )
    assert monthly_rollup(g).first()["donors"] == 17
    assert monthly_rollup(g, donors="distinct_values").first()["donors"] == 2
    moy = SZ.month_of_year_average(monthly_rollup(g))
    rows = spark.createDataFrame([(1, 20.0)], "org_id BIGINT, baseline DOUBLE")
    roi = {r["month_num"]: r["roi_pct"] for r in SZ.seasonal_roi(moy, baseline=rows).collect()}
    assert roi[1] == pytest.approx(200.0) and roi[2] == 0.0
    prof = {r["month_num"]: r for r in SZ.month_profile(moy, baseline=rows).collect()}
    assert prof[1]["is_spike"] and prof[5]["avg_amount"] == 20.0


def test_smoothing_forecast_keyed_by_region_equals_separate_runs(spark):
    rows = [(r, D0(2022, 1, 2) + dt.timedelta(days=7 * i), float((i * 37 + len(r) * 11) % 50 + 10))
            for r in ("north", "south") for i in range(30)]
    s = spark.createDataFrame(rows, "region STRING, period_end DATE, amount DOUBLE")
    season = spark.createDataFrame([], "region STRING, month_num INT, seasonal_index DOUBLE")
    keyed = SM.smoothing_forecast(SM.series_state(s, ["region"]), season, ["region"])
    together = sorted(tuple(r) for r in keyed.collect())
    apart = []
    for reg in ("north", "south"):
        one = s.filter(F.col("region") == reg)
        apart += [tuple(r) for r in SM.smoothing_forecast(SM.series_state(one, ["region"]), season, ["region"]).collect()]
    assert together == sorted(apart) and len(together) == 24


def test_weekdays_without_gifts_count(spark):
    daily = spark.createDataFrame([(1, D0(2024, 1, 1), 10.0), (1, D0(2024, 1, 8), 30.0), (2, D0(2024, 1, 3), 5.0)], "org_id BIGINT, date DATE, amount DOUBLE")
    found = {(r.org_id, r.weekday): (r.days, r.avg_amount, r.weekday_index) for r in S.weekday_pattern(daily).collect()}
    assert found == {(1, 0): (2, 20.0, 4.0), (2, 2): (1, 5.0, 1.0)} | {(1, d): (1, 0.0, 0.0) for d in range(1, 7)}
