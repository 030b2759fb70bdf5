"""Model forecasters over keyed series, run as Spark jobs.

Input series have (keys, period_end, value), one row per period, zero-filled;
periods are weeks unless a ``frequency`` is given. Every forecaster scores a
chronological hold-out (the last 20% of periods), refits on the whole series
and forecasts ``horizon`` periods after the last. Output rows carry a status per key, so one key's failure never
affects another.

Series length follows the calendar, so every series is small.

* ``arima`` and ``boosted`` fit a few series at a time inside ``mapInPandas``.
* ``additive`` fits each key's series inside ``applyInPandas``.
* ``boosted`` grows trees for every key on lag features and predicts step by
  step, feeding each prediction back. With ``pooled`` all keys share one model,
  trained with ``pyspark.ml`` on their scaled series; that takes several Spark
  jobs a tree, so it is for many short histories that can't stand alone.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from givelens.functions.calendar import FESTIVAL_MONTHS
from givelens.functions.periods import WEEKLY, Frequency
from givelens.operators import arima as AR
from givelens.operators import boosting as BT
from givelens.operators.additive import YEAR_WEEKS, AdditiveModel
from givelens.operators.series import holdout_split, train_size
from givelens.session import ship_code

Keys = Sequence[str]
#: Rows as one list per column.
Columns = dict[str, list]

MODELS = ("arima", "additive", "boosted", "smoothing")
HORIZON = 12
TEST_FRAC = 0.2
EPS = 1e-9

FIT_FIELDS = [
    ("step", T.IntegerType()), ("date", T.DateType()), ("forecast", T.DoubleType()),
    ("lower", T.DoubleType()), ("upper", T.DoubleType()), ("rmse", T.DoubleType()),
    ("mae", T.DoubleType()), ("mape", T.DoubleType()), ("test_rows", T.LongType()),
    ("zero_actuals", T.LongType()), ("detail", T.StringType()), ("status", T.StringType()),
    ("reason", T.StringType()),
]


def spread_by_key(df: DataFrame, keys: Keys, per_core: int = 3) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``per_core`` partitions per core.

    Model fits are CPU-bound while their input is small, so adaptive
    execution would otherwise coalesce the shuffle into a few partitions and
    fit most series in one task. An explicit partition count is kept as is,
    and the grouped fit reuses this partitioning without another shuffle.
    """
    n = max(df.sparkSession.sparkContext.defaultParallelism * per_core, 1)
    # An earlier shuffle by the same keys into as many partitions would replace this one, and is coalesced.
    n += n == int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def fit_schema(series: DataFrame, keys: Keys) -> T.StructType:
    return T.StructType([series.schema[k] for k in keys] + [T.StructField(n, t) for n, t in FIT_FIELDS])


def _errors(actual: np.ndarray, pred: np.ndarray) -> dict:
    e = actual - pred
    return {
        "rmse": float(np.sqrt(np.mean(e * e))),
        "mae": float(np.mean(np.abs(e))),
        "mape": float(100.0 * np.mean(np.abs(e / (actual + EPS)))),
        "test_rows": int(len(actual)),
        "zero_actuals": int(np.sum(actual == 0)),
    }


def _dates_after(last: dt.date, horizon: int, frequency: Frequency) -> list[dt.date]:
    if not frequency.by_month:
        return [last + dt.timedelta(days=int(frequency.days) * s) for s in range(1, horizon + 1)]
    return [frequency.dates_after(pd.Series([last]), s)[0].date() for s in range(1, horizon + 1)]


def _rows(key: dict, last: dt.date, fc, lo, hi, metrics: dict, detail: str, frequency: Frequency) -> Columns:
    h = len(fc)
    same = {**key, **{n: metrics.get(n) for n in ("rmse", "mae", "mape", "test_rows", "zero_actuals")},
            "detail": detail, "status": "ok", "reason": None}
    return {
        **{n: [v] * h for n, v in same.items()}, "step": list(range(1, h + 1)), "date": _dates_after(last, h, frequency),
        **{n: np.asarray(v, float).tolist() for n, v in (("forecast", fc), ("lower", lo), ("upper", hi))},
    }


def _failed(key: dict, reason: str) -> Columns:
    row = {**key, **{n: None for n, _ in FIT_FIELDS}, "status": "failed", "reason": reason[:500] or "fit failed"}
    return {n: [v] for n, v in row.items()}


#: Series that are fitted side by side.
TOGETHER = 64


def whole_series(series: DataFrame, keys: Keys, value: str) -> DataFrame:
    """One row per key: ``days`` (since 1970-01-01) of its periods in order, and their ``values``."""
    point = F.struct(F.unix_date("period_end").alias("day"), F.col(value).cast("double").alias("value"))
    data = spread_by_key(series.select(*keys, "period_end", value), keys)
    points = data.groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("points"))
    return points.select(*keys, F.col("points.day").alias("days"), F.col("points.value").alias("values"))


def fitted_together(series: DataFrame, keys: Keys, value: str, schema: T.StructType,
                    fit: Callable[[list[dict], list[np.ndarray], list[np.ndarray]], Iterator[Columns]]) -> DataFrame:
    """Rows that ``fit`` makes of the keys, days and values of a few whole series at a time."""
    ship_code()
    keys = list(keys)
    types = {f.name: "float64" if isinstance(f.dataType, T.DoubleType) else object for f in schema}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                some = batch.iloc[first : first + TOGETHER]
                names = [{k: some[k].iloc[i] for k in keys} for i in range(len(some))]
                found = list(fit(names, [np.asarray(d) for d in some["days"]], [np.asarray(v, dtype=float) for v in some["values"]]))
                # One table for all: making a table takes longer than filling it. Whole numbers stay whole beside nulls.
                yield pd.DataFrame({n: pd.Series([v for rows in found for v in rows[n]], dtype=types[n]) for n in schema.names})

    return whole_series(series, keys, value).mapInPandas(run, schema)


def _train_size(n: int, test_frac: float) -> int:
    return max(int(math.floor(n * (1 - test_frac))), 1)


def _date(day: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(day))


def _arima_rows(horizon: int, test_frac: float, holdout: bool, last_resort: bool, frequency: Frequency):
    def rows(key: dict, days: np.ndarray, x: np.ndarray, fit, final) -> Columns:
        try:
            for one in (fit, final):
                if isinstance(one, Exception):
                    raise one
            n, n_train, metrics = len(x), _train_size(len(x), test_frac), {}
            if holdout and n > n_train:
                pred, _ = AR.forecast(fit, x[:n_train], n - n_train)
                metrics = _errors(x[n_train:], pred)
            fc, se = AR.forecast(final, x, horizon)
            if not (np.all(np.isfinite(fc)) and np.all(np.isfinite(se))):
                raise ValueError("non-finite forecast")
            detail = f"order={fit.p},{fit.d},{fit.q}"
            return _rows(key, _date(days[-1]), fc, fc - AR.Z80 * se, fc + AR.Z80 * se, metrics, detail, frequency)
        except Exception as exc:
            return _failed(key, f"{type(exc).__name__}: {exc}")

    def run(names: list[dict], days: list[np.ndarray], values: list[np.ndarray]) -> Iterator[Columns]:
        fits = best_orders([x[: _train_size(len(x), test_frac)] if holdout else x for x in values], last_resort)
        finals = list(fits)
        if holdout:
            fitted = [i for i, fit in enumerate(fits) if not isinstance(fit, Exception)]
            for i, final in zip(fitted, AR.refits([fits[i] for i in fitted], [values[i] for i in fitted])):
                finals[i] = final
        yield from map(rows, names, days, values, fits, finals)

    return run


def best_order(x: np.ndarray, last_resort: bool = False) -> AR.ArmaFit:
    """``best_orders`` of one series; an error is raised."""
    fit = best_orders([x], last_resort)[0]
    if isinstance(fit, Exception):
        raise fit
    return fit


def best_orders(series: Sequence[np.ndarray], last_resort: bool = False) -> list[AR.ArmaFit | Exception]:
    """Per series, the fit of the lowest AIC over p and q from 0 to 3 (ties: lower p, then q).

    Orders that the series is too short for fail like any other fit. If all
    fail it is ARIMA(1, d, 1), and with ``last_resort`` ARIMA(0, d, 0) after that.
    A series without any fit has the error instead.
    """
    def differences(x: np.ndarray) -> int:
        try:
            return AR.adf_test(x)[0]
        except Exception:
            return 1

    def simple(x: np.ndarray, d: int) -> AR.ArmaFit | Exception:
        for order in (1, 0) if last_resort else (1,):
            try:
                return AR.fit_order(x, order, d, order, start=order)
            except AR.FIT_ERRORS as exc:
                error = exc
        return error

    d = [differences(x) for x in series]
    orders = [(p, q) for p in range(AR.MAX_ORDER + 1) for q in range(AR.MAX_ORDER + 1)]
    fits = iter(AR.fit_orders(series, [(i, p, k, q, AR.MAX_ORDER) for i, k in enumerate(d) for p, q in orders]))
    found = []
    for x, k in zip(series, d):
        good = [f for f in islice(fits, len(orders)) if not isinstance(f, Exception)]
        found.append(min(good, key=lambda f: (round(f.aic, 9), f.p, f.q)) if good else simple(x, k))
    return found


def arima_fits(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", horizon: int = HORIZON,
               test_frac: float = TEST_FRAC, holdout: bool = True, last_resort: bool = False,
               frequency: Frequency = WEEKLY) -> DataFrame:
    """ARIMA forecast rows (status 'ok') or one 'failed' row per key."""
    fit = _arima_rows(horizon, test_frac, holdout, last_resort, frequency)
    return fitted_together(series, keys, value, fit_schema(series, keys), fit)


def order_search(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", test_frac: float = TEST_FRAC) -> DataFrame:
    """Per key on the training part: d, the lowest-AIC (p, q) and its AIC."""
    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
        T.StructField("aic", T.DoubleType()), T.StructField("train_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ])

    def run(names: list[dict], days: list[np.ndarray], values: list[np.ndarray]) -> Iterator[Columns]:
        trains = [x[: _train_size(len(x), test_frac)] for x in values]
        for key, x, f in zip(names, trains, best_orders(trains)):
            row = {**key, "train_rows": len(x)}
            if isinstance(f, Exception):
                row.update(p=None, d=None, q=None, aic=None, status=f"failed: {f}"[:200])
            else:
                row.update(p=f.p, d=f.d, q=f.q, aic=float(f.aic), status="ok")
            yield {n: [v] for n, v in row.items()}

    return fitted_together(series, keys, value, schema, run)


def stationarity(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", test_frac: float = TEST_FRAC) -> DataFrame:
    """ADF statistic, 5% critical value, chosen lag and d per key (training part)."""
    ship_code()
    keys = list(keys)
    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("adf_stat", T.DoubleType()), T.StructField("critical_5pct", T.DoubleType()),
        T.StructField("lags", T.IntegerType()), T.StructField("d", T.IntegerType()),
        T.StructField("needs_differencing", T.BooleanType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period_end")
        x = pdf[value].to_numpy(dtype=float)
        n_train = max(int(math.floor(len(x) * (1 - test_frac))), 1)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        try:
            d, stat, crit, lag = AR.adf_test(x[:n_train])
            row.update(adf_stat=[stat], critical_5pct=[crit], lags=[lag], d=[d])
        except Exception:
            row.update(adf_stat=[None], critical_5pct=[None], lags=[None], d=[1])
        row["needs_differencing"] = [row["d"][0] == 1]
        return pd.DataFrame(row)

    return spread_by_key(series.select(*keys, "period_end", value), keys).groupBy(*keys).applyInPandas(run, schema)


def _to_days(dates) -> np.ndarray:
    return np.array([(d - dt.date(1970, 1, 1)).days for d in dates], dtype=float)


#: Whole years that the shared yearly profile needs before it counts half.
PROFILE_YEARS = 4


def yearly_profile(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount",
                   frequency: Frequency = WEEKLY) -> np.ndarray:
    """How far each place in the year usually lies from its year's mean, as a share of it.

    Taken over all keys and their whole calendar years, and shrunk towards
    nothing where there are few. Only these figures, 53 at most, come to the driver.
    """
    year = Window.partitionBy(*keys, F.year("period_end"))
    rows = series.select(
        frequency.place(F.col("period_end")).alias("place"),
        (F.col(value) / F.avg(value).over(year) - 1).alias("departure"), F.count("*").over(year).alias("periods"),
        F.avg(value).over(year).alias("mean"),
    ).where((F.col("periods") >= frequency.per_year) & (F.col("mean") > 0))
    shrunk = F.sum("departure") / (F.count("*") + PROFILE_YEARS)
    profile = np.zeros(YEAR_WEEKS)
    for place, departure in rows.groupBy("place").agg(shrunk).collect():
        profile[place] = departure
    return profile


def _additive_group(keys: list[str], value: str, horizon: int, test_frac: float, train_profile: np.ndarray, profile: np.ndarray,
                    frequency: Frequency):
    def run(series: pd.DataFrame, hol: pd.DataFrame) -> pd.DataFrame:
        if series.empty:
            return pd.DataFrame({n: [] for n in keys + [f for f, _ in FIT_FIELDS]})
        series = series.sort_values("period_end")
        key = {k: series[k].iloc[0] for k in keys}
        try:
            days = _to_days(series["period_end"])
            x = series[value].to_numpy(dtype=float)
            holidays: dict[str, set[float]] = {}
            for name, week in zip(hol.get("holiday", []), hol.get("period_end", [])):
                holidays.setdefault(str(name), set()).add(float((week - dt.date(1970, 1, 1)).days))
            n = len(x)
            n_train = max(int(math.floor(n * (1 - test_frac))), 1)
            metrics: dict = {}
            m = AdditiveModel(days[:n_train], x[:n_train], holidays, train_profile, frequency)
            if n > n_train:
                metrics = _errors(x[n_train:], m.predict(days[n_train:]))
            m = AdditiveModel(days, x, holidays, profile, frequency)
            last = series["period_end"].iloc[-1]
            future = _to_days(_dates_after(last, horizon, frequency))
            fc = m.predict(future)
            lo, hi = m.interval(future)
            return pd.DataFrame(_rows(key, last, fc, lo, hi, metrics, f"holidays={len(holidays)}", frequency))
        except Exception as exc:
            return pd.DataFrame(_failed(key, f"{type(exc).__name__}: {exc}"))

    return run


def additive_fits(series: DataFrame, holiday_weeks: DataFrame, keys: Keys = ("org_id",), value: str = "amount",
                  horizon: int = HORIZON, test_frac: float = TEST_FRAC, frequency: Frequency = WEEKLY,
                  pool: DataFrame | None = None) -> DataFrame:
    """Additive-model forecast rows per key. ``holiday_weeks`` holds
    (keys, period_end, holiday): every period, past or future, that contains a
    holiday relevant to the key; the two inputs are co-grouped by key. All keys
    share one yearly profile, taken from the series in ``pool`` if given; that of the
    hold-out knows its training periods only."""
    ship_code()
    keys = list(keys)
    pool = series if pool is None else pool
    train = holdout_split(pool, keys, test_frac, value).where("part = 'train'")
    profiles = yearly_profile(train, keys, value, frequency), yearly_profile(pool, keys, value, frequency)
    fn = _additive_group(keys, value, horizon, test_frac, *profiles, frequency)
    s = spread_by_key(series.select(*keys, "period_end", value), keys).groupBy(*keys)
    h = spread_by_key(holiday_weeks.select(*keys, "period_end", "holiday"), keys).groupBy(*keys)
    return s.cogroup(h).applyInPandas(fn, fit_schema(series, keys))


# ---------------------------------------------------------------- boosted trees

BOOSTED_TREES = 200
BOOSTED_FEATURES = ["t", "month", "quarter", "festival", "lag1", "lag4", "roll4"]
HALF_WIDTH_Z = 1.64
# Boosting iterations between checkpoints of the running prediction errors:
# bounds the lineage a lost executor would replay, in the checkpoint folder.
BOOSTED_CHECKPOINT_INTERVAL = 10


def _scaled_features(series: DataFrame, keys: list[str], value: str, scale: DataFrame) -> DataFrame:
    """Lag features of every row, values divided by the key's scale."""
    from givelens.operators.series import lag_features

    f = lag_features(series.select(*keys, "period_end", value), keys, value).join(scale, keys)
    x0 = F.first(value).over(Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    f = f.withColumn("_x0", x0)
    s = F.col("_scale")
    return f.select(
        *keys, "period_end", "t", "month", "quarter", "festival", "_scale",
        (F.col(value) / s).alias("label"),
        (F.coalesce("lag1", "_x0") / s).alias("lag1"),
        (F.coalesce("lag4", "_x0") / s).alias("lag4"),
        (F.coalesce("roll4", "_x0") / s).alias("roll4"),
    )


def _gbt(trees: int):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    return Pipeline(stages=[
        VectorAssembler(inputCols=BOOSTED_FEATURES, outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="label", predictionCol="_pred", maxIter=trees,
                     stepSize=BT.RATE, maxDepth=BT.DEPTH, subsamplingRate=BT.SUBSAMPLE,
                     seed=BT.SEED, checkpointInterval=BOOSTED_CHECKPOINT_INTERVAL),
    ])


class TreeArrays:
    """The trees of a fitted boosted model as arrays, one row per tree and one column per node."""

    def __init__(self, description: str):
        """``description`` is the model's debug string: conditions and predictions, indented by depth."""
        trees, weights, parents = [], [], []
        for line in description.splitlines():
            text = line.strip()
            if match := re.match(r"Tree \d+ \(weight (\S+)\):", text):
                weights.append(float(match[1]))
                trees.append([])
                parents = []
            elif match := re.match(r"If \(feature (\d+) <= (\S+)\)", text):
                self._attach(trees[-1], parents)
                parents.append((len(trees[-1]), 0))
                trees[-1].append([int(match[1]), float(match[2]), 0, 0, 0.0])
            elif text.startswith("Else"):
                parents.append((parents.pop()[0], 1))
            elif match := re.match(r"Predict: (\S+)", text):
                self._attach(trees[-1], parents)
                trees[-1].append([0, 0.0, len(trees[-1]), len(trees[-1]), float(match[1])])
                while parents and parents[-1][1] == 1:
                    parents.pop()
        size = max(map(len, trees))
        nodes = np.array([tree + [[0, 0.0, 0, 0, 0.0]] * (size - len(tree)) for tree in trees])
        self.feature, self.left, self.right = (nodes[:, :, i].astype(int) for i in (0, 2, 3))
        self.threshold, self.value, self.weights = nodes[:, :, 1], nodes[:, :, 4], np.array(weights)

    @staticmethod
    def _attach(tree: list, parents: list) -> None:
        """Make the next node the left or right child of the open condition."""
        if parents:
            parent, side = parents[-1]
            tree[parent][2 + side] = len(tree)

    def predict(self, features: np.ndarray) -> np.ndarray:
        tree, row = np.arange(len(self.weights)), np.arange(len(features))[:, None]
        node = np.zeros((len(features), len(tree)), dtype=int)
        for _ in range(BT.DEPTH):
            low = features[row, self.feature[tree, node]] <= self.threshold[tree, node]
            node = np.where(low, self.left[tree, node], self.right[tree, node])
        return self.value[tree, node] @ self.weights


def _recursive(model, state: DataFrame, keys: list[str], frequency: Frequency) -> DataFrame:
    """Predict the periods after each key's history, all steps in one pass.

    ``state`` holds (keys, _scale, _t, _last, _hist, _h): the next position, the
    last period, the last four scaled values (oldest first) and the number of
    steps wanted. Each prediction is floored at 0 and appended to ``_hist``.
    Returns (keys, step, date, pred) in original units.
    """
    ship_code()
    trees = TreeArrays(model.stages[-1].toDebugString)
    festival = np.array([False, *(m in FESTIVAL_MONTHS for m in range(1, 13))])

    def ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for states in batches:
            if states.empty:
                continue
            history = np.array(states["_hist"].tolist(), dtype=float)
            for step in range(1, int(states["_h"].max()) + 1):
                date = frequency.dates_after(states["_last"], step)
                month = date.dt.month.to_numpy()
                features = np.column_stack([
                    states["_t"] + step - 1, month, (month + 2) // 3, festival[month], history[:, -1], history[:, 0],
                    history.sum(axis=1) / 4,
                ]).astype(float)
                found = np.maximum(trees.predict(features), 0.0)
                history = np.column_stack([history[:, 1:], found])
                rows = states[keys].assign(step=step, date=date.dt.date, pred=found * states["_scale"])
                yield rows[(states["_h"] >= step).to_numpy()]

    names = ", ".join(f"`{k}` {state.schema[k].dataType.simpleString()}" for k in keys)
    return state.mapInPandas(ahead, f"{names}, step int, date date, pred double")


def _state(features: DataFrame, keys: list[str], upto: DataFrame | None) -> DataFrame:
    """Recursion state after the last row of each key (or the last row before
    the key's cut-off position in ``upto``)."""
    f = features
    if upto is not None:
        f = f.join(upto, keys).filter(F.col("t") < F.col("_cut"))
    w = Window.partitionBy(*keys).orderBy("t")
    # The label of the last four rows, oldest first, padded with the first value.
    hist = F.collect_list("label").over(w.rowsBetween(-3, 0))
    f = f.withColumn("_h4", hist).withColumn("_first", F.first("label").over(w))
    last = f.groupBy(*keys).agg(F.max_by(F.struct("t", "period_end", "_h4", "_first", "_scale"), "t").alias("s"))
    pad = F.array_repeat(F.col("s._first"), F.greatest(F.lit(0), 4 - F.size("s._h4")))
    return last.select(
        *keys, F.col("s._scale").alias("_scale"), (F.col("s.t") + 1).alias("_t"),
        F.col("s.period_end").alias("_last"), F.concat(pad, F.col("s._h4")).alias("_hist"),
    )


def _boosted_rows(horizon: int, test_frac: float, trees: int, frequency: Frequency):
    def run(names: list[dict], days: list[np.ndarray], values: list[np.ndarray]) -> Iterator[Columns]:
        sizes = [_train_size(len(x), test_frac) for x in values]
        dates = [d.astype("datetime64[D]") for d in days]
        rows = [BT.history_rows(d, x) for d, x in zip(dates, values)]
        trains, lasts = [x[:n] for x, n in zip(values, sizes)], [d[-1] for d in dates] + [d[n - 1] for d, n in zip(dates, sizes)]
        steps = max(horizon, *(len(x) - n for x, n in zip(values, sizes)))
        ahead = np.column_stack([
            frequency.dates_after(pd.Series(np.array(lasts)), s).to_numpy().astype("datetime64[D]") for s in range(1, steps + 1)
        ])
        with np.errstate(all="ignore"):
            model = BT.BoostedTrees(rows + [r[:n] for r, n in zip(rows, sizes)], values + trains, trees)
            asked = [horizon] * len(values) + [len(x) - n for x, n in zip(values, sizes)]
            found = model.ahead(values + trains, ahead, np.array(asked))
        for i, (key, x, n) in enumerate(zip(names, values, sizes)):
            fc, tested = found[i, :horizon], found[len(names) + i, : len(x) - n]
            if not np.all(np.isfinite(fc)):
                yield _failed(key, "non-finite forecast")
                continue
            half = HALF_WIDTH_Z * 0.5 * np.std(model.residuals[i])
            metrics = _errors(x[n:], tested) if len(tested) else {}
            yield _rows(key, lasts[i].item(), fc, np.maximum(fc - half, 0.0), fc + half, metrics, f"trees={trees}", frequency)

    return run


def boosted_fits(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", horizon: int = HORIZON,
                 test_frac: float = TEST_FRAC, trees: int = BOOSTED_TREES, frequency: Frequency = WEEKLY,
                 pooled: bool = False) -> DataFrame:
    """Boosted-tree forecast rows per key, in the same layout as the other fits.

    Trees are grown on the key's training periods and scored on its hold-out by
    recursive prediction, then grown on all periods for the forecast. The bounds are
    ``±1.64 × ½ × population deviation`` of the in-sample residuals, floored at zero.
    """
    if pooled:
        return pooled_boosted_fits(series, keys, value, horizon, test_frac, trees, frequency)
    return fitted_together(series, keys, value, fit_schema(series, keys), _boosted_rows(horizon, test_frac, trees, frequency))


def pooled_boosted_fits(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", horizon: int = HORIZON,
                        test_frac: float = TEST_FRAC, trees: int = BOOSTED_TREES, frequency: Frequency = WEEKLY) -> DataFrame:
    """The same from one model of all keys.

    It is trained on the training weeks of all keys, each series
    divided by its training mean; it is scored on each key's hold-out by
    recursive prediction, then refitted on all weeks for the forecast. The
    bounds are ``±1.64 × ½ × population deviation`` of the key's in-sample
    residuals, floored at zero.
    """
    keys = list(keys)
    g = Window.partitionBy(*keys)
    pos = series.select(*keys, "period_end", value).withColumn("_n", F.count(F.lit(1)).over(g)).withColumn(
        "_t", (F.row_number().over(g.orderBy("period_end")) - 1)
    ).withColumn("_ntrain", train_size(F.col("_n"), test_frac))
    scale = pos.filter(F.col("_t") < F.col("_ntrain")).groupBy(*keys).agg(F.avg(value).alias("_mean")).select(
        *keys, F.when(F.col("_mean") > 0, F.col("_mean")).otherwise(F.lit(1.0)).alias("_scale")
    )
    feats = _scaled_features(series, keys, value, scale).persist()
    cuts = pos.groupBy(*keys).agg(F.first("_ntrain").alias("_cut"), F.first("_n").alias("_n"))
    train = feats.join(cuts, keys).filter(F.col("t") < F.col("_cut")).drop("_cut", "_n")
    # The hold-out model and the final model are independent; each fit runs
    # many small jobs, so submitting both at once overlaps their scheduling.
    with ThreadPoolExecutor(max_workers=2) as pool:
        holdout_future = pool.submit(_gbt(trees).fit, train)
        full_future = pool.submit(_gbt(trees).fit, feats)
        holdout_model, full_model = holdout_future.result(), full_future.result()
    test_state = _state(feats, keys, cuts.select(*keys, "_cut")).join(
        cuts.select(*keys, (F.col("_n") - F.col("_cut")).alias("_h")), keys
    ).filter(F.col("_h") > 0)
    max_h = max([r[0] for r in cuts.select(F.max(F.col("_n") - F.col("_cut"))).collect()] + [0]) or 0
    actual = pos.select(*keys, F.date_add("period_end", 0).alias("date"), F.col(value).alias("actual"))
    metrics = None
    if max_h > 0:
        pred = _recursive(holdout_model, test_state, keys, frequency)
        e = F.col("actual") - F.col("pred")
        metrics = pred.join(actual, [*keys, "date"]).groupBy(*keys).agg(
            F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
            (100.0 * F.avg(F.abs(e / (F.col("actual") + EPS)))).alias("mape"),
            F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("actual") == 0).alias("zero_actuals"),
        )
    resid = full_model.transform(feats).groupBy(*keys).agg(
        F.stddev_pop((F.col("label") - F.col("_pred")) * F.col("_scale")).alias("_sd")
    )
    fstate = _state(feats, keys, None).withColumn("_h", F.lit(horizon))
    fc = _recursive(full_model, fstate, keys, frequency).join(resid, keys)
    half = HALF_WIDTH_Z * 0.5 * F.coalesce(F.col("_sd"), F.lit(0.0))
    rows = fc.select(
        *keys, "step", "date", F.col("pred").alias("forecast"),
        F.greatest(F.col("pred") - half, F.lit(0.0)).alias("lower"), (F.col("pred") + half).alias("upper"),
    )
    if metrics is not None:
        rows = rows.join(metrics, keys, "left")
    else:
        rows = rows.select("*", *[F.lit(None).cast(t).alias(n) for n, t in [("rmse", "double"), ("mae", "double"), ("mape", "double"), ("test_rows", "bigint"), ("zero_actuals", "bigint")]])
    return rows.select(
        *keys, *[F.col(n).cast(t) for n, t in FIT_FIELDS[:10]],
        F.lit(f"trees={trees}").alias("detail"), F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"),
    )


def fit_forecasts(fits: DataFrame, keys: Keys, model: str) -> DataFrame:
    return fits.filter(F.col("status") == "ok").select(*keys, "step", "date", "forecast", "lower", "upper", F.lit(model).alias("model"))


def fit_metrics(fits: DataFrame, keys: Keys) -> DataFrame:
    """One row per key: status, reason and hold-out metrics."""
    return fits.groupBy(*keys).agg(
        F.first("status").alias("status"), F.first("reason", ignorenulls=True).alias("reason"),
        F.first("rmse", ignorenulls=True).alias("rmse"), F.first("mae", ignorenulls=True).alias("mae"),
        F.first("mape", ignorenulls=True).alias("mape"), F.first("detail", ignorenulls=True).alias("detail"),
    )
