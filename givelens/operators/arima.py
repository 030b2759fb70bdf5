"""Per-series ARIMA kernel: unit-root test, order search, fit and forecast.

Spark runs this on a few weekly series at a time inside ``mapInPandas``;
a series holds about 52 rows per year whatever the number of gifts. All
orders of all these series are fitted together as arrays: each round takes one
step of every fit, so its cost in Python is shared.

* Differencing: augmented Dickey-Fuller regression with a constant, lag
  chosen by AIC (Said and Dickey, 1984), compared with the 5% critical value
  of MacKinnon (2010). d = 0 when the unit root is rejected, else 1.
* Fit: Hannan-Rissanen (1982) regressions as a start, refined by conditional
  least squares (Levenberg-Marquardt). Orders p, q in 0..3 are compared by
  AIC on a common sample; non-stationary or non-invertible fits are rejected.
* Forecast: recursive, with an interval from the psi weights (Box and
  Jenkins, 1970) at the two-sided 80% normal quantile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# Two-sided 80% normal quantile.
Z80 = 1.2815515655446004
# MacKinnon (2010), constant-only case, 5% level: beta_inf, beta_1, beta_2, beta_3.
ADF_CRIT_5PCT = (-2.86154, -2.8903, -4.2340, -40.040)
MAX_ORDER = 3
# Fits whose AR or MA roots come this close to the unit circle are rejected.
ROOT_LIMIT = 0.99
# What a fit raises that the series does not support.
FIT_ERRORS = (ValueError, np.linalg.LinAlgError, ArithmeticError)


@dataclass
class ArmaFit:
    d: int
    p: int
    q: int
    const: float
    phi: np.ndarray
    theta: np.ndarray
    sigma2: float
    aic: float
    w: np.ndarray  # the differenced series
    start: int  # its first row that counts

    @cached_property
    def resid(self) -> np.ndarray:
        """Residuals of the differenced series, zeros before the sample start."""
        n, start = len(self.w), self.start
        base = self.w[start:] - self.const
        for i, phi in enumerate(self.phi, start=1):
            base -= phi * self.w[start - i : n - i]
        # Over Python floats: far cheaper than indexing NumPy scalars one at a time.
        out, (t1, t2, t3) = [0.0] * start, [float(t) for t in self.theta] + [0.0] * (MAX_ORDER - self.q)
        e1 = e2 = e3 = 0.0
        for b in base.tolist():
            e1, e2, e3 = b - t1 * e1 - t2 * e2 - t3 * e3, e1, e2
            out.append(e1)
        return np.asarray(out)


def _ols(X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    return beta, y - X @ beta


def _nested_errors(X: np.ndarray, y: np.ndarray) -> list[float]:
    """Residual sum of squares of ``y`` on the first column of ``X``, the first two, and so on."""
    if len(y) > X.shape[1]:
        size = np.linalg.norm(X, axis=0)
        Q, R = np.linalg.qr(X / np.where(size > 0, size, 1.0))
        if np.abs(np.diag(R)).min() > 1e-7:
            along = Q.T @ y
            rest = y - Q @ along
            return (float(rest @ rest) + np.append(np.cumsum(along[:0:-1] ** 2)[::-1], 0.0)).tolist()
    rests = [_ols(X[:, :k], y)[1] for k in range(1, X.shape[1] + 1)]
    return [float(r @ r) for r in rests]


def adf_test(x: np.ndarray, max_lag: int | None = None) -> tuple[int, float, float, int]:
    """(d, statistic, 5% critical value, lag) of the ADF test with a constant."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    dx = np.diff(x)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, (n - 1) // 2 - 2))

    def design(k: int, start: int):
        rows = np.arange(start, n - 1)
        cols = [np.ones(len(rows)), x[rows]] + [dx[rows - j] for j in range(1, k + 1)]
        return np.column_stack(cols), dx[rows]

    if n - 1 - max_lag < 5:
        raise ValueError("series too short for a unit-root test")
    best_k, best_aic = 0, np.inf
    X, y = design(max_lag, max_lag)
    T = len(y)
    for k, ssr in enumerate(_nested_errors(X, y)[1:]):
        aic = T * math.log(max(ssr / T, 1e-300)) + 2 * (k + 2)
        if aic < best_aic - 1e-12:
            best_k, best_aic = k, aic
    X, y = design(best_k, best_k)
    beta, r = _ols(X, y)
    T, k = X.shape
    s2 = float(r @ r) / max(T - k, 1)
    xtx_inv = np.linalg.pinv(X.T @ X)
    se = math.sqrt(max(s2 * xtx_inv[1, 1], 1e-300))
    stat = float(beta[1] / se)
    b = ADF_CRIT_5PCT
    crit = b[0] + b[1] / T + b[2] / T**2 + b[3] / T**3
    return (0 if stat < crit else 1), stat, crit, best_k


#: Rows of coefficients tried at once, and tries to better them, before a fit ends.
MAX_STEPS, MAX_TRIES = 25, 8
#: Series are worked on in arrays whose length is a multiple of this, so that those of about the same length share them.
LENGTH_STEP = 64
#: Longest autoregression that gives a moving-average fit its start.
LONG_LAG = 2 * MAX_ORDER + 3
#: A fit that is asked for: the place of its series, p, d, q and the first row that counts.
Asked = tuple[int, int, int, int, int]


def _lagged(series: Sequence[np.ndarray], lags: Sequence[int | None], starts: np.ndarray, length: int) -> np.ndarray:
    """The lags of each series (None: ones) as (series, lag, time), zero before its start. All series end together."""
    found = np.zeros((len(series), len(lags), length))
    for rows, w, start in zip(found, series, starts):
        n = len(w)
        for row, lag in zip(rows, lags):
            row[length - n + start :] = 1.0 if lag is None else w[start - lag : n - lag]
    return found


def _regressions(X: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least squares coefficients of every ``y`` on the rows of its ``X``."""
    products = X @ X.transpose(0, 2, 1)
    scale = np.sqrt(np.einsum("sii->si", products))
    scale[~(scale > 0)] = 1.0
    products /= scale[:, :, None] * scale[:, None, :]
    fine = np.isfinite(products).all(axis=(1, 2))
    products[~fine] = 0.0
    fine &= np.linalg.eigvalsh(products)[:, 0] > 1e-6
    products[~fine] = np.eye(X.shape[1])
    beta = np.linalg.solve(products, (X @ y[:, :, None]) / scale[:, :, None])[:, :, 0] / scale
    for i in np.flatnonzero(~fine):
        beta[i] = _ols(X[i].T, y[i])[0]
    return beta


class _SameOrder:
    """Conditional least squares fits of one order to several series, by Levenberg-Marquardt steps taken together.

    Every round tries new coefficients for each open fit, and with them the slopes there: ``fill`` writes the rows
    whose moving-average part is to be taken off, ``take`` gets them back.
    """

    def __init__(self, places: np.ndarray, lags: np.ndarray, beta: np.ndarray, q: int):
        self.q, self.open, self.lags = q, places, np.ascontiguousarray(lags.transpose(1, 2, 0))
        self.tried, self.beta, self.ssr = beta, beta, np.full(len(beta), np.inf)
        self.products = np.zeros((len(beta), beta.shape[1] + 1, beta.shape[1] + 1))
        self.damping, self.steps, self.tries = np.full(len(beta), 1e-2), np.full(len(beta), -1), np.zeros(len(beta), dtype=int)

    def size(self) -> tuple[int, int]:
        return self.beta.shape[1] + 1, len(self.open)

    def fill(self, rows: np.ndarray, thetas: np.ndarray) -> None:
        """``rows``: (time, moved coefficient, fit), the first with none moved; ``thetas``: (lag, moved coefficient, fit)."""
        tried, plain = self.tried.T, self.beta.shape[1] - self.q
        self.moves = 1e-6 * np.maximum(1.0, np.abs(self.beta if self.steps[0] < 0 else self.tried)).T
        centre = self.lags[0].copy()
        for lag, b in zip(self.lags[1:], tried):
            centre -= b * lag
        rows[:] = centre[:, None]
        for i in range(plain):
            rows[:, i + 1] -= self.moves[i] * self.lags[i + 1]
        for j in range(self.q):
            thetas[j] = tried[plain + j]
            thetas[j, plain + j + 1] += self.moves[plain + j]

    def take(self, rows: np.ndarray, found: dict[int, tuple[np.ndarray, float]]) -> None:
        rest = np.ascontiguousarray(rows.transpose(2, 1, 0))
        rest[:, 1:] -= rest[:, :1]
        rest[:, 1:] /= self.moves.T[:, :, None]
        products = rest @ rest.transpose(0, 2, 1)
        ssr = products[:, 0, 0]
        better = np.isfinite(ssr) & (ssr < self.ssr)
        gain = np.where(self.steps >= 0, (self.ssr - ssr) / np.maximum(self.ssr, 1e-300), 1.0)
        lost = ~better & (self.steps < 0)
        self.beta = np.where(better[:, None], self.tried, self.beta)
        self.products = np.where(better[:, None, None], products, self.products)
        self.ssr = np.where(better, ssr, self.ssr)
        self.damping = np.where(better, np.maximum(self.damping / 10, 1e-9), self.damping * 10)
        self.steps, self.tries = self.steps + better, np.where(better, 0, self.tries + 1)
        ended = lost | (self.tries == MAX_TRIES) | (better & ((gain < 1e-10) | (self.steps == MAX_STEPS)))
        if ended.any():
            found.update(zip(self.open[ended].tolist(), zip(self.beta[ended], self.ssr[ended].tolist())))
            for name in ("open", "beta", "products", "ssr", "damping", "steps", "tries"):
                setattr(self, name, getattr(self, name)[~ended])
            self.lags = self.lags[:, :, ~ended]
        slopes, pull = self.products[:, 1:, 1:].copy(), self.products[:, 1:, 0]
        diagonal = np.einsum("sii->si", slopes)
        diagonal += self.damping[:, None] * (diagonal + 1e-12)
        self.tried = self.beta + _solved(slopes, -pull)


def _solved(matrices: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions of many small systems; NaN where there is none."""
    try:
        return np.linalg.solve(matrices, right[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        if len(matrices) == 1:
            return np.full(right.shape, np.nan)
        return np.concatenate([_solved(matrices[i : i + 1], right[i : i + 1]) for i in range(len(matrices))])


def _take_steps(orders: list[_SameOrder], length: int) -> dict[int, tuple[np.ndarray, float]]:
    """Coefficients and residual sum of squares by place, when all fits of ``orders`` have ended."""
    found: dict[int, tuple[np.ndarray, float]] = {}
    orders = sorted(orders, key=lambda order: -order.q)
    while orders:
        sizes = [order.size() for order in orders]
        ends = np.cumsum([moved * fits for moved, fits in sizes])
        e, thetas = np.zeros((MAX_ORDER + length, ends[-1])), np.zeros((MAX_ORDER, ends[-1]))
        views = []
        for order, end, size in zip(orders, ends, sizes):
            here = slice(end - size[0] * size[1], end)
            views.append(e[MAX_ORDER:, here].reshape(length, *size))
            order.fill(views[-1], part := np.zeros((MAX_ORDER, *size)))
            thetas[:, here] = part.reshape(MAX_ORDER, -1)
        # The orders with the most lags come first, so each lag concerns the first rows only.
        for_lag = []
        for lag in range(1, orders[0].q + 1):
            width = max(end for order, end in zip(orders, ends) if order.q >= lag)
            for_lag.append((lag, thetas[lag - 1, :width], list(e[:, :width]), np.empty(width)))
        for t in range(MAX_ORDER, len(e)):
            for lag, theta, rows, product in for_lag:
                np.multiply(theta, rows[t - lag], out=product)
                np.subtract(rows[t], product, out=rows[t])
        for order, view in zip(orders, views):
            order.take(view, found)
        orders = [order for order in orders if len(order.open)]
    return found


def _stable(coefs: np.ndarray) -> np.ndarray:
    """Per row, whether all roots of 1 - c1 z - ... - ck z^k lie outside the unit circle."""
    count, k = coefs.shape
    if k == 0:
        return np.ones(count, dtype=bool)
    known = np.isfinite(coefs).all(axis=1)
    m = np.zeros((count, k, k))
    m[:, 0], m[:, 1:, :-1] = np.where(known[:, None], coefs, 0.0), np.eye(k - 1)
    return known & (np.abs(np.linalg.eigvals(m)) < ROOT_LIMIT).all(axis=1)


def _starting(series: list[np.ndarray], starts: np.ndarray, p: int, q: int, const: bool, length: int, long: dict) -> np.ndarray:
    """First coefficients: a regression on the lags and on the lagged residuals of a long autoregression, kept in ``long``."""
    lags, k = ([None] if const else []) + list(range(1, p + 1)), int(const) + p + q
    sizes = np.array([len(w) for w in series])
    m = np.minimum(max(p + q + 3, 6), (sizes - 1) // 3) if q else np.zeros(len(series), dtype=int)
    first = np.maximum(starts, q + m)
    first = np.where(sizes - first < k + 1, starts, first)
    X = np.zeros((len(series), k, length))
    X[:, : k - q] = _lagged(series, lags, first, length)
    for lag in np.unique(m[m > 0]):
        new = [i for i in np.flatnonzero(m == lag) if (id(series[i]), lag) not in long]
        enough = [i for i in new if sizes[i] - lag > lag + 2]
        long.update({(id(series[i]), lag): np.zeros(length) for i in new})
        if enough:
            some, at = [series[i] for i in enough], np.full(len(enough), lag)
            Z = _lagged(some, [0, None, *range(1, lag + 1)], at, length)
            rest = Z[:, 0] - np.einsum("sk,skt->st", _regressions(Z[:, 1:], Z[:, 0]), Z[:, 1:])
            long.update({(id(w), lag): row for w, row in zip(some, rest)})
    for i in range(len(series) if q else 0):
        rest, begin = long.get((id(series[i]), m[i]), np.zeros(length)), length - sizes[i] + first[i]
        for j in range(1, q + 1):
            X[i, k - q + j - 1, begin:] = rest[begin - j : length - j]
    return _regressions(X, _lagged(series, [0], first, length)[:, 0]) if k else np.zeros((len(series), 0))


def fit_orders(series: Sequence[np.ndarray], asked: Sequence[Asked]) -> list[ArmaFit | Exception]:
    """ARIMA fits by conditional least squares, or the error of each that fails; a constant is estimated only when d = 0.

    All fits go on together, which changes none of them.
    """
    result: list = [ValueError("not enough rows for this order")] * len(asked)
    groups: dict[tuple, list[int]] = {}
    differenced: dict[tuple[int, int], np.ndarray] = {}
    for place, (at, p, d, q, start) in enumerate(asked):
        if (at, d) not in differenced:
            differenced[at, d] = np.diff(np.asarray(series[at], dtype=float), n=d)
        n = len(differenced[at, d])
        if n - start >= int(d == 0) + p + q + 2:
            groups.setdefault((-(-n // LENGTH_STEP) * LENGTH_STEP, p, q, d == 0), []).append(place)
    with np.errstate(all="ignore"):
        for length in {key[0] for key in groups}:
            found, moving, long = {}, [], {}
            for (_, p, q, const), places in ((k, v) for k, v in groups.items() if k[0] == length):
                some = [differenced[asked[i][0], asked[i][2]] for i in places]
                starts = np.array([asked[i][4] for i in places])
                beta = _starting(some, starts, p, q, const, length, long)
                lags = _lagged(some, [0, *([None] if const else []), *range(1, p + 1)], starts, length)
                if q:
                    moving.append(_SameOrder(np.array(places), lags, beta, q))
                else:
                    rest = lags[:, 0] - np.einsum("sk,skt->st", beta, lags[:, 1:])
                    found.update(zip(places, zip(beta, np.einsum("st,st->s", rest, rest).tolist())))
            found.update(_take_steps(moving, length))
            for (_, p, q, const), places in ((k, v) for k, v in groups.items() if k[0] == length):
                betas = np.array([found[i][0] for i in places]).reshape(len(places), -1)
                plain = int(const) + p
                stable = _stable(betas[:, int(const) : plain]) & _stable(-betas[:, plain:])
                for i, beta, good in zip(places, betas, stable):
                    at, _, d, _, start = asked[i]
                    result[i] = _fit(differenced[at, d], p, d, q, start, beta, found[i][1]) if good else ValueError(
                        "non-stationary or non-invertible fit")
    return result


def _fit(w: np.ndarray, p: int, d: int, q: int, start: int, beta: np.ndarray, ssr: float) -> ArmaFit | Exception:
    rows, const = len(w) - start, int(d == 0)
    aic = rows * math.log(max(ssr / rows, 1e-300)) + 2 * (len(beta) + 1)
    if not math.isfinite(aic):
        return ValueError("fit did not converge")
    return ArmaFit(d, p, q, float(beta[0]) if const else 0.0, beta[const : const + p], beta[const + p :], ssr / rows, aic, w, start)


def fit_order(x: np.ndarray, p: int, d: int, q: int, start: int = MAX_ORDER) -> ArmaFit:
    """One fit; an error is raised."""
    fit = fit_orders([x], [(0, p, d, q, start)])[0]
    if isinstance(fit, Exception):
        raise fit
    return fit


def refits(fits: Sequence[ArmaFit], series: Sequence[np.ndarray]) -> list[ArmaFit]:
    """The orders of ``fits`` on longer series.

    If the new coefficients are rejected, the old ones stay and only the
    residuals are taken from the longer series.
    """
    starts = [min(MAX_ORDER, max(f.p, f.q)) if len(f.w) <= 2 * MAX_ORDER else MAX_ORDER for f in fits]
    found = fit_orders(series, [(i, f.p, f.d, f.q, start) for i, (f, start) in enumerate(zip(fits, starts))])
    for i, (old, x, start) in enumerate(zip(fits, series, starts)):
        if isinstance(found[i], Exception):
            kept = replace(old, w=np.diff(np.asarray(x, dtype=float), n=old.d), start=start)
            e = kept.resid[start:]
            found[i] = replace(kept, sigma2=float(e @ e) / len(e))
    return found


def forecast(fit: ArmaFit, x: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and their standard errors ``horizon`` steps ahead."""
    x = np.asarray(x, dtype=float)
    p, q = len(fit.phi), len(fit.theta)
    hist, errs = np.diff(x[-MAX_ORDER - fit.d :], n=fit.d).tolist(), fit.resid[-MAX_ORDER:].tolist()
    phi, theta = fit.phi.tolist(), fit.theta.tolist()
    out = []
    for _ in range(horizon):
        v = fit.const
        for i in range(p):
            v += phi[i] * hist[-i - 1]
        for j in range(q):
            v += theta[j] * errs[-j - 1]
        hist.append(v)
        errs.append(0.0)
        out.append(v)
    wf = np.asarray(out)
    psi = [1.0] + [0.0] * (horizon - 1)
    for j in range(1, horizon):
        v = theta[j - 1] if j <= q else 0.0
        for i in range(1, min(j, p) + 1):
            v += phi[i - 1] * psi[j - i]
        psi[j] = v
    psi = np.array(psi)
    if fit.d:
        level = x[-1] + np.cumsum(wf)
        psi = np.cumsum(psi)
    else:
        level = wf
    se = np.sqrt(fit.sigma2 * np.cumsum(psi**2))
    return level, se
