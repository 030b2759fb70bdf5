"""Per-series additive model: changepoint trend, yearly seasonality, holidays.

Follows the decomposable model of Taylor and Letham (2018): a piecewise-linear
trend with possible changepoints in the first 80% of the history, yearly
seasonality, and one indicator per holiday. Changes of the trend have a Laplace
prior, so most of them are exactly zero. Weekly seasonality is omitted: the
series are weekly.

A short history can't tell its seasons from its trend. So the season starts from
a yearly profile that all series share, and a series departs from it only as far
as its own years bear out. The interval takes in the noise, the uncertainty of
the fitted terms and simulated future changes of the trend, so it grows.
"""

from __future__ import annotations

import numpy as np

from givelens.functions.periods import WEEKLY, Frequency

#: Scales of the priors, where 1 is the mean size of the values: on changes of the
#: trend and on the trend itself (per history, or per year if that is longer), on the
#: weight of the shared profile around 1, on own yearly waves, and on holidays.
CHANGEPOINT_PRIOR = 0.15
TREND_PRIOR = 0.5
PROFILE_PRIOR = 0.5
SEASONALITY_PRIOR = 0.5
HOLIDAY_PRIOR = 1.0
#: Years of history after which a series' own seasons are trusted in full.
SEASON_YEARS = 2.0
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER = 10
YEAR_DAYS = 365.25
INTERVAL = 0.8
SIMULATIONS = 1000
SEED = 17
#: Places of the shared yearly profile: weeks since January 1st.
YEAR_WEEKS = 53


def sparse_solution(quadratic: np.ndarray, linear: np.ndarray, penalty: float) -> np.ndarray:
    """The ``x`` with the least ``x'Qx / 2 - c'x + penalty * |x|``; most of it is exactly zero.

    Feature-sign search: the entry that gains most by leaving zero is let go,
    and the free entries are solved for as long as none changes its sign on the
    way. The first that would goes back to zero.
    """
    x, sign = np.zeros(len(linear)), np.zeros(len(linear))
    quadratic = quadratic + np.diag(1e-9 * np.diag(quadratic) + 1e-12)
    for _ in range(20 * len(linear)):
        pull = linear - quadratic @ x
        gain = np.where(sign == 0, np.abs(pull) - penalty, 0.0)
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(penalty, 1.0):
            break
        sign[best] = np.sign(pull[best])
        while np.any(sign):
            free = np.flatnonzero(sign)
            goal = np.linalg.solve(quadratic[np.ix_(free, free)], linear[free] - penalty * sign[free])
            crossing = goal * sign[free] < 0
            if not crossing.any():
                x[free] = goal
                break
            start = x[free]
            share = np.where(crossing, start / np.where(crossing, start - goal, 1.0), np.inf)
            first = int(np.argmin(share))
            x[free] = start + share[first] * (goal - start)
            x[free[first]], sign[free[first]] = 0.0, 0.0
    return x


class AdditiveModel:
    """Fitted additive model over day numbers (days since 1970-01-01).

    ``profile`` has the usual departure from the yearly mean, as a share of it,
    for each place in the year; without one all are alike. ``days`` are the
    labels of periods of one ``frequency``.
    """

    def __init__(self, days: np.ndarray, y: np.ndarray, holidays: dict[str, set[float]], profile: np.ndarray | None = None,
                 frequency: Frequency = WEEKLY):
        days, y = np.asarray(days, dtype=float), np.asarray(y, dtype=float)
        self.t0, self.frequency = days[0], frequency
        self.order = min(YEARLY_ORDER, frequency.per_year // 2)
        self.span = max(days[-1] - days[0], YEAR_DAYS)
        self.scale = float(np.mean(np.abs(y))) or 1.0
        self.profile = np.zeros(YEAR_WEEKS) if profile is None else np.asarray(profile, dtype=float)
        self.holidays = {name: weeks for name, weeks in sorted(holidays.items()) if not weeks.isdisjoint(days)}
        early = max(int(len(days) * CHANGEPOINT_RANGE), 1)
        count = min(N_CHANGEPOINTS, early - 1)
        self.changepoints = self._t(days[np.linspace(0, early - 1, count + 1).round().astype(int)[1:]])

        trust = min(1.0, (days[-1] - days[0]) / YEAR_DAYS / SEASON_YEARS) ** 2
        waves = np.repeat(SEASONALITY_PRIOR * trust / np.arange(1, self.order + 1), 2)
        spread = np.concatenate([[1e3, TREND_PRIOR, PROFILE_PRIOR], waves, np.full(len(self.holidays), HOLIDAY_PRIOR)])
        prior = 1 / np.maximum(spread, 1e-6) ** 2
        X, hinges = self._smooth(days), self._hinges(days)
        ys = y / self.scale - X[:, 2]  # the shared profile has weight 1 unless the series says otherwise
        variance = float(np.var(ys)) + 1e-6
        for _ in range(6):
            # The smooth terms are solved for, whatever the changes; what is left depends on the changes alone.
            inverse = np.linalg.inv(X.T @ X + variance * np.diag(prior))
            left = hinges - X @ (inverse @ (X.T @ hinges))
            self.changes = np.zeros(hinges.shape[1])
            if len(self.changes):
                self.changes = sparse_solution(hinges.T @ left, left.T @ ys, variance / CHANGEPOINT_PRIOR)
            self.beta = inverse @ (X.T @ (ys - hinges @ self.changes))
            rest = ys - X @ self.beta - hinges @ self.changes
            used = float(np.sum(inverse * (X.T @ X))) + np.count_nonzero(self.changes)
            variance = max(float(rest @ rest) / max(len(ys) - used, 1.0), 1e-10)
        self.moving = np.flatnonzero(self.changes)
        both = np.hstack([X, hinges[:, self.moving]])
        bend = np.full(len(self.moving), 1 / (2 * CHANGEPOINT_PRIOR**2))
        self.covariance = variance * np.linalg.inv(both.T @ both + variance * np.diag(np.append(prior, bend)))
        self.sigma = float(np.sqrt(variance)) * self.scale
        if not np.all(np.isfinite(self.beta)):
            raise ValueError("additive fit did not converge")

    def _t(self, days: np.ndarray) -> np.ndarray:
        return (np.asarray(days, dtype=float) - self.t0) / self.span

    def _smooth(self, days: np.ndarray) -> np.ndarray:
        """Level, trend, shared profile, own waves and holidays."""
        angle = 2 * np.pi * np.outer(days, np.arange(1, self.order + 1)) / YEAR_DAYS
        waves = np.stack([np.sin(angle), np.cos(angle)], axis=2).reshape(len(days), -1)
        marks = [np.isin(days, list(weeks)).astype(float) for weeks in self.holidays.values()]
        return np.column_stack([np.ones(len(days)), self._t(days), self.profile[self.frequency.places(days)], waves, *marks])

    def _hinges(self, days: np.ndarray) -> np.ndarray:
        return np.maximum(self._t(days)[:, None] - self.changepoints, 0.0)

    def predict(self, days: np.ndarray) -> np.ndarray:
        X = self._smooth(np.asarray(days, dtype=float))
        return (X @ self.beta + X[:, 2] + self._hinges(days) @ self.changes) * self.scale

    def interval(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the 80% interval at days after the history.

        The trend may change again as often as it could before, by the mean
        size of the changes found. The simulation has a fixed seed.
        """
        days, random = np.asarray(days, dtype=float), np.random.default_rng(SEED)
        X = np.hstack([self._smooth(days), self._hinges(days)[:, self.moving]])
        known = np.sqrt(np.einsum("ij,jk,ik->i", X, self.covariance, X)) * self.scale
        period = self.frequency.days
        ahead = self._t(days) - self._t(days[:1] - period)
        rate = len(self.changepoints) / CHANGEPOINT_RANGE / self.span * period
        changed = random.random((SIMULATIONS, len(days))) < rate
        size = np.mean(np.abs(self.changes)) if len(self.changes) else 0.0
        change = np.where(changed, random.laplace(0, size + 1e-12, changed.shape), 0.0)
        since = np.maximum(ahead[:, None] - ahead + period / self.span, 0) * (ahead[:, None] >= ahead)
        noise = random.standard_normal(changed.shape) * np.sqrt(self.sigma**2 + known**2)
        paths = change @ since.T * self.scale + noise
        forecast, tail = self.predict(days), (1 - INTERVAL) / 2
        low, high = np.quantile(np.vstack([paths, -paths]), [tail, 1 - tail], axis=0)
        return forecast + low, forecast + high
