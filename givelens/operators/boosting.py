"""Gradient-boosted regression trees on the lag features of many short series at once.

Every series gets trees of its own. The series of one call are grown side by
side as arrays, so that the cost of a step in Python is shared by all of them;
no series affects another. Splits are sought among up to 31 thresholds a
feature, by the gain of squared error with leaves shrunk as if each held one
more row without error (Chen and Guestrin, 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from givelens.functions.calendar import FESTIVAL_MONTHS

DEPTH = 4
RATE = 0.08
SUBSAMPLE = 0.8
SEED = 42
#: Bins of a feature; splits lie between them.
BINS = 32
#: Rows without error that a leaf's mean is shrunk by.
SHRINKAGE = 1.0
FESTIVAL = np.isin(np.arange(13), FESTIVAL_MONTHS)


def lag_rows(t: np.ndarray, dates: np.ndarray, lag1: np.ndarray, lag4: np.ndarray, roll4: np.ndarray) -> np.ndarray:
    """Feature rows: position, month, quarter, festival month, the values 1 and 4 periods back and the mean of the last 4."""
    month = dates.astype("datetime64[M]").astype(int) % 12 + 1
    return np.column_stack([t, month, (month + 2) // 3, FESTIVAL[month], lag1, lag4, roll4]).astype(float)


def history_rows(dates: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Feature rows of a whole series. Before its start, its first value is repeated; the mean takes earlier values only."""
    n = len(x)
    before = np.concatenate([np.full(4, x[0]), x])
    total = np.concatenate([[0.0], np.cumsum(x)])
    t = np.arange(n)
    first = np.maximum(t - 4, 0)
    roll4 = np.where(t > 0, (total[t] - total[first]) / np.maximum(t - first, 1), x[0])
    return lag_rows(t, dates, before[3:n + 3], before[:n], roll4)


def _thresholds(rows: np.ndarray) -> np.ndarray:
    """Up to 31 values per feature, halfway between neighbours in order and evenly spread over the rows."""
    ordered = np.sort(rows, axis=0)
    low = np.linspace(0, max(len(rows) - 2, 0), BINS - 1).round().astype(int)
    return ((ordered[low] + ordered[np.minimum(low + 1, len(rows) - 1)]) / 2).T


def _at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` at ``places``, which are known to be within it; not checking them takes half the time."""
    return values.take(places, mode="clip")


class BoostedTrees:
    """Trees of several series. ``rows`` and ``values`` have the feature rows and the targets of each."""

    def __init__(self, rows: Sequence[np.ndarray], values: Sequence[np.ndarray], trees: int):
        lengths = np.array([len(v) for v in values])
        count, width = len(lengths), rows[0].shape[1]
        owner, position = np.repeat(np.arange(count), lengths), np.concatenate([np.arange(n) for n in lengths])
        # The first rows of all series come first: neighbours then add to different sums, which lie close together.
        order = np.argsort(position, kind="stable")
        owner, position = owner[order], position[order]
        cuts = np.stack([_thresholds(r) for r in rows])
        bins = np.concatenate([(r[:, :, None] > c).sum(axis=2) for r, c in zip(rows, cuts)])[order].T
        # Sums are kept as (bin, feature, series, node), so that adding up the bins adds long rows.
        cells = (bins * width + np.arange(width)[:, None]) * count + owner
        bins, here = bins.astype("uint8").ravel(), np.arange(len(owner))
        y = np.concatenate(values).astype(float)[order]
        self.base = np.bincount(owner, y, count) / lengths
        rest = y - self.base[owner]
        inner = 2**DEPTH - 1
        self.feature = np.zeros((count, trees, inner), dtype=int)
        self.threshold = np.full((count, trees, inner), np.inf)
        self.leaves = np.zeros((count, trees, inner + 1))
        for tree in range(trees):
            # Drawn by position, so a series gets the same rows whatever it is grown with.
            drawn = np.flatnonzero((np.random.default_rng([SEED, tree]).random(lengths.max()) < SUBSAMPLE)[position])
            weights, at = np.tile(_at(rest, drawn), width), cells.take(drawn, axis=1, mode="clip")
            place = owner
            for level in range(DEPTH):
                nodes = 1 << level
                totals = np.empty((BINS, 2, width * count * nodes), dtype="float32")
                totals[:, 0] = np.bincount(at.reshape(-1), weights, totals[:, 0].size).reshape(BINS, -1)
                totals[:, 1] = np.bincount(at.reshape(-1), minlength=totals[:, 1].size).reshape(BINS, -1)
                feature, cut = self._splits(totals, width)
                known = np.where(cut < BINS - 1, cuts[np.arange(len(cut)) // nodes, feature, np.minimum(cut, BINS - 2)], np.inf)
                found = slice(nodes - 1, 2 * nodes - 1)
                self.feature[:, tree, found], self.threshold[:, tree, found] = feature.reshape(count, -1), known.reshape(count, -1)
                right = _at(bins, _at(feature * len(owner), place) + here) > _at(cut, place)
                place = 2 * place + right
                if level < DEPTH - 1:
                    at *= 2
                    at += _at(right, drawn)
            drawn_leaf = _at(place, drawn)
            held = np.bincount(drawn_leaf, minlength=count * (inner + 1)) + SHRINKAGE
            leaf = RATE * np.bincount(drawn_leaf, _at(rest, drawn), len(held)) / held
            self.leaves[:, tree] = leaf.reshape(count, -1)
            rest -= _at(leaf, place)
        #: What the trees leave unexplained of each series.
        self.residuals = np.split(rest[np.argsort(order)], np.cumsum(lengths)[:-1])

    @staticmethod
    def _splits(totals: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Feature and last bin of the left side per series and node; the last bin of all where no split gains.

        ``totals`` has the sums and the numbers of rows of every bin, each by feature, series and node.
        """
        # Leaves count one more row on either side.
        totals[0, 1] += SHRINKAGE
        for before, now in pairwise(totals):
            np.add(before, now, out=now)
        every = totals[-1].copy()
        every[1] += SHRINKAGE
        right = every - totals
        # In place, as these arrays are most of the work. A side without rows gains nothing.
        for side in (totals, right):
            side[:, 0] *= side[:, 0]
            side[:, 0] /= side[:, 1]
        gain = totals[:, 0]
        whole = gain[-1].reshape(width, -1)[0].copy()
        gain += right[:, 0]
        # The first feature with the largest gain, and its first bin.
        most = gain.max(axis=0).reshape(width, -1)
        feature, best = most.argmax(axis=0), most.max(axis=0)
        chosen = gain.take(feature * len(best) + np.arange(len(best)), axis=1)
        return feature, np.where(best > whole * (1 + 1e-6), (chosen == best).argmax(axis=0), BINS - 1)

    def predict(self, rows: np.ndarray, series: np.ndarray) -> np.ndarray:
        """One prediction for each of ``series`` from one feature row each."""
        inner, trees = 2**DEPTH - 1, self.feature.shape[1]
        tree = series[:, None] * trees + np.arange(trees)
        row, node = np.arange(len(rows))[:, None] * rows.shape[1], np.zeros(tree.shape, dtype=int)
        for level in range(DEPTH):
            at = tree * inner + (node + 2**level - 1)
            node = 2 * node + (_at(rows, row + _at(self.feature, at)) > _at(self.threshold, at))
        return self.base[series] + _at(self.leaves, tree * (inner + 1) + node).sum(axis=1)

    def ahead(self, values: Sequence[np.ndarray], dates: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Values after the end of each series at ``dates``, a row per series; each is floored at 0 and fed back in.

        Only the first ``steps`` of a series are worked out; the others are NaN.
        """
        last = np.stack([np.concatenate([np.full(4, v[0]), v])[-4:] for v in values]).astype(float)
        lengths, found = np.array([len(v) for v in values]), np.full(dates.shape, np.nan)
        for step in range(dates.shape[1]):
            series = np.flatnonzero(steps > step)
            known = last[series]
            rows = lag_rows(lengths[series] + step, dates[series, step], known[:, -1], known[:, 0], known.mean(axis=1))
            found[series, step] = np.maximum(self.predict(rows, series), 0.0)
            last = np.column_stack([last[:, 1:], found[:, step]])
        return found
