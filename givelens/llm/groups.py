"""Helpers for tasks that compare the rows of many small cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b``, pair by pair; each place's root is the smallest place of its group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches with ``cell`` as first column, cut between cells."""
    rest = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        part = pa.concat_tables([rest, part]) if rest is not None else part
        cells = part.column(0).to_numpy()
        cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if cut:
            yield part.slice(0, cut)
        rest = part.slice(cut)
    if rest is not None and len(rest):
        yield rest
