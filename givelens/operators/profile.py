"""Column profile: count, mean, sample deviation, extremes and quartiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
# A candidate range with at most this many values is finished on the driver.
SELECT_LIMIT = 50_000
# Split points per narrowing round, and the rank accuracy used to place them.
SELECT_SPLITS = 1000
SELECT_ACCURACY = 100_000


def order_statistics(values: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Exact 0-based order statistics of the non-null values of ``col``.

    Distributed selection: each round bucketizes the candidate values at about
    a thousand approximate-quantile split points, counts every bucket, and
    keeps only the buckets holding a wanted rank, so the candidates shrink
    about a thousandfold per round. A bucket whose values are all equal is
    answered at once; one with at most ``SELECT_LIMIT`` values is sorted on
    the driver. Only per-bucket counts and bounded candidate sets ever leave
    the executors.
    """
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    out: dict[int, float] = {}
    work = [(-math.inf, math.inf, 0, sorted(set(ranks)))]
    while work:
        lo, hi, offset, rs = work.pop()
        sub = v.filter((F.col("v") >= lo) & (F.col("v") < hi)) if math.isfinite(lo) or math.isfinite(hi) else v
        st = sub.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        if st["n"] == 0:
            continue
        if st["lo"] == st["hi"]:
            out.update({r: float(st["lo"]) for r in rs})
            continue
        if st["n"] <= SELECT_LIMIT:
            vals = np.sort(np.array([r[0] for r in sub.collect()], dtype=float))
            out.update({r: float(vals[r - offset]) for r in rs})
            continue
        probs = [i / SELECT_SPLITS for i in range(1, SELECT_SPLITS)]
        approx = sub.agg(F.percentile_approx("v", probs, SELECT_ACCURACY)).first()[0]
        lo_v = float(st["lo"])
        cuts = sorted({float(x) for x in approx if lo_v < x <= st["hi"]} | {float(np.nextafter(lo_v, math.inf))})
        splits = [-math.inf, *cuts, math.inf]
        buckets = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(sub)
        counts = dict(buckets.groupBy("b").count().collect())
        before = 0
        for b in range(len(splits) - 1):
            c = counts.get(float(b), 0)
            mine = [r for r in rs if before <= r - offset < before + c]
            if mine:
                work.append((max(splits[b], lo), min(splits[b + 1], hi), offset + before, mine))
            before += c
    return out


def exact_quantiles(values: DataFrame, col: str, n: int, probs: Sequence[float] = QUARTILES) -> list[float | None]:
    """Quantiles by linear interpolation between order statistics at ``p * (n - 1)``."""
    if n == 0:
        return [None] * len(probs)
    pos = [p * (n - 1) for p in probs]
    ranks = sorted({math.floor(x) for x in pos} | {math.ceil(x) for x in pos})
    os_ = order_statistics(values, col, ranks)
    res = []
    for x in pos:
        a, b = os_[math.floor(x)], os_[math.ceil(x)]
        res.append(a + (x - math.floor(x)) * (b - a))
    return res


def column_profile(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per column, nulls ignored.

    Count, mean, sample deviation and extremes come from one aggregate pass.
    With ``exact`` the quartiles interpolate linearly between order
    statistics at ``p * (count - 1)``, found by :func:`order_statistics`.
    Otherwise they come from a mergeable Greenwald-Khanna summary
    (``percentile_approx``) whose rank error is at most ``count / accuracy``;
    every such quartile is a value of the column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"{c}__q"))
    if not exact:
        wide = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").cast("bigint").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__q")[0].alias("q25"),
                F.col(f"{c}__q")[1].alias("q50"),
                F.col(f"{c}__q")[2].alias("q75"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
        return wide.select(F.inline(F.array(*rows)))
    base = df.select(*columns).persist()
    try:
        stats = base.agg(*aggs).first()
        out = []
        for c in columns:
            n = int(stats[f"{c}__count"])
            q = exact_quantiles(base, c, n)
            out.append((c, n, stats[f"{c}__mean"], stats[f"{c}__std"], stats[f"{c}__min"], *q, stats[f"{c}__max"]))
    finally:
        base.unpersist()
    schema = "column STRING, count BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, q25 DOUBLE, q50 DOUBLE, q75 DOUBLE, max DOUBLE"
    return df.sparkSession.createDataFrame(out, schema)
