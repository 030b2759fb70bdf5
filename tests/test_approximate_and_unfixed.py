"""Jobs without an expected-result statement, checked against brute force:
approximate aggregates against exact ones, header normalization on files
built here, and campaign scoring against its own rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from givelens.operators import uploads as U
from givelens.plans import drought, gifts
from givelens.plans.inputs import gifts_valid


def test_approx_monthly_donors_within_five_percent(spark, sf001):
    approx = {(r["org_id"], r["month"]): r for r in gifts.approx_monthly_donors_job(spark, sf001).collect()}
    exact = {(r["org_id"], r["month"]): r for r in drought.monthly_rollup_job(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["amount"] == pytest.approx(e["amount"])
        if e["donor_ids"] == 0:
            assert a["donor_ids"] == 0
        else:
            assert abs(a["donor_ids"] - e["donor_ids"]) <= 0.05 * e["donor_ids"]


def test_approx_profile_quartiles_are_column_values_near_the_rank(spark, sf001):
    prof = {r["column"]: r for r in gifts.approx_column_profile_job(spark, sf001).collect()}
    v = gifts_valid(spark, sf001, ["amount", "donors"])
    for col in ("amount", "donors"):
        vals = np.sort(np.array([r[0] for r in v.select(col).dropna().collect()], dtype=float))
        n = len(vals)
        assert prof[col]["count"] == n
        for p, q in ((0.25, prof[col]["q25"]), (0.5, prof[col]["q50"]), (0.75, prof[col]["q75"])):
            assert q in set(vals)
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_normalize_columns_uses_exact_aliases(spark):
    files = spark.createDataFrame(
        [(1, 1, "a.csv", ["Order Date", "Sales", "Segment", "State", "donors"], dt.datetime(2024, 1, 1)),
         (2, 1, "b.csv", ["when", "Total Amount", "Fund", "country"], dt.datetime(2024, 1, 1))],
        "upload_id BIGINT, org_id BIGINT, file_name STRING, headers ARRAY<STRING>, uploaded_at TIMESTAMP",
    )
    lines = spark.createDataFrame(
        [(1, 1, ["2023-01-05", "₹1,200.50", "Food", "Kerala", "3"]), (1, 1, ["2023-01-05", "₹1,200.50", "Food", "Kerala", "3"]),
         (2, 1, ["2023-01-06", "15", "Relief", "IN"])],
        "upload_id BIGINT, line_no INT, fields ARRAY<STRING>",
    )
    rows = {r["upload_id"]: r for r in U.normalize_columns(files, lines).collect()}
    assert len(rows) == 2
    a = rows[1]
    assert (a["date"], a["amount"], a["donors"], a["category"], a["region"], a["campaign"]) == (
        dt.date(2023, 1, 5), 1200.5, 3, "Food", "Kerala", None)
    b = rows[2]
    assert (b["date"], b["amount"], b["campaign"], b["region"]) == (None, 15.0, "Relief", "IN")
