"""Folders of CSV files with odd headers, damaged files and line breaks in text.

All files and gifts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from givelens.operators.smoothing import exponential_smoothing
from givelens.sources.csv_files import DONATION_CSV_SCHEMA, read_donation_csv, write_csv_folder
from givelens.sources.upload_folder import scan_csv_folder


def test_scan_reports_each_file(spark, tmp_path):
    packed = gzip.compress(b"date,amount\n" + b"".join(b"2024-01-01,%d\n" % i for i in range(5000)))
    files = {
        "index.csv": b",date,amount\n0,2024-01-01,5\n1,2024-01-02,6\n",
        "quoted.csv": b'"Gift, total"," Date ","say ""hi""",\n1,2,"a\nb",4\n',
        "one%20column.csv": b"amount\n",
        "open.csv": b'date,"amount\n1,2\n',
        "broken_header.csv": b'date,"amount\n(in ""INR"",\nnet)",note\n2024-01-01,5,"a\nb"\n2024-01-02,6,c\n',
        "empty.csv": b"",
        "good.csv.gz": packed,
        "short.csv.gz": packed[: len(packed) // 2],
        "broken.csv.gz": b"not a packed file",
    }
    for name, content in files.items():
        (tmp_path / name.replace("%20", " ")).write_bytes(content)
    found = {r.path.rsplit("/", 1)[1]: (r.headers, r.columns, r.lines, r.error) for r in scan_csv_folder(spark, str(tmp_path)).collect()}
    assert found == {
        "index.csv": (["", "date", "amount"], 3, 2, None),
        "quoted.csv": (["Gift, total", " Date ", 'say "hi"', ""], 4, 1, None),
        "one%20column.csv": (["amount"], 1, 0, None),
        "open.csv": (None, None, None, "unbalanced quotes in header"),
        "broken_header.csv": (["date", 'amount\n(in "INR",\nnet)', "note"], 3, 2, None),
        "empty.csv": (None, None, None, "empty file"),
        "good.csv.gz": (["date", "amount"], 2, 5000, None),
        "short.csv.gz": (None, None, None, "damaged file"),
        "broken.csv.gz": (None, None, None, "damaged file"),
    }


def test_line_breaks_in_text_survive(spark, tmp_path):
    row = (1, 2, dt.date(2024, 1, 1), 5.0, 1, 'Spring\n"appeal"', "Food", None)
    write_csv_folder(spark.createDataFrame([row], DONATION_CSV_SCHEMA), str(tmp_path / "gifts"))
    assert [tuple(r) for r in read_donation_csv(spark, str(tmp_path / "gifts")).collect()] == [row]


def test_smoothing_folds_the_whole_series(spark):
    start, values = dt.date(2010, 1, 3), [float(i % 17) for i in range(300)]
    series = spark.createDataFrame([(1, start + dt.timedelta(weeks=i), v) for i, v in enumerate(values)], "org_id long, period_end date, amount double")
    expected = [values[0]]
    for v in values[1:]:
        expected.append(0.01 * v + 0.99 * expected[-1])
    found = exponential_smoothing(series, alpha=0.01).orderBy("period_end").collect()
    assert [r.smoothed for r in found] == pytest.approx(expected, rel=1e-12)
