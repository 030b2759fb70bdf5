"""Header roles and upload validation on small files built here."""

from __future__ import annotations

import datetime as dt

import pytest

from givelens.operators import uploads as U

FILES = "upload_id BIGINT, org_id BIGINT, file_name STRING, headers ARRAY<STRING>, uploaded_at TIMESTAMP"
LINES = "upload_id BIGINT, line_no INT, fields ARRAY<STRING>"
T0 = dt.datetime(2024, 1, 1)


def test_header_roles(spark):
    files = spark.createDataFrame(
        [
            (1, 1, "a.csv", ["donation_date", "amount", "country"], T0),
            (2, 1, "b.csv", ["Week", "Total", "Type", "Zone"], T0),
            (3, 1, "c.csv", ["foo", "bar"], T0),
            (4, 1, "d.csv", ["only"], T0),
            (5, 1, "e.csv", [" Date ", "txn.date", "Amount "], T0),
        ],
        FILES,
    )
    roles = {(r["upload_id"], r["role"]): (r["position"], r["header"], r["matched"]) for r in U.header_map(files).collect()}
    assert roles[(1, "date")] == (1, "donation_date", True)
    assert roles[(1, "amount")] == (2, "amount", True)
    assert roles[(1, "donors")] == (3, "country", True)
    assert roles[(2, "category")] == (3, "Type", True)
    assert roles[(3, "date")] == (1, "foo", False) and roles[(3, "amount")] == (2, "bar", False)
    assert (4, "amount") not in roles and roles[(4, "date")] == (1, "only", False)
    assert roles[(5, "amount")] == (3, "Amount ", True)


def test_ingest_counts_and_replacement(spark):
    files = spark.createDataFrame(
        [(1, 7, "old.csv", ["date", "amount"], T0), (2, 7, "new.csv", ["date", "amount"], T0.replace(month=2)),
         (3, 7, "short.csv", ["date", "amount"], T0.replace(month=3))],
        FILES,
    )
    good = [(1, i, [f"2023-01-{i:02d}", str(10 * i)]) for i in range(1, 13)]
    good += [(2, i, [f"2023-02-{i:02d}", f"₹{i},000"]) for i in range(1, 11)]
    good += [(2, 11, ["TBD", "5"]), (2, 12, ["2023-02-12", "-5"]), (2, 1, ["2023-02-01", "₹1,000"])]  # bad rows and a repeat
    good += [(3, i, [f"2023-03-{i:02d}", "5"]) for i in range(1, 4)]
    lines = spark.createDataFrame(good, LINES)
    typed = U.typed_lines(files, lines)
    counts = {r["upload_id"]: (r["lines"], r["kept"], r["accepted"]) for r in U.file_counts(files, typed).collect()}
    assert counts == {1: (12, 12, True), 2: (12, 10, True), 3: (3, 3, False)}
    rows = U.ingest(files, typed)
    current = U.current_uploads(files, rows).collect()
    assert [(r["org_id"], r["upload_id"]) for r in current] == [(7, 2)]
    checks = {(r["upload_id"], r["check"]): (r["failed"], r["count"]) for r in U.validation_report(files, typed).collect()}
    assert checks[(2, "bad_dates")] == (True, 1)
    assert checks[(3, "too_few_rows")] == (True, 3)
    assert checks[(1, "date_missing")] == (False, None)
    prev = U.preview(rows, k=5).filter("upload_id = 2").orderBy("rank").collect()
    assert [r["line_no"] for r in prev] == [1, 2, 3, 4, 5]


def test_csv_folder_scan_keeps_headers_and_counts_lines(spark, tmp_path):
    from givelens.sources.upload_folder import scan_csv_folder

    folder = tmp_path / "uploads"
    folder.mkdir()
    # Files made up for the test: a plain file, one with quoted commas, quotes,
    # a line break inside a quoted cell and a repeated line, and an empty file.
    (folder / "a.csv").write_text(" Date ,Amount \n2023-01-01,5\n2023-01-02,6\n", encoding="utf-8")
    (folder / "b.csv").write_text(
        'txn.date,"Amount, gross","Note ""x"""\n2023-01-01,"1,200",ok\n2023-01-01,"1,200",ok\n'
        '2023-01-03,7,"two\nlines"\n', encoding="utf-8")
    (folder / "c.csv").write_text("", encoding="utf-8")
    rows = {r["path"].rsplit("/", 1)[1]: r for r in scan_csv_folder(spark, str(folder)).collect()}
    assert rows["a.csv"]["headers"] == [" Date ", "Amount "] and rows["a.csv"]["lines"] == 2
    b = rows["b.csv"]
    assert b["headers"] == ["txn.date", "Amount, gross", 'Note "x"'] and b["columns"] == 3 and b["lines"] == 3
    assert b["error"] is None
    c = rows["c.csv"]
    assert c["error"] == "empty file" and c["lines"] is None and c["columns"] is None


def test_confirmed_headers_come_before_guesses(spark):
    files = spark.createDataFrame(
        [(1, 1, ["country", " NUM_donors ", "Sales", "When"]), (2, 1, ["When", "day", "how much"]), (3, 1, ["date", "sum", "donors"])],
        "upload_id long, org_id long, headers array<string>",
    )

    def found(*choices):
        return {(r.upload_id, r.role): r.position for r in U.header_map(files, choices).collect()}

    chosen = found(("date", "when"), ("date", "day"), ("amount", "how much"), ("donors", "num_donors"))
    assert chosen == {
        (1, "date"): 4, (1, "amount"): 3, (1, "donors"): 2, (2, "date"): 1, (2, "amount"): 3,
        (3, "date"): 1, (3, "amount"): 2, (3, "donors"): 3,
    }
    none = found(("donors", None), ("amount", "date"))
    assert (3, "donors") not in none and none[3, "amount"] == 1 and (3, "date") not in none
    for wrong in (("date", None), ("colour", "red")):
        with pytest.raises(ValueError):
            found(wrong)
