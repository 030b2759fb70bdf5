"""Upload jobs: typed rows, validation, preview and the current donation table
of every organization that uploads CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.operators import uploads as U
from givelens.session import scratch_dir
from givelens.sources.tables import read_table
from givelens.streaming.gift_merge import committed_part, last_committed, mark_committed

# Role positions per file by the keyword rule, in DuckDB.
ROLES_CTE = """
h AS (
  SELECT upload_id, org_id, headers, uploaded_at, len(headers) AS n,
         list_transform(headers, lambda x: lower(trim(x))) AS low
  FROM upload_files
),
r1 AS (
  SELECT *, list_min(list_filter(range(1, n + 1), lambda i: regexp_matches(low[i], 'date|time|ds|period|week|month|day'))) AS date_m
  FROM h
),
r2 AS (SELECT *, coalesce(date_m, CASE WHEN n >= 1 THEN 1 END) AS date_pos FROM r1),
r3 AS (
  SELECT *, list_min(list_filter(range(1, n + 1), lambda i: regexp_matches(low[i], 'amount|sales|revenue|donation|value|price|total')
                                                   AND i IS DISTINCT FROM date_pos)) AS amount_m
  FROM r2
),
r4 AS (SELECT *, coalesce(amount_m, CASE WHEN n >= 2 AND date_pos IS DISTINCT FROM 2 THEN 2 END) AS amount_pos FROM r3),
r5 AS (
  SELECT *, list_min(list_filter(range(1, n + 1), lambda i: regexp_matches(low[i], 'donor|count|num')
                                                   AND i IS DISTINCT FROM date_pos AND i IS DISTINCT FROM amount_pos)) AS donors_pos
  FROM r4
),
roles AS (
  SELECT *, list_min(list_filter(range(1, n + 1), lambda i: regexp_matches(low[i], 'category|segment|type|campaign')
                                                   AND i IS DISTINCT FROM date_pos AND i IS DISTINCT FROM amount_pos
                                                   AND i IS DISTINCT FROM donors_pos)) AS category_pos
  FROM r5
)"""

# Distinct lines typed by their file's roles.
TYPED_CTE = ROLES_CTE + """,
lines AS (SELECT DISTINCT ON (upload_id, line_no) * FROM upload_lines),
cells AS (
  SELECT l.upload_id, l.line_no, r.org_id,
         CASE WHEN r.date_pos IS NOT NULL THEN l.fields[r.date_pos] END AS date_text,
         CASE WHEN r.amount_pos IS NOT NULL THEN l.fields[r.amount_pos] END AS amount_text,
         CASE WHEN r.donors_pos IS NOT NULL THEN l.fields[r.donors_pos] END AS donors_text,
         CASE WHEN r.category_pos IS NOT NULL THEN l.fields[r.category_pos] END AS category_text
  FROM lines l JOIN roles r USING (upload_id)
),
typed AS (
  SELECT upload_id, line_no, org_id, date_text, amount_text,
         coalesce(try_strptime(trim(date_text), '%Y-%m-%d'), try_strptime(trim(date_text), '%Y/%m/%d'),
                  try_strptime(trim(date_text), '%m/%d/%Y'), try_strptime(trim(date_text), '%Y-%m-%d %H:%M:%S'))::DATE AS date,
         CASE WHEN regexp_matches(regexp_replace(amount_text, '(rs\\.?|[₹$,\\s])', '', 'gi'),
                                  '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(amount_text, '(rs\\.?|[₹$,\\s])', '', 'gi') AS DOUBLE) END AS amount,
         CASE WHEN regexp_matches(trim(donors_text), '^-?[0-9]+(\\.0*)?$')
              THEN TRY_CAST(regexp_extract(trim(donors_text), '^(-?[0-9]+)', 1) AS BIGINT) END AS donors,
         nullif(trim(category_text), '') AS category
  FROM cells
),
counts AS (
  SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE date IS NOT NULL AND amount > 0) AS kept
  FROM typed GROUP BY 1
),
ingested AS (
  SELECT t.upload_id, t.line_no, t.org_id, t.date, t.amount, t.donors, t.category
  FROM typed t JOIN counts c USING (upload_id)
  WHERE t.date IS NOT NULL AND t.amount > 0 AND c.kept >= 10
)"""

# Each upload written as one CSV file and scanned back: header cells, data lines.
UPLOAD_CSV_SCAN_SQL = """
SELECT f.upload_id, len(f.headers)::INT AS columns, coalesce(l.lines, 0)::BIGINT AS lines, f.headers,
       NULL::VARCHAR AS error
FROM upload_files f LEFT JOIN (SELECT upload_id, count(*) AS lines FROM upload_lines GROUP BY 1) l USING (upload_id)"""

UPLOAD_HEADER_MAP_SQL = "WITH " + ROLES_CTE + """
SELECT upload_id, role, position::INT AS position, headers[position] AS header, matched FROM (
  SELECT upload_id, headers, 'date' AS role, date_pos AS position, date_m IS NOT NULL AS matched FROM roles
  UNION ALL SELECT upload_id, headers, 'amount', amount_pos, amount_m IS NOT NULL FROM roles
  UNION ALL SELECT upload_id, headers, 'donors', donors_pos, true FROM roles
  UNION ALL SELECT upload_id, headers, 'category', category_pos, true FROM roles
) WHERE position IS NOT NULL"""

PARSE_UPLOAD_DATES_SQL = "WITH " + TYPED_CTE + """
SELECT upload_id, line_no, date_text, date FROM typed"""

CLEAN_AMOUNTS_SQL = "WITH " + TYPED_CTE + """
SELECT upload_id, line_no, amount_text, amount FROM typed"""

VALID_ROW_COUNTS_SQL = "WITH " + TYPED_CTE + """
SELECT f.upload_id, f.org_id, coalesce(c.lines, 0)::BIGINT AS lines, coalesce(c.kept, 0)::BIGINT AS kept,
       (coalesce(c.lines, 0) - coalesce(c.kept, 0))::BIGINT AS dropped, coalesce(c.kept, 0) >= 10 AS accepted
FROM upload_files f LEFT JOIN counts c USING (upload_id)"""

UPLOAD_INGEST_SQL = "WITH " + TYPED_CTE + """
SELECT * FROM ingested"""

VALIDATION_REPORT_SQL = "WITH " + TYPED_CTE + """,
per AS (
  SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE date IS NULL) AS bad_dates,
         count(*) FILTER (WHERE amount_text IS NOT NULL AND trim(amount_text) <> '' AND amount IS NULL) AS non_numeric,
         count(*) FILTER (WHERE amount > 0) AS positive
  FROM typed GROUP BY 1
),
j AS (
  SELECT r.upload_id, r.date_m IS NOT NULL AS date_matched, r.amount_m IS NOT NULL AS amount_matched,
         coalesce(p.lines, 0) AS lines, coalesce(p.bad_dates, 0) AS bad_dates,
         coalesce(p.non_numeric, 0) AS non_numeric, coalesce(p.positive, 0) AS positive
  FROM roles r LEFT JOIN per p USING (upload_id)
)
SELECT upload_id, 'date_missing' AS "check", NOT date_matched AS failed, NULL::BIGINT AS count FROM j
UNION ALL SELECT upload_id, 'amount_missing', NOT amount_matched, NULL FROM j
UNION ALL SELECT upload_id, 'bad_dates', bad_dates > 0, bad_dates FROM j
UNION ALL SELECT upload_id, 'amount_not_numeric', non_numeric > 0, non_numeric FROM j
UNION ALL SELECT upload_id, 'no_positive_amount', positive = 0, NULL FROM j
UNION ALL SELECT upload_id, 'too_few_rows', lines < 10, lines FROM j"""

# The same with the confirmed headers: each role's leftmost chosen header, then the guesses among the rest.
CONFIRMED_UPLOAD_SQL = "WITH " + TYPED_CTE.replace(ROLES_CTE, """
chosen AS (
  SELECT *, len(headers) AS n, list_transform(headers, lambda x: lower(trim(x))) AS low,
         list_position(low, 'when') AS date_c, list_position(low, 'how much') AS amount_c,
         list_position(low, 'num_donors') AS donors_c,
         least(list_position(low, 'category'), list_position(low, 'sub-category')) AS category_c,
         list_filter(range(1, n + 1), lambda i: i IS DISTINCT FROM date_c AND i IS DISTINCT FROM amount_c
                                            AND i IS DISTINCT FROM donors_c AND i IS DISTINCT FROM category_c) AS free0
  FROM upload_files
),
date_role AS (
  SELECT *, coalesce(date_c, list_min(list_filter(free0, lambda i: regexp_matches(low[i], 'date|time|ds|period|week|month|day'))),
                     CASE WHEN list_contains(free0, 1) THEN 1 END) AS date_pos,
         list_filter(free0, lambda i: i IS DISTINCT FROM date_pos) AS free1
  FROM chosen
),
amount_role AS (
  SELECT *, coalesce(amount_c, list_min(list_filter(free1, lambda i: regexp_matches(low[i], 'amount|sales|revenue|donation|value|price|total'))),
                     CASE WHEN list_contains(free1, 2) THEN 2 END) AS amount_pos,
         list_filter(free1, lambda i: i IS DISTINCT FROM amount_pos) AS free2
  FROM date_role
),
donors_role AS (
  SELECT *, coalesce(donors_c, list_min(list_filter(free2, lambda i: regexp_matches(low[i], 'donor|count|num')))) AS donors_pos,
         list_filter(free2, lambda i: i IS DISTINCT FROM donors_pos) AS free3
  FROM amount_role
),
roles AS (
  SELECT *, coalesce(category_c, list_min(list_filter(free3, lambda i: regexp_matches(low[i], 'category|segment|type|campaign')))) AS category_pos
  FROM donors_role
)""") + """
SELECT * FROM ingested"""

PREVIEW_SQL = "WITH " + TYPED_CTE + """
SELECT upload_id, rank, line_no, date, amount, donors, category FROM (
  SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY date, line_no)::INT AS rank FROM ingested
) WHERE rank <= 50"""

UPLOAD_REPLACE_SQL = "WITH " + TYPED_CTE + """,
cur AS (
  SELECT org_id, arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id
  FROM upload_files WHERE upload_id IN (SELECT upload_id FROM ingested) GROUP BY 1
)
SELECT i.org_id, i.upload_id, i.line_no, i.date, i.amount, i.donors, i.category
FROM ingested i JOIN cur USING (upload_id)"""


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "upload_files"), read_table(spark, folder, "upload_lines")


def _loaded_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Upload files and the rows loaded from them; the lines are parsed once and written."""
    files, lines = _inputs(spark, folder)
    out = scratch_dir(spark, "typed-lines")
    U.typed_lines(files, lines).write.parquet(out)
    return files, U.ingest(files, spark.read.parquet(out))


def upload_header_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Guessed date, amount, donors and category header of every upload."""
    files, _ = _inputs(spark, folder)
    return U.header_map(files)


def parse_upload_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Date-role cell of every distinct upload line, parsed."""
    files, lines = _inputs(spark, folder)
    return U.typed_lines(files, lines).select("upload_id", "line_no", "date_text", "date")


def clean_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-role cell of every distinct upload line as one signed number."""
    files, lines = _inputs(spark, folder)
    return U.typed_lines(files, lines).select("upload_id", "line_no", "amount_text", "amount")


def valid_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept and dropped per file, and whether the file is accepted."""
    files, lines = _inputs(spark, folder)
    return U.file_counts(files, U.typed_lines(files, lines))


def validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six validation checks per uploaded file."""
    files, lines = _inputs(spark, folder)
    return U.validation_report(files, U.typed_lines(files, lines))


def upload_ingest_job(spark: SparkSession, folder: str, choices: Sequence[U.Choice] = ()) -> DataFrame:
    """Typed donation rows of accepted files.

    Writes the rows, the rejected lines with a reason and the per-file counts
    below the checkpoint folder, and returns the written rows.
    """
    files, lines = _inputs(spark, folder)
    out = scratch_dir(spark, "upload-ingest")
    typed = U.typed_lines(files, lines, choices=choices)
    typed.write.mode("overwrite").parquet(f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed")
    U.file_counts(files, typed).write.mode("overwrite").parquet(f"{out}/file_counts")
    U.rejected_lines(files, typed).write.mode("overwrite").parquet(f"{out}/rejected")
    U.ingest(files, typed).write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


#: Headers that users confirmed, with the role that each has wherever it occurs.
CONFIRMED_HEADERS = (
    ("date", "when"), ("amount", "how much"), ("donors", "num_donors"), ("category", "category"), ("category", "sub-category"),
)


def confirmed_upload_job(spark: SparkSession, folder: str, choices: Sequence[U.Choice] = CONFIRMED_HEADERS) -> DataFrame:
    """Typed donation rows of accepted files, by the columns that users confirmed or corrected.

    Roles that no choice fills are guessed as in ``upload_ingest_job``, which
    also tells what is written.
    """
    return upload_ingest_job(spark, folder, choices)


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """First 50 loaded rows of each accepted upload in date order."""
    return U.preview(_loaded_rows(spark, folder)[1])


def replace_current(spark: SparkSession, files: DataFrame, rows: DataFrame, target: str) -> DataFrame:
    """Put each organization's current upload into the table at ``target``, in place of all that it had there.

    A run writes its rows to a folder of its own and then marks it as finished,
    and an organization's rows are those of its last finished run. So all its rows
    change at once, organizations without a new accepted upload keep theirs, and
    a run that was stopped is written again. The number of folders does not
    depend on the number of organizations.
    """
    done = last_committed(spark, target)
    run = 0 if done is None else done + 1
    rows.join(U.current_uploads(files, rows), ["org_id", "upload_id"], "left_semi").select(*U.CURRENT_COLUMNS).write.mode(
        "overwrite"
    ).parquet(f"{target}/uploads/epoch={run}")
    mark_committed(spark, target, run)
    table = committed_part(spark, target, "uploads")
    latest = table.groupBy("org_id").agg(F.max("epoch").alias("epoch"))
    return table.join(latest, ["org_id", "epoch"], "left_semi").select(*U.CURRENT_COLUMNS)


def upload_replace_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each organization's current donation table: its latest accepted upload.

    With ``target``, the organizations' rows in that table are replaced; without
    it the table is a new one."""
    files, rows = _loaded_rows(spark, folder)
    return replace_current(spark, files, rows, target or scratch_dir(spark, "current-uploads"))


def normalize_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upload lines under the six canonical column names by exact header
    aliases, with dates and amounts parsed."""
    files, lines = _inputs(spark, folder)
    return U.normalize_columns(files, lines)
