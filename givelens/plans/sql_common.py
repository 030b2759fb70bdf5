"""Common parts of the expected-result SQL (DuckDB dialect) that states what the
jobs return. Statements run over the raw tables registered as views under their own
names; the test suite compares each job with its statement."""

# Valid gifts: one row per gift_id (earliest delivery), amount present and > 0.
VALID_GIFTS_CTE = """
valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY gift_id ORDER BY received_at) AS rn FROM gifts
  ) WHERE rn = 1 AND amount IS NOT NULL AND amount > 0
)"""

# Monthly totals per organization.
MONTHLY_CTE = VALID_GIFTS_CTE + """,
monthly AS (
  SELECT org_id, date_trunc('month', gift_date)::DATE AS month, sum(amount::DECIMAL(38,10))::DOUBLE AS amount,
         coalesce(sum(donors), 0)::BIGINT AS donors, count(DISTINCT donor_id)::BIGINT AS donor_ids
  FROM valid GROUP BY 1, 2
)"""

# Monthly totals with population z-scores per organization.
ZSCORE_CTE = MONTHLY_CTE + """,
stats AS (
  SELECT org_id, avg(amount) AS mean, stddev_pop(amount) AS deviation FROM monthly GROUP BY 1
),
scored AS (
  SELECT m.*, s.mean, s.deviation,
         CASE WHEN s.deviation = 0 THEN 0.0 ELSE (m.amount - s.mean) / s.deviation END AS z
  FROM monthly m JOIN stats s USING (org_id)
)"""

