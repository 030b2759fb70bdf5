"""Summary jobs: headline figures, weekly averages, growth, breakdowns and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.operators import summary as S
from givelens.operators.gifts import normalized_label
from givelens.plans.inputs import daily_exact, gifts_valid, monthly, reusable
from givelens.plans.sql_common import MONTHLY_CTE, VALID_GIFTS_CTE

# Weeks spanned (Monday to Sunday, empty weeks included) and the mean per week.
AVERAGE_WEEKLY_CTE = """
weekly_avg AS (
  SELECT org_id,
         ((date_trunc('week', max(gift_date))::DATE - date_trunc('week', min(gift_date))::DATE) / 7 + 1)::BIGINT AS weeks,
         sum(amount::DECIMAL(38,10))::DOUBLE AS total
  FROM valid GROUP BY 1
)"""

# Latest calendar month against the one before it.
MONTH_GROWTH_CTE = """
m AS (SELECT org_id, date_trunc('month', gift_date)::DATE AS month, sum(amount::DECIMAL(38,10))::DOUBLE AS amount FROM valid GROUP BY 1, 2),
last AS (SELECT org_id, max(month) AS last_month, count(*) AS n FROM m GROUP BY 1),
growth AS (
  SELECT l.org_id, l.last_month,
         (SELECT amount FROM m WHERE m.org_id = l.org_id AND m.month = l.last_month) AS last_amount,
         coalesce((SELECT amount FROM m WHERE m.org_id = l.org_id AND m.month = l.last_month - INTERVAL 1 MONTH), 0.0) AS prev_amount,
         l.n
  FROM last l
)"""

AVERAGE_WEEKLY_SQL = "WITH " + VALID_GIFTS_CTE + "," + AVERAGE_WEEKLY_CTE + """
SELECT org_id, weeks, total / weeks AS avg_weekly FROM weekly_avg"""

MONTH_GROWTH_SQL = "WITH " + VALID_GIFTS_CTE + "," + MONTH_GROWTH_CTE + """
SELECT org_id, last_month, last_amount, prev_amount,
       CASE WHEN n = 1 THEN 0.0 ELSE 100 * (last_amount - prev_amount) / (prev_amount + 1e-9) END AS month_growth
FROM growth"""

SUMMARY_KPIS_SQL = "WITH " + VALID_GIFTS_CTE + "," + AVERAGE_WEEKLY_CTE + "," + MONTH_GROWTH_CTE + """,
base AS (
  SELECT org_id, sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount, coalesce(sum(donors), 0)::BIGINT AS total_donors,
         max(amount) AS max_amount, arg_min(gift_date, (-amount, gift_date)) AS max_date, count(*)::BIGINT AS rows
  FROM valid GROUP BY 1
)
SELECT b.org_id, total_amount, total_donors, total_amount / greatest(total_donors, 1) AS per_donor,
       max_amount, max_date, rows, w.total / w.weeks AS avg_weekly,
       CASE WHEN g.n = 1 THEN 0.0 ELSE 100 * (g.last_amount - g.prev_amount) / (g.prev_amount + 1e-9) END AS month_growth
FROM base b JOIN weekly_avg w USING (org_id) JOIN growth g USING (org_id)"""

DIMENSION_SHARE_SQL = "WITH " + VALID_GIFTS_CTE + """,
l AS (SELECT org_id, lower(trim(category)) AS category, amount FROM valid),
s AS (SELECT org_id, category, sum(amount::DECIMAL(38,10))::DOUBLE AS amount FROM l WHERE category IS NOT NULL AND category <> '' GROUP BY 1, 2)
SELECT org_id, category, amount, amount / sum(amount) OVER (PARTITION BY org_id) AS share FROM s"""

REGION_CATEGORY_MIX_SQL = "WITH " + VALID_GIFTS_CTE + """,
pairs AS (
  SELECT org_id, lower(trim(region)) AS region, coalesce(nullif(lower(trim(category)), ''), 'unlabelled') AS category,
         count(*) AS gifts, sum(amount::DECIMAL(38,10))::DOUBLE AS amount
  FROM valid WHERE lower(trim(region)) NOT IN ('', 'n/a') GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY org_id, region) / sum(amount) OVER (PARTITION BY org_id) AS region_share,
       amount / sum(amount) OVER (PARTITION BY org_id, region) AS category_share
FROM pairs"""

WEEKDAY_PATTERN_SQL = "WITH " + VALID_GIFTS_CTE + """,
given AS (SELECT org_id, gift_date AS day, sum(amount::DECIMAL(38,10))::DOUBLE AS amount FROM valid GROUP BY 1, 2),
calendar AS (
  SELECT org_id, unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM given GROUP BY 1
),
days AS (SELECT org_id, day, coalesce(amount, 0) AS amount FROM calendar LEFT JOIN given USING (org_id, day)),
usual AS (SELECT org_id, avg(amount) AS mean FROM days GROUP BY 1)
SELECT org_id, (isodow(day) - 1)::INT AS weekday, count(*) AS days, avg(amount) AS avg_amount, avg(amount) / any_value(mean) AS weekday_index
FROM days JOIN usual USING (org_id) GROUP BY 1, 2"""

YEAR_MONTH_PIVOT_SQL = "WITH " + VALID_GIFTS_CTE + """
SELECT org_id, year(gift_date)::INT AS year,
""" + ",\n".join(
    f"       (sum(amount::DECIMAL(38,10)) FILTER (WHERE month(gift_date) = {m}))::DOUBLE AS m{m:02d}" for m in range(1, 13)
) + """
FROM valid GROUP BY 1, 2"""

COMPACT_CURRENCY_SQL = "WITH " + VALID_GIFTS_CTE + """,
t AS (SELECT org_id, sum(amount::DECIMAL(38,10))::DOUBLE AS total FROM valid GROUP BY 1)
SELECT org_id, total,
       CASE WHEN total >= 1e7 THEN '₹' || printf('%.1f', round_even(total / 1e7, 1)) || 'Cr'
            WHEN total >= 1e5 THEN '₹' || printf('%.1f', round_even(total / 1e5, 1)) || 'L'
            WHEN total >= 1e3 THEN '₹' || printf('%.1f', round_even(total / 1e3, 1)) || 'K'
            ELSE '₹' || format('{:,}', round_even(total, 0)::BIGINT) END AS text
FROM t"""

PERIOD_DELTA_SQL = "WITH " + MONTHLY_CTE + """,
p AS (SELECT org_id, month, amount, lag(amount) OVER (PARTITION BY org_id ORDER BY month) AS previous FROM monthly),
q AS (SELECT *, round_even(100 * (amount - previous) / abs(previous), 1) AS pct FROM p WHERE previous IS NOT NULL)
SELECT org_id, month, amount, previous, pct, CASE WHEN pct > 0 THEN 'up' ELSE 'down' END AS direction,
       CASE WHEN pct IS NULL THEN '—' WHEN pct > 0 THEN '▲ ' || printf('%.1f', abs(pct)) || '%'
            ELSE '▼ ' || printf('%.1f', abs(pct)) || '%' END AS label
FROM q"""

REPORT_LABELS_SQL = "WITH " + MONTHLY_CTE + """
SELECT org_id, month, strftime(month, '%B') AS month_name, strftime(month, '%b %Y') AS month_year,
       strftime(month, '%Y-%m-%d') AS date_label, format('{:,}', round_even(amount, 0)::BIGINT) AS amount_text,
       CASE WHEN donors IS NULL THEN '—' ELSE format('{:,}', donors) END AS donors_text
FROM monthly"""


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_profile(gifts_valid(spark, folder, ["org_id", "gift_date", "amount", "donors"]))


def summary_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per organization."""
    return S.summary_kpis(reusable(_daily(spark, folder)))


def average_weekly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly giving per organization, empty weeks counted as zero."""
    return S.average_weekly(_daily(spark, folder))


def month_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest month's giving against the month before, per organization."""
    return S.month_growth(_daily(spark, folder))


def dimension_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and share of each normalized category within each organization."""
    v = gifts_valid(spark, folder, ["org_id", "category", "amount"])
    labelled = v.withColumn("category", normalized_label("category"))
    return S.dimension_share(labelled, "category").select("org_id", "category", "amount", "share")


def region_category_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each organization's giving divides between regions, and each region's between categories.

    Gifts of unknown region count nowhere; those without a category are 'unlabelled'.
    """
    labelled = gifts_valid(spark, folder, ["org_id", "region", "category", "amount"]).withColumns({
        "region": normalized_label("region", ("", "n/a")),
        "category": F.coalesce(normalized_label("category"), F.lit("unlabelled")),
    })
    return S.nested_shares(labelled.filter("region IS NOT NULL"), "region", "category")


def weekday_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    """On which weekdays each organization's giving is strongest, to plan collections and staff."""
    return S.weekday_pattern(daily_exact(spark, folder))


def year_month_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year by month matrix of amounts per organization."""
    return S.year_month_pivot(gifts_valid(spark, folder, ["org_id", "gift_date", "amount"]))


def compact_currency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each organization's total giving in compact Indian units."""
    return S.compact_totals(_daily(spark, folder))


def period_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change of giving as direction and percentage."""
    return S.period_delta(monthly(spark, folder))


def report_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels for monthly totals."""
    return S.report_labels(monthly(spark, folder))
