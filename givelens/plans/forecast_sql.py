"""Expected-result SQL (DuckDB) for the weekly series and the smoothing forecaster.

The smoothing level is written as its brute-force weighted sum over all
earlier rows, independent of the job's own evaluation.
"""

from givelens.plans.sql_common import VALID_GIFTS_CTE

# Zero-filled weekly series per organization, weeks labelled by their Sunday.
SERIES_CTE = VALID_GIFTS_CTE + """,
weekly AS (
  SELECT org_id, (date_trunc('week', gift_date) + INTERVAL 6 DAY)::DATE AS period_end,
         sum(amount::DECIMAL(38,10))::DOUBLE AS amount
  FROM valid GROUP BY 1, 2
),
bounds AS (SELECT org_id, min(period_end) AS lo, max(period_end) AS hi FROM weekly GROUP BY 1),
spine AS (
  SELECT org_id, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 7 DAY))::DATE AS period_end FROM bounds
),
series AS (
  SELECT s.org_id, s.period_end, coalesce(w.amount, 0.0) AS amount FROM spine s LEFT JOIN weekly w USING (org_id, period_end)
),
pos AS (
  SELECT *, (row_number() OVER (PARTITION BY org_id ORDER BY period_end) - 1)::INT AS t,
         count(*) OVER (PARTITION BY org_id) AS n
  FROM series
)"""


def smoothing_ctes(src: str, prefix: str) -> str:
    """CTEs computing the smoothing state of the positioned series ``src``
    (org_id, period_end, amount, t, n) under names starting with ``prefix``."""
    return f"""
{prefix}lvl AS (
  SELECT org_id, any_value(n) AS n, max(period_end) AS last_end,
         sum(amount * CASE WHEN t = 0 THEN pow(0.7, n - 1) ELSE 0.3 * pow(0.7, n - 1 - t) END) AS level,
         sum(CASE WHEN t <= greatest(n - 12, 0)
                  THEN amount * CASE WHEN t = 0 THEN pow(0.7, greatest(n - 12, 0))
                                     ELSE 0.3 * pow(0.7, greatest(n - 12, 0) - t) END END) AS s_m,
         arg_min(amount, t) AS x0
  FROM {src} GROUP BY org_id
),
{prefix}diff AS (
  SELECT org_id, amount, amount - lag(amount) OVER (PARTITION BY org_id ORDER BY t) AS e FROM {src}
),
{prefix}naive AS (
  SELECT org_id, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, 100 * avg(abs(e / (amount + 1e-9))) AS mape,
         stddev_pop(e) AS sd
  FROM {prefix}diff GROUP BY org_id
),
{prefix}state AS (
  SELECT l.org_id, l.n, l.last_end, l.level, (l.level - l.s_m) / greatest(12, l.n - 12) AS trend,
         d.rmse, d.mae, d.mape, CASE WHEN l.n = 1 THEN 0.1 * l.x0 ELSE d.sd END AS sigma
  FROM {prefix}lvl l JOIN {prefix}naive d USING (org_id)
)"""


def season_ctes(gifts_src: str, prefix: str) -> str:
    """Seasonal index per organization and month number from valid gifts."""
    return f"""
{prefix}monthly AS (
  SELECT org_id, date_trunc('month', gift_date)::DATE AS month, sum(amount::DECIMAL(38,10))::DOUBLE AS amount
  FROM {gifts_src} GROUP BY 1, 2
),
{prefix}moy AS (
  SELECT org_id, month(month)::INT AS month_num, avg(amount) AS avg_amount, any_value(gm) AS grand_mean
  FROM (SELECT *, avg(amount) OVER (PARTITION BY org_id) AS gm FROM {prefix}monthly) GROUP BY 1, 2
),
{prefix}season AS (
  SELECT org_id, month_num, avg_amount / CASE WHEN grand_mean = 0 THEN 1 ELSE grand_mean END AS seasonal_index
  FROM {prefix}moy
)"""


def forecast_rows(state: str, season: str, horizon: str) -> str:
    """Select of forecast rows from a state and a season CTE; ``horizon`` is an
    SQL expression over the state row."""
    return f"""
SELECT org_id, step, date, forecast, greatest(forecast - 1.64 * sigma, 0) AS lower,
       forecast + 1.64 * sigma AS upper, 'smoothing' AS model
FROM (
  SELECT s.org_id, st.step::INT AS step, (s.last_end + (7 * st.step)::INT)::DATE AS date, s.sigma,
         greatest((s.level + st.step * s.trend) * coalesce(se.seasonal_index, 1.0), 0) AS forecast
  FROM {state} s, LATERAL (SELECT unnest(range(1, {horizon} + 1)) AS step) st
  LEFT JOIN {season} se ON se.org_id = s.org_id AND se.month_num = month((s.last_end + (7 * st.step)::INT)::DATE)
)"""


PERIOD_RESAMPLE_SQL = "WITH " + SERIES_CTE + """
SELECT org_id, period_end, amount FROM series"""

ASOF_RESAMPLE_SQL = "WITH " + VALID_GIFTS_CTE + """,
daily AS (SELECT org_id, gift_date AS date, sum(amount::DECIMAL(38,10))::DOUBLE AS amount FROM valid GROUP BY 1, 2),
b AS (
  SELECT org_id, (min(date) + ((7 - isodow(min(date))) % 7)::INT) AS a0, (max(date) - (isodow(max(date)) % 7)::INT) AS a1
  FROM daily GROUP BY 1
),
anchors AS (
  SELECT org_id, unnest(generate_series(a0::TIMESTAMP, a1::TIMESTAMP, INTERVAL 7 DAY))::DATE AS anchor FROM b WHERE a0 <= a1
)
SELECT a.org_id, a.anchor, d.amount FROM anchors a ASOF JOIN daily d ON a.org_id = d.org_id AND d.date <= a.anchor"""

FUTURE_CALENDAR_SQL = "WITH " + VALID_GIFTS_CTE + """,
l AS (SELECT org_id, max(gift_date) AS last FROM valid GROUP BY 1)
SELECT org_id, step::INT AS step, (last + ((7 - isodow(last)) % 7)::INT + (7 * step)::INT)::DATE AS date
FROM l, LATERAL (SELECT unnest(range(1, 13)) AS step)"""

HOLIDAY_FEATURES_SQL = "WITH " + SERIES_CTE + """
SELECT s.org_id, s.period_end, h.holiday, h.holiday_date
FROM series s JOIN organizations o USING (org_id)
JOIN holidays h ON h.country = o.country AND h.holiday_date BETWEEN s.period_end - 6 AND s.period_end"""

HOLDOUT_SPLIT_SQL = "WITH " + SERIES_CTE + """
SELECT org_id, period_end, amount, t,
       CASE WHEN t < greatest(floor(0.8 * n), 1) THEN 'train' ELSE 'test' END AS part
FROM pos"""

LAG_FEATURES_SQL = "WITH " + SERIES_CTE + """
SELECT org_id, period_end, amount, t, month(period_end)::INT AS month, quarter(period_end)::INT AS quarter,
       CASE WHEN month(period_end) IN (3, 10, 11, 12) THEN 1 ELSE 0 END AS festival,
       CASE WHEN n <= 1 THEN NULL ELSE coalesce(lag(amount, 1) OVER w, first_value(amount) OVER w) END AS lag1,
       CASE WHEN n <= 4 THEN NULL ELSE coalesce(lag(amount, 4) OVER w, first_value(amount) OVER w) END AS lag4,
       avg(amount) OVER (PARTITION BY org_id ORDER BY t ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll4
FROM pos WINDOW w AS (PARTITION BY org_id ORDER BY t)"""

EXPONENTIAL_SMOOTHING_SQL = "WITH " + SERIES_CTE + """
SELECT a.org_id, a.period_end, a.amount,
       sum(b.amount * CASE WHEN b.t = 0 THEN pow(0.7, a.t) ELSE 0.3 * pow(0.7, a.t - b.t) END) AS smoothed
FROM pos a JOIN pos b ON a.org_id = b.org_id AND b.t <= a.t
GROUP BY a.org_id, a.period_end, a.amount"""

NAIVE_BACKTEST_SQL = "WITH " + SERIES_CTE + "," + smoothing_ctes("pos", "") + """
SELECT org_id, n::BIGINT AS n, rmse, mae, mape, sigma FROM state"""

SMOOTHING_FORECAST_SQL = "WITH " + SERIES_CTE + "," + smoothing_ctes("pos", "") + "," + season_ctes("valid", "") + forecast_rows("state", "season", "12")

# Hold-out errors of the smoothing forecaster fitted on the training weeks.
FORECAST_ERRORS_SQL = "WITH " + SERIES_CTE + """,
split AS (SELECT *, t < greatest(floor(0.8 * n), 1) AS is_train FROM pos),
train AS (SELECT org_id, period_end, amount, t, count(*) OVER (PARTITION BY org_id) AS n FROM split WHERE is_train),
test AS (SELECT org_id, period_end, amount FROM split WHERE NOT is_train),
h AS (SELECT org_id, count(*) AS h FROM test GROUP BY 1),
cut AS (SELECT org_id, max(period_end) AS cut FROM train GROUP BY 1),
train_gifts AS (SELECT v.* FROM valid v JOIN cut c USING (org_id) WHERE v.gift_date <= c.cut),""" + smoothing_ctes("train", "tr_") + "," + season_ctes("train_gifts", "tr_") + """,
st AS (SELECT s.*, h.h FROM tr_state s JOIN h USING (org_id)),
fc AS (""" + forecast_rows("st", "tr_season", "h") + """)
SELECT f.org_id, count(*)::BIGINT AS test_rows, sqrt(avg((t.amount - f.forecast) ^ 2)) AS rmse,
       avg(abs(t.amount - f.forecast)) AS mae, 100 * avg(abs((t.amount - f.forecast) / (t.amount + 1e-9))) AS mape,
       count(*) FILTER (WHERE t.amount = 0)::BIGINT AS zero_actuals
FROM fc f JOIN test t ON t.org_id = f.org_id AND t.period_end = f.date
GROUP BY f.org_id"""

FORECAST_REPORT_SQL = "WITH " + SERIES_CTE + "," + smoothing_ctes("pos", "") + "," + season_ctes("valid", "") + """,
fc AS (""" + forecast_rows("state", "season", "12") + """)
SELECT f.org_id, f.date, f.forecast, f.lower, f.upper, f.model, s.rmse, s.mae, s.mape
FROM fc f JOIN state s USING (org_id)"""

FORECAST_SUMMARY_SQL = "WITH " + SERIES_CTE + "," + smoothing_ctes("pos", "") + "," + season_ctes("valid", "") + """,
fc AS (""" + forecast_rows("state", "season", "12") + """),
hist AS (SELECT org_id, avg(amount) AS history_mean FROM series GROUP BY 1),
agg AS (SELECT org_id, sum(forecast) AS total, max(forecast) AS peak, avg(forecast) AS mean FROM fc GROUP BY 1)
SELECT a.org_id, total, peak, mean, history_mean, 100 * (mean - history_mean) / (history_mean + 1e-9) AS growth,
       100 * (mean - history_mean) / (history_mean + 1e-9) > 0 AS upward
FROM agg a JOIN hist USING (org_id)"""

FORECAST_EXTREMES_SQL = "WITH " + SERIES_CTE + "," + smoothing_ctes("pos", "") + "," + season_ctes("valid", "") + """,
fc AS (""" + forecast_rows("state", "season", "12") + """),
e AS (
  SELECT org_id, arg_min(date, (-forecast, date)) AS high_date, max(forecast) AS high_forecast,
         arg_min(date, (forecast, date)) AS low_date, min(forecast) AS low_forecast
  FROM fc GROUP BY 1
)
SELECT org_id, high_date, strftime(high_date, '%B %Y') AS high_label, high_forecast,
       low_date, strftime(low_date, '%B %Y') AS low_label, low_forecast
FROM e"""

FORECAST_TIMELINE_SQL = "WITH " + SERIES_CTE + "," + smoothing_ctes("pos", "") + "," + season_ctes("valid", "") + """,
fc AS (""" + forecast_rows("state", "season", "12") + """)
SELECT org_id, period_end AS date, 'history' AS kind, amount AS value, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper FROM series
UNION ALL
SELECT org_id, date, 'forecast', forecast, lower, upper FROM fc"""
