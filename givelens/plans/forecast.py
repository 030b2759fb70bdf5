"""Weekly series and smoothing-forecast jobs.

Every job starts from exact daily totals per organization; the weekly series
(zero-filled Monday-to-Sunday weeks labelled by Sunday) and the monthly
totals behind the seasonal index are both derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.functions.calendar import month_start
from givelens.functions.formatting import month_full_year
from givelens.operators import series as SR
from givelens.operators import smoothing as SM
from givelens.operators.lookups import checked_broadcast
from givelens.operators.rollups import money_sum
from givelens.operators.seasonality import month_of_year_average, seasonal_index
from givelens.plans.inputs import daily_exact, gifts_valid
from givelens.session import scratch_dir
from givelens.sources.csv_files import write_csv_folder
from givelens.sources.tables import read_table


def weekly_series(daily: DataFrame) -> DataFrame:
    return SR.period_resample(daily, ["org_id"], date_col="date")


def season_from_daily(daily: DataFrame) -> DataFrame:
    monthly = daily.groupBy("org_id", month_start("date").alias("month")).agg(money_sum("amount").alias("amount"))
    return seasonal_index(month_of_year_average(monthly))


def smoothing_forecasts(daily: DataFrame, horizon: int = 12) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(series, state, forecast) of the smoothing forecaster over all organizations."""
    series = weekly_series(daily)
    state = SM.series_state(series)
    return series, state, SM.smoothing_forecast(state, season_from_daily(daily), horizon=horizon)


def period_resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled weekly series per organization."""
    return weekly_series(daily_exact(spark, folder))


def asof_resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals sampled at every Sunday, backward as-of."""
    daily = daily_exact(spark, folder).withColumn("amount", F.col("amount").cast("double"))
    return SR.asof_resample(daily)


def future_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of the next twelve weekly steps after each organization's last gift."""
    last = gifts_valid(spark, folder, ["org_id", "gift_date"]).groupBy("org_id").agg(
        F.max("gift_date").alias("last_date")
    )
    return SR.future_calendar(last)


def holiday_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks of each weekly series holding a public holiday of the organization's country."""
    series = weekly_series(daily_exact(spark, folder))
    countries = read_table(spark, folder, "organizations").select("org_id", "country")
    holidays = checked_broadcast(read_table(spark, folder, "holidays"))
    return SR.holiday_weeks(series, countries, holidays)


def holdout_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training part and last-20% hold-out of each weekly series."""
    return SR.holdout_split(weekly_series(daily_exact(spark, folder)))


def lag_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lag and calendar feature rows of each weekly series."""
    return SR.lag_features(weekly_series(daily_exact(spark, folder)))


def exponential_smoothing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed value of every week."""
    return SM.exponential_smoothing(weekly_series(daily_exact(spark, folder)))


def naive_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict-last-week errors and week-to-week spread per organization."""
    return SM.naive_backtest(weekly_series(daily_exact(spark, folder)))


def smoothing_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week seasonally adjusted smoothing forecast per organization."""
    return smoothing_forecasts(daily_exact(spark, folder, reuse=True))[2]


def holdout_smoothing_errors(daily: DataFrame, test_frac: float = 0.2) -> DataFrame:
    """Hold-out errors of the smoothing forecaster fitted on each training part.

    The seasonal index uses only gifts dated within the training weeks. The
    per-organization cut-off is joined to daily totals, not to raw gifts, so
    the join input is small whatever the skew of organizations.
    """
    split = SR.holdout_split(weekly_series(daily), test_frac=test_frac)
    train = split.filter(F.col("part") == "train").select("org_id", "period_end", "amount")
    test = split.filter(F.col("part") == "test").select("org_id", F.col("period_end").alias("date"), F.col("amount").alias("actual"))
    h = test.groupBy("org_id").agg(F.count(F.lit(1)).cast("int").alias("h"))
    cut = train.groupBy("org_id").agg(F.max("period_end").alias("_cut"))
    train_daily = daily.join(cut, "org_id").filter(F.col("date") <= F.col("_cut")).drop("_cut")
    state = SM.series_state(train).join(h, "org_id")
    fc = SM.smoothing_forecast(state, season_from_daily(train_daily), horizon_col="h")
    return SM.forecast_errors(fc.join(test, ["org_id", "date"]))


def forecast_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE, MAE and MAPE of the smoothing forecast per organization."""
    e = holdout_smoothing_errors(daily_exact(spark, folder, reuse=True))
    return e.select("org_id", "test_rows", "rmse", "mae", "mape", "zero_actuals")


def forecast_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows with the model's metrics repeated; also written as CSV
    with N/A for missing metrics. Returns the rows before writing."""
    _, state, fc = smoothing_forecasts(daily_exact(spark, folder, reuse=True))
    report = fc.join(state.select("org_id", "rmse", "mae", "mape"), "org_id").select(
        "org_id", "date", "forecast", "lower", "upper", "model", "rmse", "mae", "mape"
    )
    write_csv_folder(report, scratch_dir(spark, "forecast-report-csv"), null_value="N/A")
    return report


def forecast_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total, peak and mean of the forecast and growth over the history mean."""
    series, _, fc = smoothing_forecasts(daily_exact(spark, folder, reuse=True))
    hist = series.groupBy("org_id").agg(F.avg("amount").alias("history_mean"))
    agg = fc.groupBy("org_id").agg(
        F.sum("forecast").alias("total"), F.max("forecast").alias("peak"), F.avg("forecast").alias("mean")
    )
    growth = 100.0 * (F.col("mean") - F.col("history_mean")) / (F.col("history_mean") + SM.EPS)
    return agg.join(hist, "org_id").select(
        "org_id", "total", "peak", "mean", "history_mean", growth.alias("growth"), (growth > 0).alias("upward")
    )


def forecast_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of each organization's forecast peak and low (earliest on ties)."""
    fc = smoothing_forecasts(daily_exact(spark, folder, reuse=True))[2]
    e = fc.groupBy("org_id").agg(
        F.min_by("date", F.struct(-F.col("forecast"), F.col("date"))).alias("high_date"),
        F.max("forecast").alias("high_forecast"),
        F.min_by("date", F.struct(F.col("forecast"), F.col("date"))).alias("low_date"),
        F.min("forecast").alias("low_forecast"),
    )
    return e.select(
        "org_id", "high_date", month_full_year("high_date").alias("high_label"), "high_forecast",
        "low_date", month_full_year("low_date").alias("low_label"), "low_forecast",
    )


def forecast_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    """History and forecast of each organization on one weekly axis."""
    series, _, fc = smoothing_forecasts(daily_exact(spark, folder, reuse=True))
    hist = series.select(
        "org_id", F.col("period_end").alias("date"), F.lit("history").alias("kind"), F.col("amount").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
    )
    future = fc.select("org_id", "date", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"), "lower", "upper")
    return hist.unionByName(future)
