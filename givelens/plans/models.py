"""Model jobs: unit-root test, ARIMA order search and forecast, additive and
boosted-tree forecasts, fallback to smoothing, and the model leaderboard."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.functions.calendar import month_start
from givelens.functions.periods import WEEKLY, Frequency, frequency
from givelens.operators import evaluation as EV
from givelens.operators import forecasters as FC
from givelens.operators import smoothing as SM
from givelens.operators.fit_store import kept_fits
from givelens.operators.drought import drought_outlook
from givelens.operators.lookups import checked_broadcast
from givelens.operators.series import giving_series, holiday_periods, period_resample
from givelens.operators.rollups import monthly_rollup, weekly_rollup
from givelens.plans.forecast import holdout_smoothing_errors, season_from_daily, weekly_series
from givelens.plans.inputs import daily_exact, monthly
from givelens.session import scratch_dir
from givelens.sources.csv_files import read_csv_folder, write_csv_folder
from givelens.sources.tables import read_table

# Leaderboard best-model choice and scores over a leaderboard view
# (org_id, model, rmse, mae, mape, is_placeholder); used to check the ranking
# logic on leaderboards whose metric values are produced by the models.
BEST_MODEL_SQL = """
SELECT org_id, model, rmse,
       coalesce(row_number() OVER (
         PARTITION BY org_id ORDER BY CASE WHEN NOT is_placeholder AND rmse IS NOT NULL THEN 0 ELSE 1 END,
         rmse NULLS LAST, list_position(['arima', 'additive', 'boosted', 'smoothing'], model)) = 1
         AND NOT is_placeholder AND rmse IS NOT NULL, false) AS best
FROM leaderboard"""


def _series(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    daily = daily_exact(spark, folder, reuse=True)
    return daily, weekly_series(daily)


def _holidays(spark: SparkSession, folder: str, series: DataFrame, every: Frequency) -> DataFrame:
    orgs = read_table(spark, folder, "organizations").select("org_id", "country")
    hol = checked_broadcast(read_table(spark, folder, "holidays"))
    return holiday_periods(series, orgs.join(hol, "country"), every)


def fits_for(spark: SparkSession, folder: str, model: str, series: DataFrame | None = None,
             horizon: int = FC.HORIZON, every: Frequency = WEEKLY, pool: DataFrame | None = None) -> DataFrame:
    if series is None:
        series = _series(spark, folder)[1]
    if model == "arima":
        return FC.arima_fits(series, horizon=horizon, frequency=every)
    if model == "additive":
        return FC.additive_fits(series, _holidays(spark, folder, series, every), horizon=horizon, frequency=every, pool=pool)
    if model == "boosted":
        return FC.boosted_fits(series, horizon=horizon, frequency=every)
    raise ValueError(f"unknown model {model!r}; expected arima, additive or boosted")


def _persisted_fits(spark: SparkSession, folder: str, model: str, series: DataFrame, out: str,
                    horizon: int = FC.HORIZON, every: Frequency = WEEKLY) -> DataFrame:
    """Fit once and write the rows, so forecasts, metrics and fallbacks all
    read the same fitted result."""
    fits_for(spark, folder, model, series, horizon, every).write.mode("overwrite").parquet(f"{out}/fits_{model}")
    return spark.read.parquet(f"{out}/fits_{model}")


def stationarity_test_job(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey-Fuller decision per organization on the training weeks."""
    return FC.stationarity(_series(spark, folder)[1])


def arima_order_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest-AIC ARIMA orders per organization on the training weeks."""
    return FC.order_search(_series(spark, folder)[1])


def arima_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week ARIMA forecast with an 80% interval per organization."""
    return FC.fit_forecasts(fits_for(spark, folder, "arima"), ["org_id"], "arima")


def additive_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week additive-model forecast per organization."""
    return FC.fit_forecasts(fits_for(spark, folder, "additive"), ["org_id"], "additive")


def boosted_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week boosted-tree forecast per organization."""
    return FC.fit_forecasts(fits_for(spark, folder, "boosted"), ["org_id"], "boosted")


def forecast_with_fallback(spark: SparkSession, folder: str, model: str = "arima", out: str | None = None,
                           horizon: int = FC.HORIZON, every: Frequency = WEEKLY,
                           daily: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(forecast rows with placeholder flags, per-organization fit status), from ``daily`` totals if given."""
    out = out or scratch_dir(spark, f"forecast-{model}")
    daily = daily_exact(spark, folder, reuse=True) if daily is None else daily
    series = giving_series(daily, every)
    fits = _persisted_fits(spark, folder, model, series, out, horizon, every)
    state = SM.series_state(series)
    smoothing = SM.smoothing_forecast(state, season_from_daily(daily), horizon=horizon, frequency=every)
    all_keys = series.select("org_id").distinct()
    return EV.with_fallback(fits, smoothing, all_keys, model), FC.fit_metrics(fits, ["org_id"])


def forecast_with_fallback_job(spark: SparkSession, folder: str, model: str = "arima") -> DataFrame:
    """ARIMA forecasts where the fit succeeds, smoothing elsewhere."""
    return forecast_with_fallback(spark, folder, model)[0]


def forecast_job(spark: SparkSession, folder: str, model: str = "arima") -> DataFrame:
    """Forecast every organization with ``model`` (smoothing where it fails),
    write the forecast table, the per-organization metrics with fallback
    reasons, and the CSV report with N/A for missing metrics."""
    out = scratch_dir(spark, f"forecast-job-{model}")
    daily = daily_exact(spark, folder, reuse=True)
    rows, status = forecast_with_fallback(spark, folder, model, out, daily=daily)
    rows.write.mode("overwrite").parquet(f"{out}/forecast")
    status.write.mode("overwrite").parquet(f"{out}/metrics")
    naive = SM.naive_backtest(weekly_series(daily))
    metrics = EV.fallback_metrics(spark.read.parquet(f"{out}/metrics"), naive)
    report = spark.read.parquet(f"{out}/forecast").join(metrics, "org_id").select(
        "org_id", "step", "date", "forecast", "lower", "upper", "model", "rmse", "mae", "mape", "placeholder", "fallback_reason",
    )
    write_csv_folder(report, f"{out}/report_csv", null_value="N/A")
    return report


#: Fewest and most periods that can be forecast at once.
HORIZONS = (4, 52)


def period_forecast_job(spark: SparkSession, folder: str, every: str = "monthly", horizon: int = 12, model: str = "arima") -> DataFrame:
    """Forecast of every organization's giving for budgets and grant cycles, by default twelve months ahead.

    ``every`` is weekly, fortnightly or monthly, ``horizon`` 4 to 52 periods and
    ``model`` arima, additive or boosted. Smoothing stands in where the model
    fails, marked and with the reason. Writes the forecast table and returns it.
    """
    if not HORIZONS[0] <= horizon <= HORIZONS[1]:
        raise ValueError(f"horizon must be {HORIZONS[0]} to {HORIZONS[1]} periods, not {horizon}")
    out = scratch_dir(spark, f"period-forecast-{model}")
    rows, _ = forecast_with_fallback(spark, folder, model, out, horizon, frequency(every))
    rows.write.parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def drought_outlook_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coming twelve months of every organization against its usual month, with the campaigns that start then.

    Also writes the list of months that would be a drought.
    """
    forecast = period_forecast_job(spark, folder).withColumn("month", month_start("date"))
    plans = read_table(spark, folder, "campaign_plans").withColumn("month", month_start("planned_start"))
    outlook = drought_outlook(forecast, monthly(spark, folder), plans)
    out = scratch_dir(spark, "drought-outlook")
    outlook.write.parquet(f"{out}/outlook")
    outlook = spark.read.parquet(f"{out}/outlook")
    outlook.filter("severity <> 'Normal'").write.parquet(f"{out}/warnings")
    return outlook


def _all_metrics(spark: SparkSession, folder: str, series: DataFrame, out: str, store: str | None = None) -> dict[str, DataFrame]:
    """Hold-out metrics of the fitted models.

    The fits are independent jobs, run side by side so that the last tasks of
    one overlap the next. With a ``store``, only series that changed since its
    last use are fitted.
    """
    names = ("arima", "additive", "boosted")

    def fitted_by(model: str) -> DataFrame:
        if store is None:
            return _persisted_fits(spark, folder, model, series, out)
        return kept_fits(
            lambda changed: fits_for(spark, folder, model, changed, pool=series), series, f"{store}/{model}",
            settings="own trees" if model == "boosted" else "",
        )

    with ThreadPoolExecutor(max_workers=len(names)) as threads:
        fitted = dict(zip(names, threads.map(fitted_by, names)))
    return {m: FC.fit_metrics(fitted[m], ["org_id"]) for m in names}


def model_leaderboard(spark: SparkSession, folder: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Leaderboard of all models, written to ``out``/board. ``store`` is a folder that keeps fits between runs."""
    out = out or scratch_dir(spark, "leaderboard")
    _, series = _series(spark, folder)
    series.write.mode("overwrite").parquet(f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    metrics = _all_metrics(spark, folder, series, out, store)
    naive = SM.naive_backtest(series)
    board = EV.leaderboard(metrics, naive, series.select("org_id").distinct())
    board.write.mode("overwrite").parquet(f"{out}/board")
    return spark.read.parquet(f"{out}/board")


def _board(spark: SparkSession, folder: str, written: str | None) -> DataFrame:
    """The leaderboard at ``written``, or a new one."""
    return spark.read.parquet(written) if written else model_leaderboard(spark, folder)


def model_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out metrics of every forecaster per organization, best marked."""
    return model_leaderboard(spark, folder).select(
        "org_id", "model", "rmse", "mae", "mape", "is_placeholder", "eval_method", "fallback", "best"
    )


def best_model_job(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    """Best real model per organization by hold-out RMSE, from the leaderboard ``written`` earlier or a new one."""
    return _board(spark, folder, written).select("org_id", "model", "rmse", "best")


def model_scores_job(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    """Error metrics of real models normalized to 0..1 per organization."""
    return EV.model_scores(_board(spark, folder, written))


def relative_rmse_job(spark: SparkSession, folder: str, written: str | None = None) -> DataFrame:
    """RMSE of each model relative to the organization's largest."""
    return EV.relative_rmse(_board(spark, folder, written))


def leaderboard_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the leaderboard as CSV with a header row and read it back."""
    board = model_leaderboard_job(spark, folder)
    path = scratch_dir(spark, "leaderboard-csv")
    write_csv_folder(board, path)
    return read_csv_folder(spark, path, board.schema)


def model_comparison_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fit all forecasters, rank them on held-out data, export the leaderboard,
    and return it with RMSE scores and relative RMSE. With the folder ``store``,
    a later run fits only what changed."""
    out = scratch_dir(spark, "model-comparison")
    board = model_leaderboard(spark, folder, out, store)
    scores = EV.model_scores(board).select("org_id", "model", "rmse_score")
    rel = EV.relative_rmse(board)
    result = board.join(scores, ["org_id", "model"], "left").join(rel, ["org_id", "model"]).select(
        "org_id", "model", "rmse", "mae", "mape", "is_placeholder", "eval_method", "fallback", "best",
        "rmse_score", "relative_rmse",
    )
    write_csv_folder(result, f"{out}/leaderboard_csv")
    return result


def _daily_donors(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and donors per organization and day, written once for all that is derived from them."""
    return daily_exact(spark, folder, True, F.sum("donors").alias("donors"))


def donor_series(daily: DataFrame, min_weeks: int = 6) -> DataFrame:
    """Zero-filled weekly donor sums of organizations with at least
    ``min_weeks`` weeks holding valid gifts."""
    weeks = weekly_rollup(daily, date_col="date").groupBy("org_id").agg(F.count(F.lit(1)).alias("_weeks"))
    ready = weeks.filter(F.col("_weeks") >= min_weeks).select("org_id")
    return period_resample(daily, ["org_id"], "date", "donors").join(ready, "org_id", "left_semi")


def donor_forecasts(daily: DataFrame) -> DataFrame:
    fits = FC.arima_fits(donor_series(daily), value="donors", holdout=False, last_resort=True)
    return FC.fit_forecasts(fits, ["org_id"], "arima")


def donor_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-week ARIMA forecast of weekly donor counts for organizations
    with at least six weeks of gifts."""
    return donor_forecasts(_daily_donors(spark, folder))


def donor_analytics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization: weekly donor series with its trend, churn and a donor
    forecast for organizations with enough history. Writes the weekly trend
    and the donor forecast; returns one summary row per organization."""
    from givelens.operators.donors import donor_churn, donor_trend

    out = scratch_dir(spark, "donor-analytics")
    daily = _daily_donors(spark, folder)
    weekly = weekly_rollup(daily, date_col="date")
    weekly.write.mode("overwrite").parquet(f"{out}/weekly")
    weekly = spark.read.parquet(f"{out}/weekly")
    donor_trend(weekly).write.mode("overwrite").parquet(f"{out}/donor_trend")
    donor_forecasts(daily).write.mode("overwrite").parquet(f"{out}/donor_forecast")
    churn = donor_churn(monthly_rollup(daily, date_col="date", donor_id=None))
    per = weekly.groupBy("org_id").agg(F.count(F.lit(1)).alias("weeks"), F.sum("donors").cast("bigint").alias("total_donors"))
    return per.join(churn, "org_id").select(
        "org_id", "weeks", "total_donors", "churn_rate", "retention_rate", "at_risk", "trend", "risk_level",
        (F.col("weeks") >= 6).alias("forecast_ready"),
    )


def org_forecast_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of every model per organization size, to choose a default model for each."""
    out = scratch_dir(spark, "forecast-accuracy")
    daily = daily_exact(spark, folder, True, F.count("*").alias("gifts"))
    weekly_series(daily).write.parquet(f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    gifts = daily.groupBy("org_id").agg(F.sum("gifts").alias("gifts"))
    sizes = series.groupBy("org_id").agg(F.avg("amount").alias("usual")).join(gifts, "org_id")
    metrics = _all_metrics(spark, folder, series, out)
    return EV.accuracy_by_size(metrics, holdout_smoothing_errors(daily), sizes)
