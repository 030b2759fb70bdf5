"""Model fallback, leaderboard, best-model choice and normalized scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givelens.operators.forecasters import MODELS, fit_forecasts, fit_metrics

Keys = Sequence[str]
EPS = 1e-9


def model_order() -> F.Column:
    """Position of a model in the leaderboard order."""
    return F.array_position(F.array(*[F.lit(m) for m in MODELS]), F.col("model")).cast("int")


def with_fallback(fits: DataFrame, smoothing: DataFrame, all_keys: DataFrame, model: str, keys: Keys = ("org_id",)) -> DataFrame:
    """The model's forecast where it succeeded; elsewhere the smoothing
    forecast under the model's name, flagged as placeholder with a reason."""
    keys = list(keys)
    good = fit_forecasts(fits, keys, model).select(
        "*", F.lit(False).alias("placeholder"), F.lit(None).cast("string").alias("fallback_reason")
    )
    ok_keys = good.select(*keys).distinct()
    reasons = fit_metrics(fits, keys).select(*keys, "reason")
    missing = all_keys.join(ok_keys, keys, "left_anti").join(reasons, keys, "left").select(
        *keys, F.coalesce(F.col("reason"), F.lit(f"{model} produced no forecast")).alias("fallback_reason")
    )
    fb = smoothing.join(missing, keys).select(
        *keys, "step", "date", "forecast", "lower", "upper", F.lit(model).alias("model"),
        F.lit(True).alias("placeholder"), "fallback_reason",
    )
    return good.unionByName(fb)


def fallback_metrics(metrics: DataFrame, naive: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Each key's hold-out errors, or those of the naive one-step rule where the model failed."""
    keys, errors = list(keys), ("rmse", "mae", "mape")
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    stood_in = naive.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in errors])
    return stood_in.join(metrics, keys, "left").select(
        *keys, *[F.when(ok, F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c) for c in errors]
    )


def leaderboard(metrics: dict[str, DataFrame], naive: DataFrame, all_keys: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Four rows per key in model order, with ``best`` marked.

    ``metrics`` maps each fitted model to (keys, status, rmse, mae, mape);
    ``naive`` holds the naive one-step metrics used by the smoothing row and
    by every model that failed.
    """
    keys = list(keys)
    nv = naive.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in ("rmse", "mae", "mape")])
    parts = []
    for model, m in metrics.items():
        j = all_keys.join(m.select(*keys, "status", "rmse", "mae", "mape"), keys, "left").join(nv, keys, "left")
        ok = F.coalesce(F.col("status") == "ok", F.lit(False))
        parts.append(j.select(
            *keys, F.lit(model).alias("model"),
            *[F.when(ok, F.col(c)).otherwise(F.col(f"_n_{c}")).alias(c) for c in ("rmse", "mae", "mape")],
            (~ok).alias("is_placeholder"), F.when(ok, "holdout_20pct").otherwise("naive_one_step").alias("eval_method"),
            (~ok).alias("fallback"),
        ))
    parts.append(all_keys.join(nv, keys, "left").select(
        *keys, F.lit("smoothing").alias("model"), *[F.col(f"_n_{c}").alias(c) for c in ("rmse", "mae", "mape")],
        F.lit(True).alias("is_placeholder"), F.lit("naive_one_step").alias("eval_method"), F.lit(False).alias("fallback"),
    ))
    board = parts[0]
    for p in parts[1:]:
        board = board.unionByName(p)
    return best_model(board, keys)


def best_model(board: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """``best`` is true for the eligible row (not placeholder, rmse present)
    with the lowest rmse; ties go to the earlier model; there may be none."""
    keys = list(keys)
    eligible = (~F.col("is_placeholder")) & F.col("rmse").isNotNull()
    w = Window.partitionBy(*keys).orderBy(
        F.when(eligible, 0).otherwise(1), F.col("rmse").asc_nulls_last(), model_order()
    )
    return board.withColumn("best", eligible & (F.row_number().over(w) == 1))


def model_scores(board: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """Per metric among non-placeholder rows: ``1 - (v - min) / (max - min)``,
    1 when all values are equal, null for a null metric."""
    keys = list(keys)
    g = Window.partitionBy(*keys)
    real = board.filter(~F.col("is_placeholder"))

    def score(c: str) -> F.Column:
        lo, hi = F.min(c).over(g), F.max(c).over(g)
        return F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(1.0)).otherwise(
            1.0 - (F.col(c) - lo) / (hi - lo)
        )

    return real.select(*keys, "model", *[score(c).alias(f"{c}_score") for c in ("rmse", "mae", "mape")])


def relative_rmse(board: DataFrame, keys: Keys = ("org_id",)) -> DataFrame:
    """RMSE as a percentage of the key's largest RMSE (placeholders included
    in the maximum), capped at 100; 0 for placeholder or missing rows."""
    keys = list(keys)
    m = F.max("rmse").over(Window.partitionBy(*keys))
    rel = F.when(
        (~F.col("is_placeholder")) & F.col("rmse").isNotNull(),
        F.least(100.0 * F.col("rmse") / (m + EPS), F.lit(100.0)),
    ).otherwise(F.lit(0.0))
    return board.select(*keys, "model", rel.alias("relative_rmse"))


#: Organization sizes by number of gifts: label and lowest number, the largest first.
SIZE_BANDS = (("10000+", 10_000), ("1000-9999", 1000), ("100-999", 100), ("under 100", 0))


def accuracy_by_size(fits: dict[str, DataFrame], smoothing: DataFrame, sizes: DataFrame) -> DataFrame:
    """Median hold-out error of every model per band of organization sizes, with a default model for each.

    ``fits`` maps models to ``org_id, status, rmse``, ``smoothing`` has ``org_id,
    rmse`` of organizations with a hold-out, and ``sizes`` has ``org_id, gifts,
    usual`` (the mean week). Errors are percentages of the mean week. Where a
    model failed, the error of smoothing stands in. The default is the model with
    the lowest error that did not fail everywhere; smoothing never is.
    """
    band = F.lit(None).cast("string")
    for label, least in reversed(SIZE_BANDS):
        band = F.when(F.col("gifts") >= least, label).otherwise(band)
    orgs = smoothing.select("org_id", F.col("rmse").alias("stand_in")).join(sizes, "org_id")
    orgs = orgs.select("org_id", "stand_in", "usual", band.alias("band"))
    parts = [orgs.select("band", F.lit("smoothing").alias("model"), "usual", F.col("stand_in").alias("rmse"), F.lit(False).alias("lost"))]
    for model, fit in fits.items():
        scored = F.when(F.col("status") == "ok", F.col("rmse"))
        joined = orgs.join(fit.select("org_id", "status", "rmse"), "org_id", "left")
        parts.append(joined.select(
            "band", F.lit(model).alias("model"), "usual", F.coalesce(scored, "stand_in").alias("rmse"), scored.isNull().alias("lost"),
        ))
    table = reduce(DataFrame.unionByName, parts).groupBy("band", "model").agg(
        F.count("*").alias("organizations"), F.count_if("lost").alias("failed"),
        F.median(100 * F.col("rmse") / F.col("usual")).alias("error_pct"),
    )
    eligible = (F.col("model") != "smoothing") & (F.col("failed") < F.col("organizations"))
    best = Window.partitionBy("band").orderBy(F.when(eligible, 0).otherwise(1), "error_pct", model_order())
    return table.withColumn("is_default", eligible & (F.row_number().over(best) == 1))
