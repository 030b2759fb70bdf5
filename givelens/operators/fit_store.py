"""Model fits that are kept between runs, so that only series that changed are fitted again."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

Keys = Sequence[str]


def series_digests(series: DataFrame, keys: Keys = ("org_id",), value: str = "amount", settings: str = "") -> DataFrame:
    """``digest`` of each key's whole series and of ``settings``."""
    rows = F.to_json(F.sort_array(F.collect_list(F.struct("period_end", value))))
    return series.groupBy(*keys).agg(F.sha2(F.concat_ws("|", F.lit(settings), rows), 256).alias("digest"))


def kept_fits(fit: Callable[[DataFrame], DataFrame], series: DataFrame, store: str, keys: Keys = ("org_id",),
              value: str = "amount", settings: str = "", pooled: bool = False) -> DataFrame:
    """Fit rows of every key; ``fit`` gets only the series that ``store`` has no fit of.

    New fits are appended to the table ``store``, those of failed models too.
    ``settings`` names all else that the fits depend on. A ``pooled`` model
    learns from all series at once, so a change of one refits them all.
    """
    spark, keys = series.sparkSession, list(keys)
    if pooled:
        total = F.sum(F.xxhash64(*keys, "digest").cast("decimal(38,0)"))
        settings = f"{settings}|{series_digests(series, keys, value).agg(total).first()[0]}"
    digests = series_digests(series, keys, value, settings)
    try:
        known = spark.read.parquet(store).select(*keys, "digest").distinct()
        changed = digests.join(known, [*keys, "digest"], "left_anti")
    except AnalysisException:
        changed = digests
    if not changed.isEmpty():
        fits = fit(series.join(changed.select(*keys), keys, "left_semi"))
        fits.join(changed, keys).write.mode("append").parquet(store)
    # Two runs at the same time may both have stored a fit.
    kept = spark.read.parquet(store).join(digests, [*keys, "digest"], "left_semi")
    return kept.drop("digest").dropDuplicates([*keys, "step"])
