"""Restartable incremental load job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from givelens.session import scratch_dir
from givelens.sources.tables import read_table
from givelens.streaming.gift_merge import donation_rows
from givelens.streaming.incremental import incremental_load


def gift_restartable_load_job(spark: SparkSession, folder: str, target: str | None = None, slice_days: int = 365) -> DataFrame:
    """Load the donation log in ``received_at`` slices and return the
    loaded donation table. Given the ``target`` of an earlier run, the job goes
    on where that run stopped; without one it begins a new table."""
    target = target or scratch_dir(spark, "gift-incremental")
    gifts = read_table(spark, folder, "gifts")
    incremental_load(spark, gifts, target, slice_days)
    return donation_rows(spark, target)
