"""Restartable incremental load of the donation log in ``received_at`` order.

Each run takes the gifts that no committed batch has loaded and cuts them into
``received_at`` slices of a fixed length. A slice is one batch merged by
:func:`givelens.streaming.gift_merge.merge_batch`. The time up to which it
reaches is written before its commit marker, so a load stopped at any point goes
on behind the last committed slice, and a later run loads what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givelens.streaming.gift_merge import committed_part, last_committed, merge_batch

DAY = 86_400_000_000  # microseconds


def _pending(spark: SparkSession, gifts: DataFrame, target: str) -> DataFrame:
    """Gifts received since the last committed slice ended, that very moment included."""
    progress = committed_part(spark, target, "progress")
    upto = progress.agg(F.max("upto")).first()[0] if progress is not None else None
    if upto is None:
        return gifts
    edge = F.timestamp_micros(F.lit(upto))
    known = ["gift_id", "received_at"]
    loaded = committed_part(spark, target, "seen").select(known).union(committed_part(spark, target, "quarantine").select(known))
    at_edge = loaded.filter(F.col("received_at") == edge)
    return gifts.filter(F.col("received_at") >= edge).join(at_edge, known, "left_anti")


def incremental_load(spark: SparkSession, gifts: DataFrame, target: str, slice_days: int = 90,
                     max_batches: int | None = None) -> int:
    """Load what is new in ``gifts`` into ``target``; return the number of
    batches run in this call. ``max_batches`` stops early (the next call
    resumes)."""
    pending = _pending(spark, gifts, target)
    low, high = pending.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    if low is None:
        return 0
    done = last_committed(spark, target)
    first = 0 if done is None else done + 1
    slices = (high - low) // (slice_days * DAY) + 1
    ran = slices if max_batches is None else min(slices, max_batches)
    for i in range(ran):
        start, end = (low + n * slice_days * DAY for n in (i, i + 1))
        received = F.col("received_at")
        part = pending.filter((received >= F.timestamp_micros(F.lit(start))) & (received < F.timestamp_micros(F.lit(end))))
        spark.createDataFrame([(min(end, high),)], "upto BIGINT").write.mode("overwrite").parquet(
            f"{target}/progress/epoch={first + i}"
        )
        merge_batch(part, first + i, target, totals=False)
    return ran
