"""Structured Streaming of the donation log into the donation table,
monthly totals and drought alerts.

The stream is any streaming DataFrame of raw gift rows (a file, Kafka or
table source) in ``received_at`` order. Each micro-batch is merged by
:func:`givelens.streaming.gift_merge.merge_batch` inside ``foreachBatch``; the
query's checkpoint records which batches were planned, and the merge is
idempotent per batch id, so a stopped query resumes from its checkpoint
without losing or repeating gifts. No watermark cuts off late gifts: a gift
arriving months after its date still updates its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from givelens.streaming.gift_merge import merge_batch


def run_gift_stream(stream: DataFrame, target: str, checkpoint: str,
                    drought: bool = False, available_now: bool = True, timeout_s: float | None = None):
    """Start (or resume) the merge of ``stream`` into ``target``.

    With ``available_now`` the query processes everything available, in as
    many micro-batches as the source allows, and stops; otherwise it keeps
    running and the caller stops it.
    """
    def merge(batch: DataFrame, epoch: int) -> None:
        merge_batch(batch, epoch, target, drought=drought)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query
