"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_until_done(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   checkpoint: str, name: str | None = None, available_now: bool = True,
                   processing_time: str | None = None):
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint.

    With ``available_now`` the query processes what is available, in as
    many micro-batches as the source's rate limits ask for, and stops;
    this serves backfills, tests and restarts.  Otherwise it triggers every
    ``processing_time`` and the caller owns the returned query.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "2 seconds").start()
