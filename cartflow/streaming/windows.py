"""Message counts over event-time windows on a live stream.

:func:`windowed_message_counts` is a plain watermarked aggregate: it drops
records that come after their window has closed.  :class:`WindowCounts` keeps
them: they are listed in a table of their own and added to their windows, so live
counts end up equal to those over stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.sinks.changelog import ChangeLog
from cartflow.sinks.folders import finished


def windowed_message_counts(stream: DataFrame, length: str, slide: str | None = None, *,
                            delay: str, ts: str = "timestamp") -> DataFrame:
    """Counts per event-time window of ``length`` sliding by ``slide``
    (tumbling when ``slide`` is None), with a watermark of ``delay``.

    Records later than ``delay`` behind the newest timestamp seen are dropped
    from windows already closed, so ``delay`` has no default: it must cover the
    latest record that counts.
    """
    window = F.window(ts, length, slide) if slide else F.window(ts, length)
    return (stream.withWatermark(ts, delay)
            .groupBy(window.alias("window"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "messages"))


class WindowCounts:
    """``foreachBatch`` handler that counts messages per window and corrects
    windows that late records belong to.

    A window closes once a record ``delay`` after its end has been seen in an
    earlier micro-batch.  What still comes for it goes to ``late`` and is added
    to its count.  Records are reduced to counts per window before they are
    stored, so neither state nor reads grow with the number of messages.
    Replaying a micro-batch changes nothing.  Records without a timestamp are in
    no window.
    """

    def __init__(self, path: str, length: str, slide: str | None = None, *, delay: str, ts: str = "timestamp"):
        self.path = path.rstrip("/")
        self.window = F.window(ts, length, slide) if slide else F.window(ts, length)
        self.delay, self.ts = delay, ts
        self.counts = ChangeLog(f"{self.path}/counts", ["window_start", "window_end"], [], sums=["messages", "late_messages"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The first micro-batch makes the tables even if it is empty.
        if batch_id and batch.isEmpty():
            return
        earlier = [n for n, in finished(spark, f"{self.path}/newest/batch_id=*") if n < batch_id]
        seen = spark.read.parquet(f"{self.path}/newest/batch_id={earlier[-1]}").first() if earlier else None
        closed = F.lit(seen and seen.newest).cast("timestamp") - F.expr(f"INTERVAL {self.delay}")
        counts = batch.groupBy(self.window.alias("window")).agg(F.count(F.lit(1)).alias("messages")).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "messages",
            F.when(F.col("window.end") <= closed, F.col("messages")).otherwise(0).alias("late_messages"))
        self.counts.write_batch(counts, batch_id)
        spark.read.parquet(self.counts.batch_path(batch_id)).where("late_messages > 0").select(
            "window_start", "window_end", "late_messages").write.mode("overwrite").parquet(f"{self.path}/late/batch_id={batch_id}")
        batch.agg(F.greatest(F.max(self.ts), F.lit(seen and seen.newest).cast("timestamp")).alias("newest")).write.mode(
            "overwrite").parquet(f"{self.path}/newest/batch_id={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """``window_start``, ``window_end``, ``messages`` and how many of them came late."""
        return self.counts.current(spark)

    def late(self, spark: SparkSession) -> DataFrame:
        """Corrections made to closed windows, by micro-batch."""
        return spark.read.option("basePath", f"{self.path}/late").parquet(f"{self.path}/late/batch_id=*")
