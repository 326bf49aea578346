"""Recording a consumer group's position once its batch is written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class CommitAfterWrites:
    """``foreachBatch`` handler that runs ``job`` and then appends the group's
    new offsets to a log shaped like ``offset_commits``.

    A failed write raises before anything is committed, so the batch is read
    again.  ``start`` is what ``operators.offsets.start_positions`` returns.  A
    position never moves back, and each commit is later than the stored one.
    """

    def __init__(self, job: Callable[[DataFrame, int], None], start: DataFrame, path: str):
        self.job, self.start, self.path = job, start, path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.job(batch, batch_id)
        reached = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_reached"))
        self._commit(self.start.join(reached, ["topic", "partition"]), F.col("_reached"), f"batch_id={batch_id}")

    def commit_all(self, spark: SparkSession) -> None:
        """Commit the end of every partition, also of those without new records."""
        self._commit(self.start, F.col("end_offset"), "end")

    def _commit(self, positions: DataFrame, offset: Column, name: str) -> None:
        later = F.greatest(F.current_timestamp(), F.col("stored_at") + F.expr("INTERVAL 1 MICROSECOND"))
        positions.select("group_id", "topic", "partition", F.greatest("from_offset", offset).alias("committed_offset"),
                         later.alias("committed_at"), F.lit(None).cast("string").alias("metadata")).write.mode(
            "overwrite").parquet(f"{self.path}/{name}")

    def commits(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/*")
