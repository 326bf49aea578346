"""An archive of cart events by day, which outlives the message topics."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.functions.text import utf8_text
from cartflow.functions.timeparts import utc_date
from cartflow.sources.envelope import POSITION
from cartflow.sources.events import event_texts
from cartflow.sources.tables import spread_input

_RECORD = "topic string, partition int, offset long, timestamp timestamp"
TABLES = {
    "events": f"{_RECORD}, place int, event string, day date, batch string",
    "quarantine": f"{_RECORD}, value binary, day date, batch string",
}


class DailyArchive:
    """``foreachBatch`` handler that adds each record once, to the folder of its UTC day.

    ``events`` holds every event as JSON text with all its fields, its record's
    position and its ``place`` in the record, from 1.  ``quarantine`` holds the
    records without an event, unchanged.

    A replayed micro-batch replaces what it wrote before.  Records that others have
    archived are left out; copies share a timestamp, so only positions of the days
    at hand are read for that.  ``run`` names the stream's checkpoint: a restart
    keeps it, and a stream with a new checkpoint needs a new one.
    """

    def __init__(self, path: str, run: str):
        self.path, self.run = path.rstrip("/"), run

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        try:
            return spark.read.schema(TABLES[name]).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], TABLES[name])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{self.run}-{batch_id}"
        records = batch.select("value", "timestamp", *POSITION, utc_date("timestamp").alias("day"))
        days = [day for day, in records.select("day").distinct().collect()]
        known = [self.table(spark, name).where(F.col("day").isin(days) & (F.col("batch") != own)).select(*POSITION) for name in TABLES]
        new = spread_input(records).dropDuplicates([*POSITION]).join(known[0].union(known[1]), [*POSITION], "left_anti").withColumn(
            "found", event_texts(utf8_text("value")))
        has_events = F.coalesce(F.size("found") > 0, F.lit(False))
        events = new.where(has_events).select("*", F.posexplode("found").alias("before", "event")).withColumn(
            "place", F.col("before") + 1)
        for name, rows in (("events", events), ("quarantine", new.where(~has_events))):
            columns = [c for c in StructType.fromDDL(TABLES[name]).names if c != "batch"]
            # Days are dealt out whole, large ones in several parts.
            rows.select(*columns).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
                f"{self.path}/{name}/batch={own}")

    def contents(self, spark: SparkSession) -> DataFrame:
        """Records, events and quarantined records of each day and topic."""
        events = self.table(spark, "events").select("day", "topic", (F.col("place") == 1).cast("long").alias("records"),
                                                    F.lit(1).alias("events"), F.lit(0).alias("quarantined"))
        apart = self.table(spark, "quarantine").select("day", "topic", F.lit(1).alias("records"), F.lit(0).alias("events"),
                                                       F.lit(1).alias("quarantined"))
        return events.union(apart).groupBy("day", "topic").agg(
            *(F.sum(c).alias(c) for c in ("records", "events", "quarantined")))
