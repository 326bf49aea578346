"""Smaller streaming jobs: word counts, offset audit, SQL over each batch
and a folder replaced by every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.words import word_tokens
from cartflow.operators.offsets import batch_offset_ranges
from cartflow.sinks.folders import finished
from cartflow.sources.envelope import with_batch_start
from cartflow.sources.events import parse_events
from cartflow.sources.tables import spread_input


def running_word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """A streaming aggregate of word counts.  Its state is one count per word
    seen so far; run it in ``update`` mode so each micro-batch emits only the
    words whose count changed."""
    return (lines.select(F.explode(word_tokens(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


class ChangedCountsSink:
    """``foreachBatch`` handler storing each micro-batch's changed counts in
    its own folder; the latest count of a word is its greatest."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def final_counts(self, spark: SparkSession) -> DataFrame:
        return (spark.read.option("basePath", self.path).parquet(f"{self.path}/batch_id=*")
                .groupBy("word").agg(F.max("count").alias("count")))


class OffsetAuditSink:
    """``foreachBatch`` handler appending, per micro-batch, the offsets each
    2-second batch consumed per topic and partition."""

    def __init__(self, path: str, batch_seconds: int = 2):
        self.path = path.rstrip("/")
        self.batch_seconds = batch_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ranges = batch_offset_ranges(with_batch_start(batch, self.batch_seconds))
        ranges.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per batch, topic and partition, also for a batch whose
        records came in several micro-batches."""
        return spark.read.parquet(f"{self.path}/batch_id=*").groupBy("batch_start", "topic", "partition").agg(
            F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
            F.sum("records").alias("records"))


# The query run over each batch's events: user and amount text of every event
# that carries a products field.
CARTS_WITH_PRODUCTS_SQL = (
    "SELECT batch_start, user_id, cart_amount FROM {view} WHERE products IS NOT NULL")


class SqlPerBatch:
    """``foreachBatch`` handler that exposes each batch's parsed events as a
    temporary view, runs a SQL query on it, stores the result and drops the
    view again."""

    def __init__(self, path: str, query: str = CARTS_WITH_PRODUCTS_SQL, view: str = "cart_events",
                 batch_seconds: int = 2):
        self.path = path.rstrip("/")
        self.query = query
        self.view = view
        self.batch_seconds = batch_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = parse_events(with_batch_start(spread_input(batch), self.batch_seconds),
                              keep=["batch_start"], as_written=True)
        spark = events.sparkSession
        events.createOrReplaceTempView(self.view)
        try:
            result = spark.sql(self.query.format(view=self.view))
            result.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        finally:
            spark.catalog.dropTempView(self.view)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/batch_id=*")


class ReplaceFolderEachBatch:
    """``foreachBatch`` handler that keeps a JSON folder with the rows of the
    newest 2-second batch so far.

    Each micro-batch stores the rows of its own newest batch in ``log`` (by
    default beside the folder), and a manifest: which batch is the newest of all
    and which micro-batches saw parts of it.  Only those are read for the JSON
    folder, so late records never replace newer ones, a batch that several
    micro-batches share comes out whole, and the work does not grow with history.
    """

    def __init__(self, path: str, batch_seconds: int = 2, log: str | None = None):
        self.path = path.rstrip("/")
        self.log = (log or f"{self.path}-batches").rstrip("/")
        self.batch_seconds = batch_seconds

    def _manifest(self, spark: SparkSession, before: int):
        """What the last micro-batch before this one left; None at the start."""
        known = [n for n, in finished(spark, f"{self.log}/manifests/batch_id=*") if n < before]
        return spark.read.parquet(f"{self.log}/manifests/batch_id={known[-1]}").first() if known else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The first micro-batch makes the folder even if it is empty.
        if batch_id and batch.isEmpty():
            return
        spark = batch.sparkSession
        records = with_batch_start(spread_input(batch), self.batch_seconds)
        own = records.agg(F.max("batch_start").alias("newest")).first().newest
        before = self._manifest(spark, batch_id)
        if before and before.newest and (own is None or own < before.newest):
            newest, parts = before.newest, before.parts
        else:
            newest, parts = own, [*(before.parts if before and before.newest == own else []), batch_id]
        if batch_id in parts:
            events = parse_events(records.where(F.col("batch_start") == F.lit(own)), keep=["batch_start"], as_written=True)
            events.where(F.col("products").isNotNull()).select("user_id", "cart_amount").write.mode(
                "overwrite").parquet(f"{self.log}/rows/batch_id={batch_id}")
            spark.read.parquet(*(f"{self.log}/rows/batch_id={n}" for n in parts)).select(
                "user_id", "cart_amount").write.mode("overwrite").json(self.path)
        spark.createDataFrame([(newest, parts)], "newest timestamp, parts array<long>").coalesce(1).write.mode(
            "overwrite").parquet(f"{self.log}/manifests/batch_id={batch_id}")
