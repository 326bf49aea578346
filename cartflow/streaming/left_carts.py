"""Carts that their users left, found while events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import parse_number
from cartflow.functions.timeparts import hour_start
from cartflow.sources.envelope import POSITION
from cartflow.sources.events import parse_events
from cartflow.sources.tables import spread_input


class LeftCarts:
    """``foreachBatch`` handler that keeps each user's first and last event of every hour.

    Only the last event of an hour can be followed by an hour of silence, so nothing
    else is needed to find left carts.  Firsts and lasts of several micro-batches
    merge to those of all records: late records, redelivered copies and replayed
    micro-batches change nothing, and a busy user leaves one row an hour.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = parse_events(spread_input(batch.select("value", "timestamp", *POSITION)), core=True)
        products = F.size(F.array_distinct(F.array_compact(F.transform("products", lambda p: p["id"]))))
        last = F.struct("timestamp", *POSITION, "event_index", "session_id",
                        F.greatest(products, F.lit(0)).cast("long").alias("products"),
                        parse_number("cart_amount").alias("cart_amount"))
        events.where(F.col("user_id").isNotNull()).groupBy("user_id", hour_start("timestamp").alias("hour")).agg(
            F.min("timestamp").alias("first_at"), F.max(last).alias("last")).write.mode("overwrite").parquet(
            f"{self.path}/hours/batch_id={batch_id}")
        batch.agg(F.max("timestamp").alias("latest")).write.mode("overwrite").parquet(f"{self.path}/latest/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Filled carts without another event of their user for an hour, up to the latest record."""
        hours = spark.read.parquet(f"{self.path}/hours/batch_id=*").groupBy("user_id", "hour").agg(
            F.min("first_at").alias("first_at"), F.max("last").alias("last"))
        latest = spark.read.parquet(f"{self.path}/latest/batch_id=*").agg(F.max("latest")).scalar()
        following = F.lead("first_at").over(Window.partitionBy("user_id").orderBy("hour"))
        return hours.withColumn("returned_at", following).where(F.col("last.products") > 0).where(
            F.coalesce("returned_at", latest) >= F.col("last.timestamp") + F.expr("INTERVAL 1 HOUR")).select(
            "user_id", F.col("last.timestamp").alias("left_at"), "last.session_id", "last.products", "last.cart_amount", "returned_at")
