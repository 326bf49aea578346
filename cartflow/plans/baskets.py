"""Jobs that serve a shop's marketing: companions of a product,
recommendations and user scores.  Redelivered copies count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators import baskets
from cartflow.plans.inputs import cart_events
from cartflow.session import fresh_dir
from cartflow.sources.envelope import POSITION


def _stored(carts: DataFrame) -> DataFrame:
    # Read several times, so parsed once.
    path = fresh_dir(carts.sparkSession, "carts")
    carts.write.parquet(path)
    return carts.sparkSession.read.parquet(path)


def _events(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    # Of the products only their ids are shuffled to find copies.
    events = cart_events(spark, data_dir, keep=[*POSITION, *keep], core=True)
    return events.select(*POSITION, "event_index", *keep, "user_id", F.transform(
        "products", lambda p: F.struct(p["id"].alias("id"))).alias("products")).dropDuplicates([*POSITION, "event_index"])


def _carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(baskets.carts(_events(spark, data_dir)))


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten found most often in the same cart, with
    confidence and lift."""
    return baskets.companions(_carts(spark, data_dir))


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products each user never carted, voted for by those they did."""
    return baskets.recommendations(_carts(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user scored from 1 to 5 by recency, frequency and amount."""
    return baskets.rfm_scores(cart_events(spark, data_dir, keep=["timestamp"], dedup=True, core=True, as_written=True))


def recommendation_backtest(spark: SparkSession, data_dir: str, split: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Recommendations from carts before ``split`` held against the carts after it."""
    events = _events(spark, data_dir, ["timestamp"])
    past = F.col("timestamp") < F.lit(split).cast("timestamp")
    carts = _stored(baskets.carts(events.withColumn("user_id", F.struct(past.alias("past"), "user_id")))).select(
        "user_id.past", "user_id.user_id", "ids")
    return baskets.backtest(*(carts.where(F.col("past") == side).select("user_id", "ids") for side in (True, False)))
