"""Dashboard estimates over the cart events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.functions.numbers import parse_number
from cartflow.operators import approx
from cartflow.plans.inputs import cart_events, cart_lines


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC hour of arrival."""
    return approx.distinct_users_per_hour(cart_events(spark, data_dir, keep=["timestamp"]))


def approx_cart_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily median, 90th and 99th percentile of finite cart amounts."""
    events = cart_events(spark, data_dir, keep=["timestamp"]).withColumn(
        "amount", parse_number("cart_amount"))
    return approx.daily_amount_quantiles(events)


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding more than 0.5 % of all sale lines, with line counts."""
    return approx.frequent_items(cart_lines(spark, data_dir), "product_id", 0.005)
