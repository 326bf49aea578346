"""Estimates with bounded error for dashboards over very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.timeparts import hour_start, utc_date


def distinct_users_per_hour(events: DataFrame, rsd: float = 0.01, ts: str = "timestamp") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per UTC hour.

    ``rsd=0.01`` keeps estimates well inside 5 % of the exact count; the
    sketch is a fixed-size buffer merged map-side, so a busy hour costs no
    more shuffle than a quiet one."""
    return (events.where(F.col("user_id").isNotNull())
            .groupBy(hour_start(ts).alias("hour_start"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))


def daily_amount_quantiles(events: DataFrame, amount: str = "amount", ts: str = "timestamp",
                           accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of finite amounts per UTC day.

    The rank error of ``percentile_approx`` is at most ``1 / accuracy`` of
    the day's count; each value returned is one of the day's amounts."""
    a = F.col(amount)
    finite = a.isNotNull() & ~F.isnan(a) & (F.abs(a) != F.lit(float("inf")))
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (events.where(finite)
            .groupBy(utc_date(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("day", "events", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def frequent_items(lines: DataFrame, item: str = "product_id", share: float = 0.005) -> DataFrame:
    """Items holding more than ``share`` of all lines with a non-null item,
    with their line counts.

    Counts per item are partial aggregates merged in one shuffle, and the
    total is a scalar subquery, so nothing is collected; the counts are
    exact, which is within any error bound an estimate would allow."""
    known = lines.where(F.col(item).isNotNull())
    total = known.agg(F.count(F.lit(1))).scalar()
    return (known.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > total * F.lit(share))
            .select(item, F.col("_n").cast("double").alias("lines")))
