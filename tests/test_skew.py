"""A user holding a third of all sale lines: the line/total join salts the
hot keys, spreads them over many partitions and gives the unsalted result."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartflow.operators import joins


def _skewed_lines(spark, n: int = 60_000):
    # Made up for the test: user u0 owns every third line, spread over
    # three sessions; the other lines belong to 2,000 ordinary users.
    ids = spark.range(n).withColumn("hot", F.col("id") % 3 == 0)
    return ids.select(
        F.when(F.col("hot"), F.lit("u0")).otherwise(F.concat(F.lit("u"), (F.col("id") % 2000 + 1).cast("string"))).alias("user_id"),
        F.when(F.col("hot"), F.concat(F.lit("s"), (F.floor(F.col("id") / 3) % 3).cast("string")))
        .otherwise(F.concat(F.lit("t"), (F.col("id") % 4000).cast("string"))).alias("session_id"),
        F.lit("misc").alias("product_category"),
        F.concat(F.lit("p"), (F.col("id") % 50).cast("string")).alias("product_id"),
        F.lit(1.0).alias("cart_amount"),
        (F.col("id") % 7).cast("double").alias("price"))


def test_hot_user_join_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        lines = _skewed_lines(spark).repartition(8)
        summary = joins.join_on_session(lines).agg(F.count(F.lit(1)), F.sum("total_cart_amount"))
        total = summary.collect()[0]
        plan = summary._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert total[0] == 60_000
    # Each hot line carries its session's total of 20,000 / 3 lines.
    hot_sessions = 20_000 * (20_000 / 3)
    assert total[1] > hot_sessions
    assert "_salt" in plan and "BroadcastHashJoin" in plan


def test_salting_spreads_hot_keys(spark):
    lines = _skewed_lines(spark)
    totals = joins.totals(lines, ["user_id", "session_id"])
    hot = {tuple(r) for r in joins.hot_keys(totals, ["user_id", "session_id"], 32).collect()}
    # Each session has a ninth of all lines, so it fills 3.6 of 32 pieces.
    assert hot == {("u0", "s0", 4), ("u0", "s1", 4), ("u0", "s2", 4)}
    joined = joins.salted_join(joins.line_frame(lines), totals, ["user_id", "session_id"])
    plain = joins.line_frame(lines).join(totals.drop("_lines"), ["user_id", "session_id"])
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.select(*joined.columns).collect()))


def test_identical_lines_of_a_hot_user_fill_no_task(spark):
    # Made up for the test: a third of all lines are one user's and identical.
    ids = spark.range(60_000)
    user = F.when(F.col("id") % 3 == 0, "bot").otherwise(F.concat(F.lit("u"), F.col("id") % 5000))
    lines = ids.select(user.alias("user_id"), F.lit("s").alias("session_id"), F.lit("c").alias("product_category"),
                       F.lit("p").alias("product_id"), F.lit(1.0).alias("cart_amount"), F.lit(1.0).alias("price"),
                       F.lit("carts").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        per_task = [r["count"] for r in joins.join_on_session(lines).groupBy(
            F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert sum(per_task) == 60_000
    assert max(per_task) <= 2 * 60_000 / 16
