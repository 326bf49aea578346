"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartflow.session import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is joined to.

    ``edges`` has ``a`` and ``b``; nodes without an edge do not appear.  Every
    step gives each node the smallest label around it, then the label of that
    label, so long chains shrink by halves.  Steps are written to the
    session's shared folder, which keeps plans short and survives the loss of
    executors.
    """
    spark, work = edges.sparkSession, fresh_dir(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
                    .withColumnRenamed("a", "node"), "labels-0")
    step = 0
    while True:
        step += 1
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("component").alias("near")).withColumnRenamed("a", "node")
        lower = stored(labels.join(around, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")),
            f"lower-{step}")
        if lower.where("component < before").isEmpty():
            return lower.select("node", "component")
        onward = lower.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(lower.select("node", "component").join(onward, "component").select(
            "node", F.col("next").alias("component")), f"labels-{step}")
