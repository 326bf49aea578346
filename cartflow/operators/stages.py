"""Row counts of the affinity job's stages per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.numbers import parse_number
from cartflow.operators import lines as ln
from cartflow.sources.events import parse_events

BATCH = "batch_start"


def stage_counts(records: DataFrame) -> DataFrame:
    """Stage row counts per ``batch_start`` of the given records: product
    rows of kept events, sale lines, purchase rows and product-affinity
    rows.  A batch with records but no products counts zeros."""
    events = parse_events(records, keep=[BATCH], core=True)
    return stage_counts_of(stage_groups(events), records.select(BATCH).distinct())


def stage_groups(events: DataFrame) -> DataFrame:
    """One aggregate serving both the stage counts and product affinity.

    Each product row of a kept event is exploded over its categories,
    keeping a single row for a product without categories, and grouped by
    (batch, user, session, category, product, ``_line``).  Events are shuffled
    once, by batch, user and session; everything that is later grouped by these
    stays where it is.  Groups with ``_line`` are exactly the product-affinity groups, with their summed
    amount and price and ``_rows`` lines; ``_products`` counts the product
    rows first seen in each group."""
    by_session = ln.kept_events(events).repartition(BATCH, "user_id", "session_id")
    products = ln.product_rows(by_session, keep=[BATCH])
    categories = F.col("product.category")
    with_lines = F.when(F.size(categories) > 0, categories)
    rows = products.select(
        BATCH, "user_id", "session_id", "cart_amount",
        F.col("product.id").alias("product_id"),
        parse_number(F.col("product.price")).alias("price"),
        F.posexplode_outer(with_lines).alias("_pos", "product_category"))
    return rows.groupBy(BATCH, "user_id", "session_id", "product_category", "product_id",
                        F.col("_pos").isNotNull().alias("_line")).agg(
        F.sum("cart_amount").alias("cart_amount"),
        F.sum("price").alias("product_price"),
        F.count_if(F.coalesce(F.col("_pos") == 0, F.lit(True))).alias("_products"),
        F.count(F.lit(1)).alias("_rows"))


def product_affinity_of(groups: DataFrame) -> DataFrame:
    """Product affinity with line counts, from :func:`stage_groups`."""
    return groups.where(F.col("_line")).select(
        BATCH, "user_id", "session_id", "product_category", "product_id",
        "cart_amount", "product_price", F.col("_rows").alias("lines"))


def stage_counts_of(groups: DataFrame, batches: DataFrame) -> DataFrame:
    """Stage counts from per-group rows carrying ``_line`` (the rows are sale
    lines), ``_products`` (product rows first seen in the group) and
    ``_rows``, and the batches present."""
    sessions = groups.groupBy(BATCH, "user_id", "session_id").agg(
        F.sum("_products").alias("_products"),
        F.sum(F.when(F.col("_line"), F.col("_rows")).otherwise(0)).alias("_lines"),
        F.count_if(F.col("_line")).alias("_pa"))
    per_batch = sessions.groupBy(BATCH).agg(
        F.sum("_products").alias("product_rows"),
        F.sum("_lines").alias("lines"),
        F.count_if(F.col("_lines") > 0).alias("purchase_rows"),
        F.sum("_pa").alias("product_affinity_rows"))
    zero = F.lit(0)
    return (batches.join(per_batch, BATCH, "left")
            .select(BATCH,
                    *[F.coalesce(c, zero).cast("long").alias(c) for c in
                      ("product_rows", "lines", "purchase_rows", "product_affinity_rows")]))
