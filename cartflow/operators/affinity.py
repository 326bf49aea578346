"""Affinity aggregates over sale lines.

Amounts are summed per line, so a cart of three lines counts its amount
three times; this is what the live job stores.  ``count_once`` variants sum
each amount once per event and each price once per product.

Aggregation is staged so that a busy session does not become one large
task: lines are first reduced per (keys, product) with map-side partial
aggregation, which also keeps the shuffle small, and the product id list is
rebuilt from (id, count) pairs afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.numbers import parse_number
from cartflow.functions.timeparts import utc_month_parts
from cartflow.operators.lines import kept_events

SESSION = ("user_id", "session_id")


def joined_ids(pairs: Column) -> Column:
    """Comma-joined ids from an array of ``(id, n)`` structs, each id
    repeated ``n`` times, sorted as text."""
    ordered = F.array_sort(pairs)
    repeated = F.flatten(F.transform(ordered, lambda p: F.array_repeat(p["id"], p["n"].cast("int"))))
    return F.concat_ws(",", repeated)


def _by_product(lines: DataFrame, group: list[str], amount: str = "cart_amount",
                price: str = "price", product: str = "product_id") -> DataFrame:
    return lines.groupBy(*group, product).agg(
        F.sum(amount).alias("_amount"),
        F.sum(price).alias("_price"),
        F.count(F.lit(1)).alias("_n"))


def _with_ids(per_product: DataFrame, group: list[str], product: str = "product_id") -> DataFrame:
    pair = F.when(F.col(product).isNotNull(),
                  F.struct(F.col(product).alias("id"), F.col("_n").alias("n")))
    return per_product.groupBy(*group).agg(
        F.sum("_amount").alias("cart_amount"),
        F.sum("_price").alias("product_price"),
        joined_ids(F.collect_list(pair)).alias("product_ids"))


def purchase_affinity(lines: DataFrame, keys=()) -> DataFrame:
    """Per ``keys`` + user and session: summed amount, summed price and the
    sorted, comma-joined product ids of all lines.  Null keys form groups."""
    group = [*keys, *SESSION]
    return _with_ids(_by_product(lines, group), group)


def category_affinity(lines: DataFrame, keys=()) -> DataFrame:
    """Purchase-affinity measures per user, session and category."""
    group = [*keys, *SESSION, "product_category"]
    return _with_ids(_by_product(lines, group), group)


def product_affinity(lines: DataFrame, keys=(), with_lines: bool = False) -> DataFrame:
    """Summed amount and price per user, session, category and product.

    ``with_lines=True`` adds the line count, from which
    :func:`purchase_from_product` rebuilds purchase affinity without
    another pass over the lines.
    """
    group = [*keys, *SESSION, "product_category", "product_id"]
    aggs = [F.sum("cart_amount").alias("cart_amount"), F.sum("price").alias("product_price")]
    if with_lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return lines.groupBy(*group).agg(*aggs)


def purchase_from_product(product_rows: DataFrame, keys=()) -> DataFrame:
    """Purchase affinity rolled up from :func:`product_affinity` rows made
    with ``with_lines=True``; equal to :func:`purchase_affinity` on the same
    lines up to the order of floating-point additions."""
    group = [*keys, *SESSION]
    per_product = product_rows.groupBy(*group, "product_id").agg(
        F.sum("cart_amount").alias("_amount"),
        F.sum("product_price").alias("_price"),
        F.sum("lines").alias("_n"))
    return _with_ids(per_product, group)


def purchase_affinity_count_once(events: DataFrame, keys=()) -> DataFrame:
    """Purchase affinity with each amount counted once per event and each
    price once per product.

    A product counts when it yields at least one line (a non-empty category
    list); an event counts when it has such a product.  The amount rides on
    the event's first counted product, so no event key is needed.
    """
    counted = F.filter("products", lambda p: F.size(p["category"]) > 0)
    rows = (kept_events(events)
            .select(*keys, *SESSION, "cart_amount",
                    F.posexplode(counted).alias("_pos", "_p"))
            .select(*keys, *SESSION,
                    F.when(F.col("_pos") == 0, parse_number("cart_amount")).alias("cart_amount"),
                    parse_number(F.col("_p.price")).alias("price"),
                    F.col("_p.id").alias("product_id")))
    group = [*keys, *SESSION]
    return _with_ids(_by_product(rows, group), group)


def user_cart_total(products: DataFrame, keys=()) -> DataFrame:
    """Per user: the event amount summed over product rows, and their count."""
    return products.groupBy(*keys, "user_id").agg(
        F.sum("cart_amount").alias("cart_amount"),
        F.count(F.lit(1)).alias("product_rows"))


def monthly_purchase_affinity(lines: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Per user and UTC calendar month of the record (January = 0): sums,
    distinct sessions and line count, which the month-keyed table loses."""
    parts = utc_month_parts(ts)
    return (lines.withColumns(parts)
            .groupBy("user_id", "year", "month")
            .agg(F.sum("cart_amount").alias("cart_amount"),
                 F.sum("price").alias("product_price"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count(F.lit(1)).alias("lines")))


def normalized_category(col: str = "product_category") -> Column:
    """Category text trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def category_popularity(lines: DataFrame) -> DataFrame:
    """Per normalised category: distinct users and sessions, lines and price.

    Categories are few and hot, so every measure is built from partial
    aggregates; the distinct counts go through Spark's two-level distinct
    aggregation, keyed by (category, user[, session]).
    """
    return (lines.withColumn("category", normalized_category())
            .where(F.col("category") != F.lit(""))
            .groupBy("category")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.count_distinct("user_id", "session_id").alias("sessions"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("price").alias("product_price")))


def product_dimension(products: DataFrame) -> DataFrame:
    """Each product id's latest name, price text and links, and how often it
    was carted.  Latest is the greatest (timestamp, topic, partition, offset,
    position); product rows must carry those columns."""
    latest = F.max(F.struct(
        "timestamp", "topic", "partition", "offset", "position",
        F.col("product.name").alias("name"), F.col("product.price").alias("price"),
        F.col("product.imgUrl").alias("imgurl"), F.col("product.url").alias("url")))
    return (products.where(F.col("product.id").isNotNull())
            .groupBy(F.col("product.id").alias("product_id"))
            .agg(latest.alias("w"), F.count(F.lit(1)).alias("carts"))
            .select("product_id", "w.name", "w.price", "w.imgurl", "w.url", "carts"))
