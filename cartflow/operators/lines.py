"""From cart events to products and sale lines.

The affinity job keeps events whose ``cart_amount`` is present and not null
(an empty or zero amount passes), gives one row per product and then one
*sale line* per element of the product's category list.  An event without
products, or a product without categories, yields no line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.numbers import parse_number, to_money


def kept_events(events: DataFrame) -> DataFrame:
    """Events the affinity job keeps: ``cart_amount`` present and not null."""
    return events.where(F.col("cart_amount").isNotNull())


def positive_events(events: DataFrame) -> DataFrame:
    """Events whose cart value is a number above zero (NaN excluded)."""
    amount = parse_number("cart_amount")
    return (events.withColumn("cart_amount", amount)
            .where((F.col("cart_amount") > 0) & ~F.isnan("cart_amount")))


def products_count():
    """Elements of ``products``; null when the field is missing or not a list."""
    return F.when(F.col("products").isNotNull(), F.size("products")).cast("int")


def project_cart(events: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """User, session and the cart amount as a number, for every event."""
    return events.select(
        *keep, "user_id", "session_id",
        parse_number("cart_amount").alias("cart_amount"),
        products_count().alias("products_count"))


def product_rows(events: DataFrame, keep=()) -> DataFrame:
    """One row per element of ``products``: the ``keep`` columns, user,
    session, the amount (text and number), ``position`` and the product."""
    keep = list(keep)
    return (events
            .select(*keep, "user_id", "session_id",
                    F.col("cart_amount").alias("cart_amount_text"),
                    F.posexplode("products").alias("position", "product"))
            .withColumn("cart_amount", parse_number("cart_amount_text")))


def sale_lines(events: DataFrame, keep=(), raw: bool = False) -> DataFrame:
    """Kept events flattened to one line per product and category element.

    The event's amount is repeated on each of its lines.  ``raw=True`` also
    keeps the amount and price texts for callers that parse them otherwise.
    """
    keep = list(keep)
    products = product_rows(kept_events(events), keep)
    parsed = products.schema["product"].dataType.names

    def field(name: str):
        return F.col(f"product.{name}") if name in parsed else F.lit(None).cast("string")
    lines = products.select(
        *keep, "user_id", "session_id", "cart_amount", "cart_amount_text",
        F.explode("product.category").alias("product_category"),
        F.col("product.id").alias("product_id"),
        field("imgUrl").alias("imgurl"),
        field("name").alias("product_name"),
        F.col("product.price").alias("price_text"),
        field("url").alias("product_url"))
    lines = lines.withColumn("price", parse_number("price_text"))
    columns = [*keep, "user_id", "session_id", "cart_amount", "product_category",
               "product_id", "imgurl", "product_name", "price", "product_url"]
    if raw:
        columns += ["cart_amount_text", "price_text"]
    return lines.select(*columns)


def sale_records(lines: DataFrame) -> DataFrame:
    """Sale lines as the typed sale record: two-decimal money, and ``UNDEF``
    for an unset product id, image link or link.  Needs ``raw`` lines."""
    undef = F.lit("UNDEF")
    return lines.select(
        "user_id",
        to_money("cart_amount_text").alias("cart_amount"),
        "product_category",
        F.coalesce("product_id", undef).alias("id"),
        F.coalesce("imgurl", undef).alias("imgurl"),
        F.col("product_name").alias("name"),
        to_money("price_text").alias("product_price"),
        F.coalesce("product_url", undef).alias("url"))
