"""Affinity jobs over the cart messages table.

The whole table is treated as one batch unless a job says otherwise; jobs
``*_per_batch`` assign records to 2-second micro-batches by their timestamp
and stamp each row with its batch's time parts, as the live job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.timeparts import stamp_parts
from cartflow.operators import affinity as aff
from cartflow.operators import lines as ln
from cartflow.plans.inputs import cart_events, cart_lines
from cartflow.plans.reference_sql import NUMBER, stamp, with_lines
from cartflow.schemas import PRODUCT_AFFINITY_COLUMNS, PURCHASE_AFFINITY_COLUMNS

STAMP = ("year", "month", "day", "hour", "min")


def purchase_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and session: summed amount and price over all sale lines,
    and the sorted product ids.  The flagship aggregate."""
    return aff.purchase_affinity(cart_lines(spark, data_dir, core=True)).select(*PURCHASE_AFFINITY_COLUMNS)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, session, category and product: summed amount and price."""
    return aff.product_affinity(cart_lines(spark, data_dir, core=True)).select(*PRODUCT_AFFINITY_COLUMNS)


def purchase_affinity_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product ids of purchase affinity as rows with their line counts, for
    sessions whose joined text would grow too large."""
    lines = cart_lines(spark, data_dir, core=True).where(F.col("product_id").isNotNull())
    return lines.groupBy("user_id", "session_id", "product_id").agg(F.count(F.lit(1)).alias("lines"))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-affinity measures per user, session and category."""
    return aff.category_affinity(cart_lines(spark, data_dir, core=True)).select(
        "user_id", "session_id", "product_category", "cart_amount", "product_price", "product_ids")


def user_cart_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the event amount summed over product rows (before the
    category split), as the sale-lines job places it beside each line."""
    products = ln.product_rows(ln.kept_events(cart_events(spark, data_dir, keep=["offset"], core=True)))
    return aff.user_cart_total(products)


def purchase_affinity_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase affinity inside each 2-second micro-batch, with the stamp of
    the batch start; a session spanning two batches gives two rows."""
    lines = cart_lines(spark, data_dir, keep=["batch_start"], batches=True, core=True)
    return (aff.purchase_affinity(lines, keys=["batch_start"])
            .withColumns(stamp_parts("batch_start"))
            .select("batch_start", *PURCHASE_AFFINITY_COLUMNS, *STAMP))


def product_affinity_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product affinity inside each 2-second micro-batch, stamped."""
    lines = cart_lines(spark, data_dir, keep=["batch_start"], batches=True, core=True)
    return (aff.product_affinity(lines, keys=["batch_start"])
            .withColumns(stamp_parts("batch_start"))
            .select("batch_start", *PRODUCT_AFFINITY_COLUMNS, *STAMP))


def purchase_affinity_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase affinity with each amount counted once per event and each
    price once per product rather than once per category line."""
    events = cart_events(spark, data_dir, keep=["offset"], core=True)
    return aff.purchase_affinity_count_once(events).select(*PURCHASE_AFFINITY_COLUMNS)


def purchase_affinity_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase affinity after removing redelivered copies of records."""
    lines = cart_lines(spark, data_dir, dedup=True, core=True)
    return aff.purchase_affinity(lines).select(*PURCHASE_AFFINITY_COLUMNS)


def monthly_purchase_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lossless purchase totals per user and calendar month of the record."""
    lines = cart_lines(spark, data_dir, keep=["timestamp"], core=True)
    return aff.monthly_purchase_affinity(lines).select(
        "user_id", "year", "month", "cart_amount", "product_price", "sessions", "lines")


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised category: users, sessions, lines and price total."""
    return aff.category_popularity(cart_lines(spark, data_dir, core=True)).select(
        "category", "users", "sessions", "lines", "product_price")


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product table from the carts: latest name, price and links per id,
    and how many times it was carted (all events, no amount filter)."""
    events = cart_events(spark, data_dir)
    products = ln.product_rows(events, keep=["timestamp", "topic", "partition", "offset"])
    return aff.product_dimension(products)


PURCHASE_AFFINITY_SQL = with_lines("""
SELECT user_id, session_id, sum(cart_amount) AS cart_amount, sum(price) AS product_price,
       coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS product_ids
FROM lines GROUP BY user_id, session_id""")

PURCHASE_AFFINITY_PRODUCTS_SQL = with_lines("""
SELECT user_id, session_id, product_id, count(*) AS lines
FROM lines WHERE product_id IS NOT NULL GROUP BY ALL""")

PRODUCT_AFFINITY_SQL = with_lines("""
SELECT user_id, session_id, product_category, product_id,
       sum(cart_amount) AS cart_amount, sum(price) AS product_price
FROM lines GROUP BY ALL""")

CATEGORY_AFFINITY_SQL = with_lines("""
SELECT user_id, session_id, product_category, sum(cart_amount) AS cart_amount,
       sum(price) AS product_price,
       coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS product_ids
FROM lines GROUP BY user_id, session_id, product_category""")

PURCHASE_AFFINITY_PER_BATCH_SQL = with_lines("""
SELECT batch_start, user_id, session_id, sum(cart_amount) AS cart_amount,
       sum(price) AS product_price,
       coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS product_ids,
       CAST(year(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(batch_start AT TIME ZONE 'UTC') - 1 AS INTEGER) AS month,
       CAST(day(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(minute(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS min
FROM lines GROUP BY batch_start, user_id, session_id""")

PURCHASE_AFFINITY_DEDUPED_SQL = PURCHASE_AFFINITY_SQL.replace(
    "FROM cart_messages",
    "FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM cart_messages)")

MONTHLY_PURCHASE_AFFINITY_SQL = with_lines("""
SELECT user_id, CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') - 1 AS INTEGER) AS month,
       sum(cart_amount) AS cart_amount, sum(price) AS product_price,
       count(DISTINCT session_id) AS sessions, count(*) AS lines
FROM lines GROUP BY 1, 2, 3""")

CATEGORY_POPULARITY_SQL = with_lines("""
SELECT category, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND session_id IS NOT NULL
                           THEN [user_id, session_id] END) AS sessions,
       count(*) AS lines, sum(price) AS product_price
FROM (SELECT *, lower(trim(product_category)) AS category FROM lines)
WHERE category <> '' GROUP BY category""")

USER_CART_TOTAL_SQL = with_lines("""
SELECT user_id, sum(amount) AS cart_amount, count(*) AS product_rows
FROM (SELECT user_id, """ + NUMBER.format(t="cart_amount_text") + """ AS amount FROM prods)
GROUP BY user_id""")

PRODUCT_AFFINITY_PER_BATCH_SQL = with_lines("""
SELECT batch_start, user_id, session_id, product_category, product_id,
       sum(cart_amount) AS cart_amount, sum(price) AS product_price, """ + stamp("batch_start") + """
FROM lines GROUP BY 1, 2, 3, 4, 5""")

PURCHASE_AFFINITY_COUNT_ONCE_SQL = with_lines(""",
cp AS (
  SELECT *, row_number() OVER (PARTITION BY rec_id, event_index ORDER BY position) AS k
  FROM prods
  WHERE json_type(prod, '$.category') = 'ARRAY' AND json_array_length(prod, '$.category') > 0
)
SELECT user_id, session_id, sum(CASE WHEN k = 1 THEN amount END) AS cart_amount,
       sum(""" + NUMBER.format(t="json_extract_string(prod, '$.price')") + """) AS product_price,
       coalesce(string_agg(json_extract_string(prod, '$.id'), ','
                           ORDER BY json_extract_string(prod, '$.id')), '') AS product_ids
FROM cp GROUP BY 1, 2""")

PRODUCT_DIMENSION_SQL = with_lines("""
SELECT DISTINCT ON (product_id) product_id, name, price, imgurl, url, carts
FROM (
  SELECT json_extract_string(prod, '$.id') AS product_id, json_extract_string(prod, '$.name') AS name,
         json_extract_string(prod, '$.price') AS price, json_extract_string(prod, '$.imgUrl') AS imgurl,
         json_extract_string(prod, '$.url') AS url,
         count(*) OVER (PARTITION BY json_extract_string(prod, '$.id')) AS carts,
         "timestamp", topic, "partition", "offset", position
  FROM all_prods WHERE json_extract_string(prod, '$.id') IS NOT NULL)
ORDER BY product_id, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC, position DESC""")
