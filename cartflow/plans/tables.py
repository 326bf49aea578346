"""Keyed tables and sinks: compaction of the affinity write logs, upserts of
new batches, the user/month layout, and table, preview and sale-line sinks.

The affinity tables are keyed by (user, month), month zero-based, so every
write replaces the row of its key; the latest write wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartflow.functions.numbers import parse_number
from cartflow.functions.timeparts import stamp_parts
from cartflow.operators import affinity as aff
from cartflow.operators import lines as ln
from cartflow.operators.joins import salted_join
from cartflow.operators.keyed import latest_per_key, upsert
from cartflow.plans.inputs import cart_events, cart_lines
from cartflow.plans.reference_sql import NUMBER, stamp, with_lines
from cartflow.schemas import PURCHASE_AFFINITY_COLUMNS
from cartflow.session import fresh_dir
from cartflow.sinks.tables import preview, read_back, save_by_user, write_table
from cartflow.sources.tables import read_table

KEY = ("user_id", "month")
STAMP = ("year", "month", "day", "hour", "min")
PURCHASE_LOG_ORDER = ("written_at", "session_id", "product_ids", "cart_amount")
PRODUCT_LOG_ORDER = ("written_at", "session_id", "product_category", "product_id", "cart_amount")


def _compact(spark: SparkSession, data_dir: str, table: str, order) -> DataFrame:
    log = read_table(spark, data_dir, table)
    current = latest_per_key(log, KEY, order).select(*log.columns)
    path = fresh_dir(spark, f"{table}_compacted")
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compact_purchase_affinity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase_affinity write log reduced to the table's contents, one
    row per user and month, written to a new folder."""
    return _compact(spark, data_dir, "purchase_affinity_log", PURCHASE_LOG_ORDER)


def compact_product_affinity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product_affinity write log reduced to one row per user and month."""
    return _compact(spark, data_dir, "product_affinity_log", PRODUCT_LOG_ORDER)


def user_month_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current purchase-affinity rows stored together, highest
    month first, with each row's rank within its user."""
    log = read_table(spark, data_dir, "purchase_affinity_log")
    current = latest_per_key(log, KEY, PURCHASE_LOG_ORDER).select(
        "user_id", "month", "year", "session_id")
    path = fresh_dir(spark, "purchase_affinity_by_user")
    stored = save_by_user(current, path.rsplit("/", 1)[-1].replace("-", "_"), path)
    by_month = Window.partitionBy("user_id").orderBy(F.col("month").desc())
    return stored.withColumn("rank", F.row_number().over(by_month))


def purchase_table_state(log: DataFrame) -> DataFrame:
    """Current purchase_affinity rows from its write log, price as a number."""
    current = latest_per_key(log, KEY, PURCHASE_LOG_ORDER)
    return current.select("user_id", "session_id", "cart_amount",
                          parse_number("product_price").alias("product_price"),
                          "product_ids", *STAMP)


def product_table_state(log: DataFrame) -> DataFrame:
    current = latest_per_key(log, KEY, PRODUCT_LOG_ORDER)
    return current.select("user_id", "session_id", "product_category", "product_id",
                          "cart_amount", parse_number("product_price").alias("product_price"),
                          *STAMP)


def upsert_purchase_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch purchase affinity upserted onto the existing table: a newer
    batch replaces a key's row, within a batch the greatest session wins and
    rows without a user are not written."""
    existing = purchase_table_state(read_table(spark, data_dir, "purchase_affinity_log"))
    lines = cart_lines(spark, data_dir, keep=["batch_start"], batches=True)
    updates = (aff.purchase_affinity(lines, keys=["batch_start"])
               .where(F.col("user_id").isNotNull())
               .withColumns(stamp_parts("batch_start")))
    return upsert(existing, updates, KEY, ("batch_start", "session_id", "product_ids"))


def upsert_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch product affinity upserted onto the existing table."""
    existing = product_table_state(read_table(spark, data_dir, "product_affinity_log"))
    lines = cart_lines(spark, data_dir, keep=["batch_start"], batches=True)
    updates = (aff.product_affinity(lines, keys=["batch_start"])
               .where(F.col("user_id").isNotNull())
               .withColumns(stamp_parts("batch_start")))
    return upsert(existing, updates, KEY,
                  ("batch_start", "session_id", "product_category", "product_id"))


def sink_table(spark: SparkSession, data_dir: str, fmt: str = "parquet",
               mode: str = "append") -> DataFrame:
    """Purchase affinity written once to a new table folder with a format and
    save mode, and read back."""
    rows = aff.purchase_affinity(cart_lines(spark, data_dir)).select(*PURCHASE_AFFINITY_COLUMNS)
    path = fresh_dir(spark, "purchase_affinity_table")
    write_table(rows, path, fmt=fmt, mode=mode)
    return read_back(spark, path, fmt=fmt, schema=rows.schema)


def sink_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 purchase-affinity rows by user and session."""
    rows = aff.purchase_affinity(cart_lines(spark, data_dir)).select(*PURCHASE_AFFINITY_COLUMNS)
    return preview(rows, ["user_id", "session_id"], 20)


def sink_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch's sale lines carrying the user's cart total in that batch
    (the event amount summed once per product), appended to a table."""
    events = cart_events(spark, data_dir, keep=["batch_start", "offset"], batches=True)
    products = ln.product_rows(ln.kept_events(events), keep=["batch_start"])
    # As one struct, a missing user matches itself.
    products = products.withColumn("buyer", F.struct("batch_start", "user_id"))
    totals = products.groupBy("buyer").agg(F.sum("cart_amount").alias("user_total"), F.count("*").alias("_lines"))
    lines = salted_join(products, totals, ["buyer"]).select(
        "batch_start", "user_id", F.col("user_total").alias("cart_amount"),
        F.explode("product.category").alias("product_category"),
        F.col("product.id").alias("product_id"), F.col("product.imgUrl").alias("imgurl"),
        F.col("product.name").alias("product_name"),
        parse_number(F.col("product.price")).alias("price"),
        F.col("product.url").alias("product_url"))
    path = fresh_dir(spark, "sale_lines")
    lines.write.mode("append").parquet(path)
    return spark.read.parquet(path)


COMPACT_PURCHASE_AFFINITY_LOG_SQL = """
SELECT DISTINCT ON (user_id, month) *
FROM purchase_affinity_log
ORDER BY user_id, month, written_at DESC, session_id DESC NULLS LAST,
         product_ids DESC NULLS LAST, cart_amount DESC NULLS LAST"""

COMPACT_PRODUCT_AFFINITY_LOG_SQL = """
SELECT DISTINCT ON (user_id, month) *
FROM product_affinity_log
ORDER BY user_id, month, written_at DESC, session_id DESC NULLS LAST,
         product_category DESC NULLS LAST, product_id DESC NULLS LAST,
         cart_amount DESC NULLS LAST"""

USER_MONTH_ORDER_SQL = """
SELECT user_id, month, year, session_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY month DESC) AS INTEGER) AS rank
FROM (""" + COMPACT_PURCHASE_AFFINITY_LOG_SQL + ")"

SINK_TABLE_SQL = with_lines("""
SELECT user_id, session_id, sum(cart_amount) AS cart_amount, sum(price) AS product_price,
       coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS product_ids
FROM lines GROUP BY user_id, session_id""")

SINK_PREVIEW_SQL = SINK_TABLE_SQL + "\nORDER BY user_id NULLS FIRST, session_id NULLS FIRST LIMIT 20"

_PURCHASE_INIT = """
init AS (
  SELECT DISTINCT ON (user_id, month) user_id, session_id, cart_amount,
         """ + NUMBER.format(t="product_price") + """ AS product_price, product_ids,
         year, month, day, hour, min
  FROM purchase_affinity_log
  ORDER BY user_id, month, written_at DESC, session_id DESC NULLS LAST,
           product_ids DESC NULLS LAST, cart_amount DESC NULLS LAST
),
pb AS (
  SELECT batch_start, user_id, session_id, sum(cart_amount) AS cart_amount,
         sum(price) AS product_price,
         coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS product_ids
  FROM lines GROUP BY 1, 2, 3
),
new_rows AS (SELECT *, """ + stamp("batch_start") + """ FROM pb WHERE user_id IS NOT NULL)"""

UPSERT_PURCHASE_AFFINITY_SQL = with_lines(", " + _PURCHASE_INIT + """
SELECT DISTINCT ON (user_id, month) user_id, session_id, cart_amount, product_price, product_ids,
       year, month, day, hour, min
FROM (SELECT 0 AS gen, NULL::TIMESTAMPTZ AS batch_start, * FROM init
      UNION ALL BY NAME
      SELECT 1 AS gen, batch_start, user_id, session_id, cart_amount, product_price, product_ids,
             year, month, day, hour, min FROM new_rows)
ORDER BY user_id, month, gen DESC, batch_start DESC, session_id DESC NULLS LAST""")

UPSERT_PRODUCT_AFFINITY_SQL = with_lines(""",
init AS (
  SELECT DISTINCT ON (user_id, month) user_id, session_id, product_category, product_id, cart_amount,
         """ + NUMBER.format(t="product_price") + """ AS product_price, year, month, day, hour, min
  FROM product_affinity_log
  ORDER BY user_id, month, written_at DESC, session_id DESC NULLS LAST,
           product_category DESC NULLS LAST, product_id DESC NULLS LAST, cart_amount DESC NULLS LAST
),
new_rows AS (
  SELECT batch_start, user_id, session_id, product_category, product_id,
         sum(cart_amount) AS cart_amount, sum(price) AS product_price, """ + stamp("batch_start") + """
  FROM lines WHERE user_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT DISTINCT ON (user_id, month) user_id, session_id, product_category, product_id,
       cart_amount, product_price, year, month, day, hour, min
FROM (SELECT 0 AS gen, NULL::TIMESTAMPTZ AS batch_start, * FROM init
      UNION ALL BY NAME
      SELECT 1 AS gen, * FROM new_rows)
ORDER BY user_id, month, gen DESC, batch_start DESC, session_id DESC NULLS LAST,
         product_category DESC NULLS LAST, product_id DESC NULLS LAST""")

SINK_SALE_LINES_SQL = with_lines(""",
ut AS (SELECT batch_start, user_id, sum(amount) AS total FROM prods GROUP BY 1, 2)
SELECT l.batch_start, l.user_id, ut.total AS cart_amount, l.product_category, l.product_id,
       l.imgurl, l.product_name, l.price, l.product_url
FROM lines l JOIN ut ON l.batch_start = ut.batch_start AND l.user_id IS NOT DISTINCT FROM ut.user_id""")
