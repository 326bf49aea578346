"""The streaming cart-affinity job and the per-batch SQL and JSON sinks,
each run over the cart messages as a stream until the input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.operators.offsets import resume_filter, start_positions, stored_commits
from cartflow.plans.reference_sql import CART_LINES_CTE, NUMBER, amounts_as_written, stamp, with_events, with_lines
from cartflow.plans.tables import purchase_table_state
from cartflow.schemas import CART_EVENT, PRODUCT_AFFINITY_COLUMNS, PURCHASE_AFFINITY_COLUMNS
from cartflow.session import fresh_dir
from cartflow.sources.envelope import envelope_stream, topic_list
from cartflow.sources.tables import read_table, table_path
from cartflow.streaming.affinity_job import CartAffinityJob
from cartflow.streaming.commits import CommitAfterWrites
from cartflow.streaming.jobs import ReplaceFolderEachBatch, SqlPerBatch
from cartflow.streaming.runner import run_until_done

STAMP = ("year", "month", "day", "hour", "min")


def _run_affinity(spark: SparkSession, data_dir: str) -> CartAffinityJob:
    out = fresh_dir(spark, "cart_affinity")
    job = CartAffinityJob(f"{out}/tables")
    stream = envelope_stream(spark, table_path(data_dir, "cart_messages"))
    run_until_done(stream, job, f"{out}/checkpoint", name=None)
    return job


def cart_affinity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase_affinity table after streaming all cart records through
    the affinity job."""
    job = _run_affinity(spark, data_dir)
    return job.purchase.current(spark).select(*PURCHASE_AFFINITY_COLUMNS, *STAMP)


def product_affinity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product_affinity table written by the same streaming job."""
    job = _run_affinity(spark, data_dir)
    return job.product.current(spark).select(*PRODUCT_AFFINITY_COLUMNS, *STAMP)


def compact_stream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming job's purchase_affinity change log compacted into a new
    folder, which then serves the same table from one batch of rows."""
    job = _run_affinity(spark, data_dir)
    compacted = job.purchase.compact(spark, fresh_dir(spark, "purchase_affinity_compacted"))
    return compacted.current(spark).select(*PURCHASE_AFFINITY_COLUMNS, *STAMP)


def _job_topics(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    config = read_table(spark, data_dir, "consumer_jobs").where(F.col("job_name") == job_name)
    return config.select("group_id", F.explode(topic_list("topics")).alias("topic"))


def cart_affinity_commits(spark: SparkSession, data_dir: str, job_name: str = "cart-affinity") -> DataFrame:
    """Restart the affinity job where its group stopped and record the group's
    new position after both tables are written: its last commit per partition."""
    records = read_table(spark, data_dir, "cart_messages", ["topic", "partition", "offset"])
    start = start_positions(_job_topics(spark, data_dir, job_name),
                            read_table(spark, data_dir, "offset_commits"), records)
    out = fresh_dir(spark, "cart_affinity_commits")
    start.write.parquet(f"{out}/start")
    start = spark.read.parquet(f"{out}/start")

    job = CommitAfterWrites(CartAffinityJob(f"{out}/tables"), start, f"{out}/offset_commits")
    stream = resume_filter(envelope_stream(spark, table_path(data_dir, "cart_messages")),
                           start.withColumnRenamed("from_offset", "resume_offset"))
    run_until_done(stream, job, f"{out}/checkpoint")
    job.commit_all(spark)
    read = resume_filter(records, start.withColumnRenamed("from_offset", "resume_offset")).groupBy(
        "topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    return (stored_commits(job.commits(spark))
            .join(start.select("topic", "partition", "from_offset"), ["topic", "partition"])
            .join(read, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "from_offset", "committed_offset",
                    F.coalesce("records", F.lit(0)).alias("records"), "committed_at"))


def resume_cart_affinity(spark: SparkSession, data_dir: str, job_name: str = "cart-affinity") -> DataFrame:
    """Restart the affinity job from its group's stored offsets onto the
    purchase_affinity table as previously written."""
    topics = _job_topics(spark, data_dir, job_name)
    stored = stored_commits(read_table(spark, data_dir, "offset_commits"))
    resume = (stored.join(F.broadcast(topics), ["group_id", "topic"], "inner")
              .select("topic", "partition", F.col("committed_offset").alias("resume_offset")))

    out = fresh_dir(spark, "cart_affinity_resume")
    job = CartAffinityJob(f"{out}/tables")
    existing = purchase_table_state(read_table(spark, data_dir, "purchase_affinity_log"))
    job.purchase.write_initial(existing.select(
        F.lit(None).cast("timestamp").alias("batch_start"), *PURCHASE_AFFINITY_COLUMNS, *STAMP)
        .where(F.col("user_id").isNotNull()))
    stream = resume_filter(envelope_stream(spark, table_path(data_dir, "cart_messages")), resume)
    run_until_done(stream, job, f"{out}/checkpoint")
    return job.purchase.current(spark).select(*PURCHASE_AFFINITY_COLUMNS, *STAMP)


def sql_carts_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, events carrying products listed by SQL over a temporary
    view of the batch's events."""
    out = fresh_dir(spark, "carts_with_products")
    sink = SqlPerBatch(f"{out}/rows")
    stream = envelope_stream(spark, table_path(data_dir, "cart_messages"))
    run_until_done(stream.select("value", "timestamp"), sink, f"{out}/checkpoint")
    return sink.read(spark).select("batch_start", "user_id", "cart_amount")


def sink_json_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A JSON folder replaced after each batch; what it holds at the end."""
    out = fresh_dir(spark, "carts_json")
    sink = ReplaceFolderEachBatch(f"{out}/latest")
    stream = envelope_stream(spark, table_path(data_dir, "cart_messages"))
    run_until_done(stream.select("value", "timestamp"), sink, f"{out}/checkpoint")
    schema = T.StructType([CART_EVENT["user_id"], CART_EVENT["cart_amount"]])
    return spark.read.schema(schema).json(f"{out}/latest")


_PURCHASE_PER_BATCH = """
pb AS (
  SELECT batch_start, user_id, session_id, sum(cart_amount) AS cart_amount,
         sum(price) AS product_price,
         coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS product_ids
  FROM lines GROUP BY 1, 2, 3
),
new_rows AS (
  SELECT *, """ + stamp("batch_start") + """ FROM pb WHERE user_id IS NOT NULL
)"""

CART_AFFINITY_STREAM_SQL = with_lines(", " + _PURCHASE_PER_BATCH + """
SELECT DISTINCT ON (user_id, month) user_id, session_id, cart_amount, product_price, product_ids,
       year, month, day, hour, min
FROM new_rows ORDER BY user_id, month, batch_start DESC, session_id DESC NULLS LAST""")

PRODUCT_AFFINITY_STREAM_SQL = with_lines(""",
new_rows AS (
  SELECT batch_start, user_id, session_id, product_category, product_id,
         sum(cart_amount) AS cart_amount, sum(price) AS product_price, """ + stamp("batch_start") + """
  FROM lines WHERE user_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
)
SELECT DISTINCT ON (user_id, month) user_id, session_id, product_category, product_id,
       cart_amount, product_price, year, month, day, hour, min
FROM new_rows
ORDER BY user_id, month, batch_start DESC, session_id DESC NULLS LAST,
         product_category DESC NULLS LAST, product_id DESC NULLS LAST""")

_RESUME = """
jt AS (
  SELECT DISTINCT group_id, trim(t) AS topic
  FROM consumer_jobs, unnest(string_split(topics, ',')) AS u(t)
  WHERE job_name = 'cart-affinity' AND trim(t) <> ''
),
st AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM offset_commits GROUP BY 1, 2, 3
),
resume AS (SELECT st.topic, st."partition", st.resume_offset FROM st JOIN jt USING (group_id, topic)),
init AS (
  SELECT DISTINCT ON (user_id, month) user_id, session_id, cart_amount,
         """ + NUMBER.format(t="product_price") + """ AS product_price, product_ids,
         year, month, day, hour, min
  FROM purchase_affinity_log
  ORDER BY user_id, month, written_at DESC, session_id DESC NULLS LAST,
           product_ids DESC NULLS LAST, cart_amount DESC NULLS LAST
)"""

RESUME_CART_AFFINITY_SQL = "WITH " + _RESUME + ",\n" + CART_LINES_CTE.replace(
    "FROM cart_messages",
    """FROM (SELECT m.* FROM cart_messages m JOIN resume r
              ON m.topic = r.topic AND m."partition" = r."partition"
             AND m."offset" >= r.resume_offset)""") + ", " + _PURCHASE_PER_BATCH + """
SELECT DISTINCT ON (user_id, month) user_id, session_id, cart_amount, product_price, product_ids,
       year, month, day, hour, min
FROM (SELECT 0 AS gen, NULL::TIMESTAMPTZ AS batch_start, * FROM init
      UNION ALL BY NAME
      SELECT 1 AS gen, batch_start, user_id, session_id, cart_amount, product_price, product_ids,
             year, month, day, hour, min FROM new_rows)
ORDER BY user_id, month, gen DESC, batch_start DESC, session_id DESC NULLS LAST"""

SQL_CARTS_WITH_PRODUCTS_SQL = amounts_as_written(with_events("""
SELECT batch_start, user_id, cart_amount_text AS cart_amount
FROM ev WHERE json_type(doc, '$.products') IS NOT NULL AND json_type(doc, '$.products') <> 'NULL'"""))

SINK_JSON_OVERWRITE_SQL = amounts_as_written(with_events("""
SELECT user_id, cart_amount_text AS cart_amount
FROM ev WHERE json_type(doc, '$.products') IS NOT NULL AND json_type(doc, '$.products') <> 'NULL'
  AND batch_start = (SELECT max(batch_start) FROM recs)"""))

COMPACT_STREAM_TABLES_SQL = CART_AFFINITY_STREAM_SQL
