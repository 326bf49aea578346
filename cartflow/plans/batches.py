"""Jobs about micro-batches: stamps, per-batch counts, the live job's guard,
sessions split across batches and rows a keyed sink must set aside.

A batch is the records whose timestamp falls in one 2-second interval from
the epoch, as the live job's micro-batches are replayed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.text import utf8_text
from cartflow.functions.timeparts import stamp_parts
from cartflow.operators import affinity as aff
from cartflow.operators import profiles, stages, windows
from cartflow.plans.inputs import BATCH_SECONDS, cart_lines, cart_records
from cartflow.plans.reference_sql import stamp, with_events, with_lines
from cartflow.session import fresh_dir
from cartflow.sources.envelope import topic_list
from cartflow.sources.tables import read_table

STAMP = ("year", "month", "day", "hour", "min")


def stamp_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch with records: the stamp written beside its affinity rows."""
    batches = cart_records(spark, data_dir, ["timestamp"], batches=True).select("batch_start").distinct()
    return batches.withColumns(stamp_parts("batch_start")).select("batch_start", *STAMP)


def batch_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 2-second tumbling window of the record timestamp."""
    return windows.tumbling_counts(cart_records(spark, data_dir, ["timestamp"]), BATCH_SECONDS)


def sliding_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages listed once per 10-second window sliding by 2 seconds."""
    records = cart_records(spark, data_dir, ["value", "timestamp"]).select(
        "timestamp", utf8_text("value").alias("line2"))
    return windows.sliding_window_rows(records, 10, BATCH_SECONDS)


def sliding_message_count(spark: SparkSession, data_dir: str,
                          job_name: str = "message-window") -> DataFrame:
    """Sliding counts for a job's topics, with its window length and the
    batch interval as slide, all taken from the job-settings table."""
    job = (read_table(spark, data_dir, "consumer_jobs")
           .where(F.col("job_name") == job_name)
           .select(F.explode(topic_list("topics")).alias("topic"),
                   F.col("window_seconds").alias("_length"), F.col("batch_seconds").alias("_slide")))
    records = cart_records(spark, data_dir, ["topic", "timestamp"]).join(F.broadcast(job), "topic")
    return windows.sliding_counts(records, F.col("_length"), F.col("_slide"))


def topic_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct users per batch and topic."""
    records = cart_records(spark, data_dir, ["key", "topic", "timestamp"], batches=True)
    return windows.topic_batch_counts(records)


def require_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: whether any event names a user field in any letter case."""
    records = cart_records(spark, data_dir, ["value", "timestamp"], batches=True, spread=True)
    return profiles.user_field_guard(records).select("batch_start", "has_user_id")


def batch_write_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: records, parsed events and whether the affinity job writes."""
    records = cart_records(spark, data_dir, ["value", "timestamp"], batches=True, spread=True)
    return profiles.write_decisions(profiles.user_field_guard(records))


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose lines fall into two or more batches, which therefore
    give several partial affinity rows."""
    lines = cart_lines(spark, data_dir, keep=["batch_start"], batches=True, core=True)
    per_batch = (lines.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
                 .groupBy("user_id", "session_id", "batch_start")
                 .agg(F.count(F.lit(1)).alias("_n")))
    return (per_batch.groupBy("user_id", "session_id")
            .agg(F.count(F.lit(1)).alias("batches"), F.min("batch_start").alias("first_batch"),
                 F.max("batch_start").alias("last_batch"), F.sum("_n").alias("lines"))
            .where(F.col("batches") >= 2))


def null_user_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines whose user is null and the purchase rows they form,
    which a sink keyed by user must set aside.  The set-aside rows are
    written to a side table."""
    lines = cart_lines(spark, data_dir, keep=["batch_start"], batches=True, core=True).where(
        F.col("user_id").isNull())
    aff.purchase_affinity(lines, keys=["batch_start"]).write.mode("overwrite").parquet(
        fresh_dir(spark, "null_user_rows"))
    per_session = lines.groupBy("batch_start", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("batch_start").agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("purchase_rows"))


def null_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stamped purchase-affinity rows without a user, per batch, as the side
    table of a keyed sink holds them."""
    lines = cart_lines(spark, data_dir, keep=["batch_start"], batches=True, core=True).where(
        F.col("user_id").isNull())
    path = fresh_dir(spark, "null_user_rows")
    aff.purchase_affinity(lines, keys=["batch_start"]).withColumns(stamp_parts("batch_start")).select(
        "batch_start", "session_id", "cart_amount", "product_price", "product_ids", *STAMP).write.parquet(path)
    return spark.read.parquet(path)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows after each stage of the affinity job (products, lines,
    purchase rows, product-affinity rows), appended to a metrics table."""
    records = cart_records(spark, data_dir, ["value", "timestamp", "offset"], batches=True, spread=True)
    counts = stages.stage_counts(records)
    path = fresh_dir(spark, "stage_counts")
    counts.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def source_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's topic list resolved to a set, with the records available
    per topic across the cart and text-line topics."""
    jobs = read_table(spark, data_dir, "consumer_jobs").select(
        "job_name", F.explode(topic_list("topics")).alias("topic"))
    available = (read_table(spark, data_dir, "cart_messages", ["topic"])
                 .unionByName(read_table(spark, data_dir, "text_lines", ["topic"]))
                 .groupBy("topic").agg(F.count(F.lit(1)).alias("records")))
    return (jobs.join(available, "topic", "left")
            .select("job_name", "topic", F.coalesce("records", F.lit(0)).alias("records")))


BATCH_MESSAGE_COUNT_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2 + 2) AS window_end,
       count(*) AS messages
FROM cart_messages GROUP BY 1, 2"""

TOPIC_BATCH_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS batch_start, topic,
       count(*) AS messages, count(DISTINCT decode(key)) AS users
FROM cart_messages GROUP BY 1, 2"""

STAMP_TIME_PARTS_SQL = """
SELECT batch_start, CAST(year(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(batch_start AT TIME ZONE 'UTC') - 1 AS INTEGER) AS month,
       CAST(day(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(minute(batch_start AT TIME ZONE 'UTC') AS INTEGER) AS min
FROM (SELECT DISTINCT to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS batch_start
      FROM cart_messages)"""

SLIDING_MESSAGE_COUNT_SQL = """
WITH job AS (
  SELECT DISTINCT trim(t) AS topic, window_seconds AS len, batch_seconds AS slide
  FROM consumer_jobs, unnest(string_split(topics, ',')) AS u(t)
  WHERE job_name = 'message-window' AND trim(t) <> ''
), recs AS (
  SELECT floor(epoch_us(m."timestamp") / (j.slide * 1000000)) * j.slide AS slot, j.len, j.slide
  FROM cart_messages m JOIN job j ON m.topic = j.topic
)
SELECT to_timestamp(slot - k * slide) AS window_start,
       to_timestamp(slot - k * slide + len) AS window_end, count(*) AS messages
FROM recs, generate_series(0, CAST(len / slide AS BIGINT) - 1) AS g(k)
GROUP BY 1, 2"""

NULL_USER_ROWS_SQL = with_lines("""
SELECT batch_start, session_id, sum(cart_amount) AS cart_amount, sum(price) AS product_price,
       coalesce(string_agg(product_id, ',' ORDER BY product_id), '') AS product_ids, """ + stamp("batch_start") + """
FROM lines WHERE user_id IS NULL GROUP BY batch_start, session_id""")

SPLIT_SESSIONS_SQL = with_lines("""
SELECT user_id, session_id, count(DISTINCT batch_start) AS batches,
       min(batch_start) AS first_batch, max(batch_start) AS last_batch, count(*) AS lines
FROM lines WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT batch_start) >= 2""")

NULL_USER_SET_ASIDE_SQL = with_lines("""
SELECT batch_start, count(*) AS lines,
       count(DISTINCT coalesce(session_id, '<null>')) AS purchase_rows
FROM lines WHERE user_id IS NULL GROUP BY 1""")

SOURCE_TOPICS_SQL = """
WITH jt AS (
  SELECT DISTINCT job_name, trim(t) AS topic
  FROM consumer_jobs, unnest(string_split(topics, ',')) AS u(t) WHERE trim(t) <> ''
), avail AS (
  SELECT topic, count(*) AS n FROM (SELECT topic FROM cart_messages UNION ALL
                                    SELECT topic FROM text_lines) GROUP BY topic
)
SELECT job_name, jt.topic, coalesce(n, 0) AS records FROM jt LEFT JOIN avail USING (topic)"""

STAGE_COUNTS_SQL = with_lines("""
SELECT b.batch_start, coalesce(p.n, 0) AS product_rows, coalesce(l.lines, 0) AS lines,
       coalesce(l.pr, 0) AS purchase_rows, coalesce(l.par, 0) AS product_affinity_rows
FROM (SELECT DISTINCT batch_start FROM recs) b
LEFT JOIN (SELECT batch_start, count(*) AS n FROM prods GROUP BY 1) p USING (batch_start)
LEFT JOIN (SELECT batch_start, count(*) AS lines, count(DISTINCT [user_id, session_id]) AS pr,
                  count(DISTINCT [user_id, session_id, product_category, product_id]) AS par
           FROM lines GROUP BY 1) l USING (batch_start)""")

_GUARD = """,
rb AS (SELECT batch_start, count(*) AS records FROM recs GROUP BY 1),
eb AS (
  SELECT batch_start, count(*) AS events,
         bool_or(len(list_filter(json_keys(ev), lambda k: lower(k) = 'user_id')) > 0) AS has
  FROM events GROUP BY 1
)"""

REQUIRE_COLUMN_SQL = with_events(_GUARD + """
SELECT rb.batch_start, coalesce(eb.has, false) AS has_user_id
FROM rb LEFT JOIN eb USING (batch_start)""")

BATCH_WRITE_DECISIONS_SQL = with_events(_GUARD + """
SELECT rb.batch_start, rb.records, coalesce(eb.events, 0) AS events,
       coalesce(eb.events, 0) > 0 AND coalesce(eb.has, false) AS written
FROM rb LEFT JOIN eb USING (batch_start)""")

SLIDING_WINDOW_ROWS_SQL = """
SELECT to_timestamp(slot - k * 2) AS window_start, to_timestamp(slot - k * 2 + 10) AS window_end,
       decode(value) AS line2
FROM (SELECT floor(epoch_us("timestamp") / 2000000) * 2 AS slot, value FROM cart_messages),
     generate_series(0, 4) AS g(k)"""
