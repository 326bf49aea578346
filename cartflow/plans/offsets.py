"""Consumer-position jobs over the commit log and the delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import offsets as off
from cartflow.plans.inputs import cart_records
from cartflow.session import fresh_dir
from cartflow.sources.envelope import envelope_stream
from cartflow.sources.tables import read_table, table_path
from cartflow.streaming.jobs import OffsetAuditSink
from cartflow.streaming.runner import run_until_done


def committed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored offset per group and partition, flagging positions that went
    backwards under asynchronous commits."""
    return off.committed_positions(read_table(spark, data_dir, "offset_commits"))


def resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each group resumes per partition, and how many positions it will
    read again or has done."""
    commits = read_table(spark, data_dir, "offset_commits")
    records = cart_records(spark, data_dir, ["topic", "partition", "offset"])
    return off.resume_positions(commits, records)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's stored offset trails the end of each partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    records = cart_records(spark, data_dir, ["topic", "partition", "offset"])
    return off.consumer_lag(commits, records)


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records older than an earlier offset of their partition, and by how much."""
    return off.late_records(cart_records(spark, data_dir, ["topic", "partition", "offset", "timestamp"]))


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets consumed per 2-second batch, topic and partition, audited by a
    streaming job that appends one folder of rows per micro-batch."""
    out = fresh_dir(spark, "offset_audit")
    sink = OffsetAuditSink(f"{out}/ranges")
    stream = envelope_stream(spark, table_path(data_dir, "cart_messages"))
    run_until_done(stream.select("topic", "partition", "offset", "timestamp"), sink, f"{out}/checkpoint")
    return sink.read(spark).select("batch_start", "topic", "partition", "from_offset",
                                   "until_offset", "records")


STORED_COMMITS_CTE = """
stored AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
         max(committed_at) AS committed_at
  FROM offset_commits GROUP BY 1, 2, 3
)"""

COMMITTED_POSITIONS_SQL = "WITH " + STORED_COMMITS_CTE + """,
agg AS (
  SELECT group_id, topic, "partition", max(committed_offset) AS max_offset,
         count(DISTINCT (committed_offset, committed_at, metadata)) AS commits
  FROM offset_commits GROUP BY 1, 2, 3
)
SELECT s.group_id, s.topic, s."partition", s.committed_offset, s.committed_at, a.max_offset,
       s.committed_offset < a.max_offset AS regressed, a.commits
FROM stored s JOIN agg a USING (group_id, topic, "partition")"""

RESUME_FROM_CHECKPOINT_SQL = "WITH " + STORED_COMMITS_CTE + """,
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM cart_messages)
SELECT s.group_id, s.topic, s."partition", s.committed_offset AS resume_offset,
       count(p."offset") FILTER (WHERE p."offset" >= s.committed_offset) AS to_read,
       count(p."offset") FILTER (WHERE p."offset" < s.committed_offset) AS done
FROM stored s LEFT JOIN pos p ON p.topic = s.topic AND p."partition" = s."partition"
GROUP BY 1, 2, 3, 4"""

CONSUMER_LAG_SQL = "WITH " + STORED_COMMITS_CTE + """,
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM cart_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM cart_messages GROUP BY 1, 2)
SELECT s.group_id, s.topic, s."partition", s.committed_offset, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL THEN greatest(e.end_offset - s.committed_offset, 0) END AS lag,
       (SELECT count(*) FROM pos p WHERE p.topic = s.topic AND p."partition" = s."partition"
          AND p."offset" >= s.committed_offset) AS pending
FROM stored s LEFT JOIN ends e ON e.topic = s.topic AND e."partition" = s."partition\""""

LATE_MESSAGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM cart_messages),
w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM d
)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(prev) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM w WHERE prev > "timestamp\""""

BATCH_OFFSET_RANGES_SQL = """
SELECT to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS batch_start, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS records
FROM cart_messages GROUP BY 1, 2, 3"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies per topic and partition, sizing the cost of
    at-least-once delivery."""
    return off.redelivery(cart_records(spark, data_dir, ["topic", "partition", "offset"]))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing between delivered records of each partition."""
    return off.offset_gaps(cart_records(spark, data_dir, ["topic", "partition", "offset"]))


REDELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS positions,
       count(*) - count(DISTINCT "offset") AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM cart_messages GROUP BY 1, 2"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM cart_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM d)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1"""
