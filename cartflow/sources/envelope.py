"""The record envelope: ``key, value, topic, partition, offset, timestamp``.

Records come from a Kafka topic set or, for replay and tests, from Parquet
files holding the same columns.  Helpers here decode and de-duplicate
records and assign them to micro-batch intervals.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.text import utf8_text
from cartflow.functions.timeparts import interval_start
from cartflow.schemas import ENVELOPE
from cartflow.session import is_local_file, local_path

POSITION = ("topic", "partition", "offset")

# Input of one micro-batch when a stream works through stored files.
BYTES_PER_BATCH = 64 << 30


def topic_list(spec) -> Column:
    """A comma-separated topic list as a set: items trimmed of spaces, empty
    items dropped, repeats collapsed, letter case kept."""
    col = F.col(spec) if isinstance(spec, str) else spec
    items = F.transform(F.split(col, ","), lambda t: F.trim(t))
    return F.array_distinct(F.filter(items, lambda t: t != F.lit("")))


def with_batch_start(records: DataFrame, seconds: int = 2,
                     ts: str = "timestamp", name: str = "batch_start") -> DataFrame:
    """Tag each record with the start of its ``seconds``-long micro-batch."""
    return records.withColumn(name, interval_start(ts, seconds))


def decode_records(records: DataFrame) -> DataFrame:
    """Each record's key and value as UTF-8 text, with its position."""
    return records.select(
        *POSITION,
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"))


def raw_messages(records: DataFrame, view_name: str | None = "messages") -> DataFrame:
    """Unparsed values as the one-column table ``messages(line2)``."""
    messages = records.select(utf8_text("value").alias("line2"))
    if view_name:
        messages.createOrReplaceTempView(view_name)
    return messages


def record_log_lines(records: DataFrame) -> DataFrame:
    """``key,value`` text per record; a missing side prints as ``null``."""
    null = F.lit("null")
    return records.select(F.concat(
        F.coalesce(utf8_text("key"), null), F.lit(","),
        F.coalesce(utf8_text("value"), null)).alias("line"))


def dedup_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset).

    Redelivered copies are identical, so whichever survives is the record.
    The shuffle is hashed on the full position, so no single partition of a
    topic lands in one task.
    """
    return records.dropDuplicates(list(POSITION))


def kafka_stream(spark: SparkSession, brokers: str, topics, starting_offsets: str = "latest",
                 **options) -> DataFrame:
    """Subscribe to a topic set.  ``topics`` is a list or a comma-separated text.

    Offsets are stored in the query checkpoint and the stream resumes from
    there.  ``starting_offsets`` applies only to a fresh checkpoint; pass a
    JSON offset map to resume from positions stored elsewhere.
    """
    if isinstance(topics, str):
        names = [t.strip() for t in topics.split(",")]
        topics = [t for i, t in enumerate(names) if t and t not in names[:i]]
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def envelope_stream(spark: SparkSession, path: str, schema: T.StructType = ENVELOPE,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream envelope rows from Parquet files under ``path``.

    ``path`` may be a folder that files are added to, or a single file,
    which is then read through a glob matching just that file.  A micro-batch
    takes at most ``max_files_per_trigger`` files or, without that, about
    ``BYTES_PER_BATCH`` bytes; the rest follows in the next ones.
    """
    if is_local_file(path):
        folder, name = os.path.split(local_path(path).rstrip("/"))
        path = f"{folder}/[{name[0]}]{name[1:]}"
    limit = ({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger
             else {"maxBytesPerTrigger": BYTES_PER_BATCH})
    return spark.readStream.schema(schema).options(**limit).parquet(path)
