"""Word jobs over the text-line topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import words
from cartflow.schemas import TEXT_LINE
from cartflow.session import fresh_dir
from cartflow.sources.envelope import envelope_stream, with_batch_start
from cartflow.sources.tables import read_table, table_path
from cartflow.streaming.jobs import ChangedCountsSink, running_word_counts


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every text line, with their position."""
    lines = read_table(spark, data_dir, "text_lines", ["partition", "offset", "value"], spread=True)
    return words.tokens(lines).select("partition", "offset", "position", "word")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per word kept as streaming state; the final counts."""
    out = fresh_dir(spark, "word_counts")
    sink = ChangedCountsSink(f"{out}/changes")
    stream = envelope_stream(spark, table_path(data_dir, "text_lines"), schema=TEXT_LINE)
    counts = running_word_counts(stream)
    (counts.writeStream.outputMode("update").foreachBatch(sink)
     .option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return sink.final_counts(spark)


def word_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2-second batch, each word that occurred with its running count as
    an 8-byte value keyed by the word; published to a folder of records."""
    lines = with_batch_start(read_table(spark, data_dir, "text_lines", ["value", "timestamp"], spread=True))
    changes = words.word_count_changes(lines)
    path = fresh_dir(spark, "word_count_topic")
    changes.write.mode("append").parquet(path)
    return spark.read.parquet(path)




_TOKENS = """
toks AS (
  SELECT "partition", "offset", "timestamp",
         list_filter(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+'), lambda t: t <> '') AS words
  FROM text_lines WHERE value IS NOT NULL
)"""

TOKENIZE_WORDS_SQL = "WITH " + _TOKENS + """
SELECT "partition", "offset", CAST(g.i - 1 AS INTEGER) AS position, words[g.i] AS word
FROM toks, generate_series(1, CAST(len(words) AS BIGINT)) AS g(i)"""

RUNNING_WORD_COUNT_SQL = "WITH " + _TOKENS + """
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word"""

WORD_COUNT_CHANGES_SQL = "WITH " + _TOKENS + """,
pb AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 2000000) * 2) AS batch_start, word, count(*) AS n
  FROM (SELECT "timestamp", unnest(words) AS word FROM toks) GROUP BY 1, 2
)
SELECT batch_start, encode(word) AS key,
       from_hex(lpad(to_hex(CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_start
                                              ROWS UNBOUNDED PRECEDING) AS BIGINT)), 16, '0')) AS value
FROM pb"""
