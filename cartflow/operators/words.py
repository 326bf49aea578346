"""Word tokens and counts over the text-line topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartflow.functions.words import word_tokens


def tokens(lines: DataFrame, keep=("partition", "offset"), text: str = "value") -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` and ``word``."""
    return lines.select(*keep, F.posexplode(word_tokens(text)).alias("position", "word"))


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each word over all lines."""
    return (lines.select(F.explode(word_tokens(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def big_endian_long(col) -> F.Column:
    """A bigint as its 8-byte big-endian two's-complement encoding."""
    return F.unhex(F.lpad(F.hex(col), 16, "0"))


def word_count_changes(lines: DataFrame, batch: str = "batch_start", text: str = "value",
                       block_seconds: int = 86_400) -> DataFrame:
    """Per batch and word occurring in it: the word's running count after
    the batch, as a record with the word as key and an 8-byte count value.

    Counts are reduced per (batch, word) before the running sum.  That sum is
    taken in blocks of ``block_seconds``: within each block, and over the
    blocks' totals, so a word of every batch does not fill one task."""
    per_batch = (lines.select(batch, F.explode(word_tokens(text)).alias("word"))
                 .groupBy(batch, "word").agg(F.count(F.lit(1)).alias("_n"))
                 # Records without a time come before all others.
                 .withColumn("_block", F.coalesce(F.floor(F.unix_seconds(batch) / block_seconds), F.lit(-1 << 62))))
    block = ["word", "_block"]
    inside = Window.partitionBy(*block).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("word").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_batch.groupBy(*block).agg(F.sum("_n").alias("_total")).select(
        *block, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    return per_batch.withColumn("_within", F.sum("_n").over(inside)).join(blocks, block).select(
        batch, F.encode("word", "UTF-8").alias("key"),
        big_endian_long(F.col("_before") + F.col("_within")).alias("value"))
