"""Message counts over time windows of the record timestamp.

Windows are aligned to the epoch in UTC.  Sliding counts first reduce
records to counts per slide-sized slot (map-side partial aggregation), then
spread each slot's count over the windows that contain it, so a long window
never multiplies the raw records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.text import utf8_text
from cartflow.functions.timeparts import interval_start

_MICROS = 1_000_000


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def tumbling_counts(records: DataFrame, seconds: int = 2, ts: str = "timestamp") -> DataFrame:
    """Records per ``seconds``-long window; windows without records are absent."""
    return (records.groupBy(interval_start(ts, seconds).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + seconds * _MICROS).alias("window_end"),
                    "messages"))


def _window_starts(slot: Column, length, slide) -> Column:
    # Starts (epoch micros) of the windows of ``length`` seconds, sliding by
    # ``slide``, that contain the slot beginning at ``slot``.
    n = (_lit(length) / _lit(slide)).cast("int")
    step = _lit(slide).cast("long") * _MICROS
    return F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.unix_micros(slot) - k * step)


def sliding_counts(records: DataFrame, length, slide, ts: str = "timestamp") -> DataFrame:
    """Records per window of ``length`` seconds sliding by ``slide`` seconds.

    ``length`` must be a multiple of ``slide``; both may be Columns (for
    example from a joined job-settings row)."""
    if not isinstance(length, Column) and not isinstance(slide, Column) and length % slide:
        raise ValueError("window length must be a multiple of the slide")
    slots = (records.withColumn("_length", _lit(length)).withColumn("_slide", _lit(slide))
             .groupBy(interval_start(ts, F.col("_slide")).alias("_slot"), "_length", "_slide")
             .agg(F.count(F.lit(1)).alias("_n")))
    spread = slots.select(
        F.explode(_window_starts(F.col("_slot"), F.col("_length"), F.col("_slide"))).alias("_start"),
        "_length", "_n")
    return (spread.groupBy("_start", "_length").agg(F.sum("_n").alias("messages"))
            .select(F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros(F.col("_start") + F.col("_length").cast("long") * _MICROS)
                    .alias("window_end"),
                    "messages"))


def sliding_window_rows(records: DataFrame, length: int, slide: int, ts: str = "timestamp",
                        columns=("line2",)) -> DataFrame:
    """Each record once per sliding window that contains it."""
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    slot = interval_start(ts, slide)
    return records.select(
        F.explode(_window_starts(slot, length, slide)).alias("_start"), *columns).select(
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + length * _MICROS).alias("window_end"),
        *columns)


def topic_batch_counts(records: DataFrame, batch: str = "batch_start") -> DataFrame:
    """Records and distinct non-null keys (as text) per batch and topic."""
    return records.groupBy(batch, "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(utf8_text("key")).alias("users"))
