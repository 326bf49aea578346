"""Consumer positions: stored commits, resume points, lag and late records.

Commit logs are small next to the records (one row per commit), so the
stored position per (group, topic, partition) is broadcast to the record
side after a size check.  Records are only ever grouped by their full
position, never by (topic, partition) alone, because a partition holds a
large share of all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartflow.operators.joins import bounded_broadcast

GROUP_PARTITION = ("group_id", "topic", "partition")

# Stored positions broadcast to the record side when there are at most this
# many (consumer groups x topic partitions); beyond it they are shuffled.
MAX_BROADCAST_POSITIONS = 1_000_000


def stored_commits(commits: DataFrame) -> DataFrame:
    """The stored commit per (group, topic, partition): the one with the
    greatest ``committed_at``, ties to the greater offset."""
    w = F.max(F.struct("committed_at", "committed_offset"))
    return (commits.groupBy(*GROUP_PARTITION).agg(w.alias("_w"))
            .select(*GROUP_PARTITION, "_w.committed_offset", "_w.committed_at"))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Stored position, highest offset ever committed, whether the stored
    position went backwards, and the number of distinct commits."""
    distinct_commit = F.struct("committed_offset", "committed_at", "metadata")
    return (commits.groupBy(*GROUP_PARTITION)
            .agg(F.max(F.struct("committed_at", "committed_offset")).alias("_w"),
                 F.max("committed_offset").alias("max_offset"),
                 F.count_distinct(distinct_commit).alias("commits"))
            .select(*GROUP_PARTITION, "_w.committed_offset", "_w.committed_at", "max_offset",
                    (F.col("_w.committed_offset") < F.col("max_offset")).alias("regressed"),
                    "commits"))


def _positions(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset").distinct()


def _counts_around(stored: DataFrame, records: DataFrame, name: str) -> DataFrame:
    # Distinct record offsets at/above and below each stored position.
    s = bounded_broadcast(stored.select(*GROUP_PARTITION, F.col(name).alias("_pos")),
                          MAX_BROADCAST_POSITIONS)
    joined = _positions(records).join(s, ["topic", "partition"], "inner")
    return joined.groupBy(*GROUP_PARTITION).agg(
        F.count_if(F.col("offset") >= F.col("_pos")).alias("_at_or_above"),
        F.count_if(F.col("offset") < F.col("_pos")).alias("_below"))


def resume_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where each (group, topic, partition) resumes after a stop, and how
    many distinct record positions it will read (at or above) and has done
    (below)."""
    stored = stored_commits(commits).withColumnRenamed("committed_offset", "resume_offset")
    counts = _counts_around(stored, records, "resume_offset")
    return (stored.join(counts, list(GROUP_PARTITION), "left")
            .select(*GROUP_PARTITION, "resume_offset",
                    F.coalesce("_at_or_above", F.lit(0)).alias("to_read"),
                    F.coalesce("_below", F.lit(0)).alias("done")))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per (group, topic, partition): stored offset, end of the data (last
    offset + 1), lag (never below 0) and pending distinct positions."""
    stored = stored_commits(commits)
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    counts = _counts_around(stored, records, "committed_offset")
    lag = F.when(F.col("end_offset").isNotNull(),
                 F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)))
    return (stored.join(ends, ["topic", "partition"], "left")
            .join(counts, list(GROUP_PARTITION), "left")
            .select(*GROUP_PARTITION, "committed_offset", "end_offset", lag.alias("lag"),
                    F.coalesce("_at_or_above", F.lit(0)).alias("pending")))


def start_positions(topics: DataFrame, commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where a group starts in each partition of its ``topics`` (``group_id``,
    ``topic``): at its stored offset, or at the end if it has none.  Also gives
    the partition's ``end_offset`` and the time of the stored commit."""
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (ends.join(topics, "topic").join(stored_commits(commits), list(GROUP_PARTITION), "left")
            .select(*GROUP_PARTITION, F.coalesce("committed_offset", "end_offset").alias("from_offset"),
                    "end_offset", F.col("committed_at").alias("stored_at")))


def resume_filter(records: DataFrame, resume: DataFrame) -> DataFrame:
    """Records at or after the resume offset of their (topic, partition);
    partitions without a resume offset yield nothing (start at latest)."""
    r = bounded_broadcast(resume.select("topic", "partition", F.col("resume_offset").alias("_from")),
                          MAX_BROADCAST_POSITIONS)
    return records.join(r, ["topic", "partition"], "inner").where(
        F.col("offset") >= F.col("_from")).drop("_from")


def late_records(records: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Records whose producer time is older than that of an earlier offset in
    the same (topic, partition), with the lateness in whole milliseconds.

    The running maximum of earlier timestamps is a prefix scan along each
    partition.  To keep it parallel, offsets are cut into blocks: a window
    per block gives the maximum inside the block, a window over the small
    table of block maxima gives the maximum of all earlier blocks, and the
    two are combined.  No task holds more than one block.
    """
    d = (records.select("topic", "partition", "offset", "timestamp")
         .dropDuplicates(["topic", "partition", "offset"])
         .withColumn("_block", F.coalesce(F.floor(F.col("offset") / block_size), F.lit(0))))
    part_block = ["topic", "partition", "_block"]
    inside = Window.partitionBy(*part_block).orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    whole_block = Window.partitionBy(*part_block)
    d = d.withColumns({"_prev_in_block": F.max("timestamp").over(inside),
                       "_block_max": F.max("timestamp").over(whole_block)})
    # Block maxima are read off the windowed rows, which are already
    # clustered by block, so both sides share one scan and one shuffle.
    blocks = d.groupBy(*part_block).agg(F.max("_block_max").alias("_block_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev_blocks", F.max("_block_max").over(earlier)).drop("_block_max")
    prev = F.greatest("_prev_in_block", "_prev_blocks")
    lateness = F.unix_micros(prev) - F.unix_micros(F.col("timestamp"))
    return (d.drop("_block_max").join(blocks, part_block, "inner")
            .where(lateness > 0)
            .select("topic", "partition", "offset", "timestamp",
                    F.floor(lateness / 1000).cast("long").alias("lateness_ms")))


def batch_offset_ranges(records: DataFrame, batch: str = "batch_start") -> DataFrame:
    """Per batch, topic and partition: first offset, end offset (last + 1)
    and the number of records, copies included."""
    return records.groupBy(batch, "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


def kafka_starting_offsets(resume: DataFrame) -> str:
    """The ``startingOffsets`` JSON for Spark's Kafka source built from
    resume positions.  Positions are one row per topic partition, a size
    bounded by the topics' configuration, so they are collected."""
    import json

    rows = resume.select("topic", "partition", "resume_offset").collect()
    offsets: dict[str, dict[str, int]] = {}
    for r in rows:
        offsets.setdefault(r["topic"], {})[str(r["partition"])] = int(r["resume_offset"])
    return json.dumps(offsets, sort_keys=True)


def redelivery(records: DataFrame) -> DataFrame:
    """Per topic and partition: delivered records, distinct positions, the
    redelivered copies among them, and the first and last offset.  Copies
    are counted per position first, so both levels aggregate partially."""
    per_position = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_position.groupBy("topic", "partition").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("positions"),
        (F.sum("_n") - F.count(F.lit(1))).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def offset_gaps(records: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Missing offset ranges between the first and last delivered offset of
    each topic and partition: ``gap_start`` (first missing), ``gap_end``
    (next delivered offset, exclusive end) and ``missing``.

    The next delivered offset is found inside offset blocks with a window
    per block; for the last position of a block it is the first position of
    the next non-empty block, taken from the small table of block minima.
    """
    positions = (records.select("topic", "partition", "offset").distinct()
                 .withColumn("_block", F.coalesce(F.floor(F.col("offset") / block_size), F.lit(0))))
    part_block = ["topic", "partition", "_block"]
    in_block = Window.partitionBy(*part_block).orderBy("offset")
    positions = positions.withColumns({
        "_next": F.lead("offset").over(in_block),
        "_block_min": F.min("offset").over(Window.partitionBy(*part_block))})
    blocks = positions.groupBy(*part_block).agg(F.min("_block_min").alias("_block_min"))
    by_block = Window.partitionBy("topic", "partition").orderBy("_block")
    blocks = blocks.withColumn("_next_block_min", F.lead("_block_min").over(by_block)).drop("_block_min")
    following = F.coalesce(F.col("_next"), F.col("_next_block_min"))
    return (positions.drop("_block_min").join(blocks, part_block, "inner")
            .where(following > F.col("offset") + 1)
            .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                    following.alias("gap_end"),
                    (following - F.col("offset") - 1).alias("missing")))
