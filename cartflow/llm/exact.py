"""Exact deduplication with keyed streaming state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from cartflow.llm.text import single_spaced
from cartflow.session import fresh_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(body: Column) -> Column:
    return F.sha2(body, 256)


def remember_first(spark: SparkSession, arrivals: str, schema: StructType, state: str,
                   files_per_batch: int = 10_000) -> DataFrame:
    """Stream the files in ``arrivals`` through keyed state kept in ``state``.

    The state has no expiry and lives in RocksDB on the executors' disks, with
    its log in ``state``.  For each digest it holds the smallest ``doc_id``
    (nulls last), that row's ``locator`` and the number of rows.  Calling this
    again reads only files that came since.
    """
    # A session of its own: the settings of the caller's stay as they are.
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    # Without it, every partition's store reserves several MB of empty files.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    own.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    stream = own.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator"))
    stream.groupBy("digest").agg(first.alias("first"), F.count("*").alias("rows")).writeStream.format(
        "noop").outputMode("update").option("checkpointLocation", state).trigger(
        availableNow=True).start().awaitTermination()
    kept = spark.read.format("statestore").load(state)
    low, rows = kept.schema["value"].dataType.names
    return kept.select("key.digest", F.col("value")[low]["doc_id"].alias("keep_id"),
                       F.col("value")[low]["locator"].alias("keep_locator"),
                       F.col("value")[rows].alias("group_size"))


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Each document with the one that stands for all equal texts.

    Returns a row per row of ``docs``: struct ``doc`` (its columns),
    ``digest``, ``keep_id``, ``group_size`` and ``kept``.  Texts are equal if
    they are identical after each run of white space is made one space; null
    is the empty text.  The smallest ``doc_id`` stays; null ids come last, and
    of rows that repeat an id exactly one stays.

    Rows are numbered and written once; the number is the locator by which the
    state points at a content.  Only where a digest was hit again are full
    texts compared.  Copies are merged before that comparison's shuffle, so a
    group may hold any share of the rows.  Different texts under one
    digest are grouped anew by their whole text.  Rows are held twice for a
    while, so both are packed with zstd.
    """
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "exact-dedup")
    body = single_spaced(F.col("doc")[text])
    docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).select(
        "doc", F.col("doc")[doc_id].alias("doc_id"), digest(body).alias("digest"),
        F.monotonically_increasing_id().alias("locator")).write.option("compression", "zstd").parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    first = remember_first(spark, f"{work}/rows", rows.select("doc_id", "digest", "locator").schema,
                           f"{work}/state")

    rows.select("digest", "locator", "doc").join(first, "digest").write.option("compression", "zstd").parquet(
        f"{work}/marked")
    marked = spark.read.parquet(f"{work}/marked")
    marked.where("group_size > 1").select("digest", body.alias("body")).groupBy("digest").agg(
        F.min("body").alias("low"), F.max("body").alias("high")).where("low < high").select(
        "digest").write.parquet(f"{work}/clashes")
    clashes = spark.read.parquet(f"{work}/clashes")
    columns = ["doc", "digest", "keep_id", "group_size",
               (F.col("locator") == F.col("keep_locator")).alias("kept")]
    if clashes.isEmpty():
        return marked.select(*columns)
    again = rows.join(clashes, "digest").withColumn("body", body)
    first = again.groupBy("body").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator")).alias("first"),
        F.count("*").alias("group_size")).select(
        "body", "group_size", F.col("first.doc_id").alias("keep_id"),
        F.col("first.locator").alias("keep_locator"))
    return marked.join(clashes, "digest", "left_anti").select(*columns).unionByName(
        again.join(first, "body").select(*columns))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each group of equal texts, with its own columns."""
    return mark_copies(docs, text, doc_id).where("kept").select("doc.*")
