"""Table sinks.

Tables are written with a given format and save mode; ``parquet`` suits the
file system, ``org.apache.spark.sql.cassandra`` or any other connector on
the classpath works the same way through ``options``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The ASCII record separator, which texts hardly ever hold.
MARK = "\x1e"


def write_table(df: DataFrame, path: str | None, fmt: str = "parquet", mode: str = "append",
                options: dict[str, str] | None = None, partition_by=None) -> None:
    """Write ``df`` to ``path`` (or to the table the connector options name)."""
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is None:
        writer.save()
    else:
        writer.save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: T.StructType | None = None, options: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def preview(df: DataFrame, keys, n: int = 20, show: bool = False) -> DataFrame:
    """The first ``n`` rows in key order (ascending, nulls first); prints
    the schema.  Planned as a top-k per partition, never a full sort."""
    df.printSchema()
    top = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    if show:
        top.show(n, truncate=False)
    return top


def write_text_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One text line per row of a single string column.

    A line feed inside a text is written as ``MARK`` and ``n``, and ``MARK``
    itself as ``MARK`` and ``s``, so every row stays one line.
    """
    text = F.col(f"`{lines.columns[0]}`")
    text = F.replace(F.replace(text, F.lit(MARK), F.lit(f"{MARK}s")), F.lit("\n"), F.lit(f"{MARK}n"))
    lines.select(text.alias("value")).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str, name: str = "value") -> DataFrame:
    """The texts that :func:`write_text_lines` wrote."""
    text = F.replace(F.replace("value", F.lit(f"{MARK}n"), F.lit("\n")), F.lit(f"{MARK}s"), F.lit(MARK))
    return spark.read.option("lineSep", "\n").text(path).select(text.alias(name))


def save_by_user(rows: DataFrame, table: str, path: str, user: str = "user_id", month: str = "month",
                 buckets: int | None = None) -> DataFrame:
    """Store rows as a catalog table in which each user's rows sit together, highest month first.

    Rows are hashed by user into ``buckets`` files (by default as many as shuffles
    have partitions) and sorted in each.  The catalog remembers this, so grouping,
    windows and joins by user read the table without a shuffle.  Returns the table.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.negative(month).alias("_from_last_month")
    rows.select("*", order).repartition(buckets, user).write.bucketBy(buckets, user).sortBy(
        user, "_from_last_month").option("path", path).saveAsTable(table)
    return spark.table(table).drop("_from_last_month")
