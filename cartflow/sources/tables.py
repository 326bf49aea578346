"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None,
               spread: bool = False) -> DataFrame:
    """Read one table; naming ``columns`` lets the scan read only those.

    ``spread=True`` is for tables whose rows carry heavy per-row work (JSON
    parsing): see :func:`spread_input`.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    df = df.select(*columns) if columns else df
    return spread_input(df) if spread else df


def spread_input(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer partitions than
    the session's parallelism.

    A single large file with one row group is read by one task, which would
    then parse every message alone.  A cluster reading many files has far
    more scan partitions than cores, and the frame is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
