"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# (coalescing small shuffles, splitting skewed join partitions), UTC for
# displayed timestamps and RocksDB for streaming state that grows with the
# vocabulary or key space.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A message that repeats a field name is an event with the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cartflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above.

    ``master`` is only for local runs; on a cluster the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder, which then also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current.isDefined():
            # Set after the context started: register it so that
            # DataFrame.checkpoint() writes there too.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write tables "
            "and checkpoints there")
    folder = tempfile.mkdtemp(prefix="cartflow-")
    sc.setCheckpointDir(folder)
    return str(sc._jsc.sc().getCheckpointDir().get()).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below :func:`work_dir`, for rows that are costly to
    make and read several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def is_local_file(path: str) -> bool:
    return os.path.isfile(local_path(path))
