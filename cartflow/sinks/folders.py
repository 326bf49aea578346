"""Numbered folders in any file system that Spark reaches."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def finished(spark: SparkSession, pattern: str) -> list[tuple[int, ...]]:
    """The numbers in the names of folders like ``pattern`` that are written whole.

    ``pattern`` has a ``*`` for each number.  Spark marks a folder when its
    write ends, so one that a lost job left half done does not appear.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    names = re.compile(re.escape(pattern.rsplit(":", 1)[-1]).replace(r"\*", r"(-?\d+)") + "/_SUCCESS$")
    return sorted(tuple(map(int, match.groups())) for status in found
                  if (match := names.search(status.getPath().toString())))
