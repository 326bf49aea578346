"""What Python workers keep between tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

T = TypeVar("T")
_built: dict[Callable, tuple[str, object]] = {}


class SharedFile(NamedTuple):
    """A file read by Spark's driver and sent to each executor once."""

    content: Broadcast
    digest: str

    def built(self, build: Callable[[bytes], T]) -> T:
        """What ``build`` makes of the file.  A worker keeps one result for each
        ``build``, that of the latest file, however many jobs share it."""
        if _built.get(build, ("",))[0] != self.digest:
            _built.pop(build, None)
            _built[build] = self.digest, build(self.content.value)
        return _built[build][1]


def share_file(spark: SparkSession, path: str) -> SharedFile:
    with open(path, "rb") as file:
        content = file.read()
    return SharedFile(spark.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest())
