"""A keyed table kept as a change log, for upserts without a table format.

Each write goes to its own ``batch_id=<n>`` folder and overwrites only that
folder, so replaying a batch after a restart rewrites the same rows.  The
current table is the latest row per key across all batches (see
``operators.keyed``).  Rows that agree in all columns but the ``sums`` and
``id_lists`` are parts of one row, which several micro-batches saw; they are
put together first, so the table does not depend on how the input was cut.

Keys fall into buckets.  Once a bucket has more than ``deltas`` batches since it
was last folded, they are folded with its rows so far into a new base,
``bases/bucket=<b>/through=<n>``, one bucket with each write.  A read takes the
newest base of each bucket and the few batches after it, however long the table
has been written.  Only batches before the one being written are folded, as that
one may be replayed and would then count twice.  Folded batches and older bases
are no longer read; they stay until the table's owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.keyed import latest_per_key
from cartflow.sinks.folders import finished

#: Before any batch; existing contents are batch -1.
NEVER = -2


class ChangeLog:
    def __init__(self, path: str, key, order, sums=(), id_lists=(), buckets: int = 16, deltas: int = 16):
        self.path = path.rstrip("/")
        self.sums = list(sums)
        self.id_lists = list(id_lists)
        self.key = list(key)
        self.order = list(order)
        self.buckets = buckets
        self.deltas = deltas

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def base_path(self, bucket: int, through: int) -> str:
        return f"{self.path}/bases/bucket={bucket}/through={through}"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows; rewriting a batch replaces its folder."""
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        rows.withColumn("bucket", bucket).sortWithinPartitions("bucket").write.mode("overwrite").parquet(
            self.batch_path(batch_id))
        self._fold(rows.sparkSession, batch_id)

    def write_initial(self, rows: DataFrame) -> None:
        """Existing table contents, older than every batch."""
        self.write_batch(rows, -1)

    def _through(self, spark: SparkSession) -> list[int]:
        """The last batch in the newest base of each bucket."""
        newest = dict(finished(spark, f"{self.path}/bases/bucket=*/through=*"))
        return [newest.get(bucket, NEVER) for bucket in range(self.buckets)]

    def _batches(self, spark: SparkSession) -> list[int]:
        return [n for n, in finished(spark, self.batch_path("*"))]

    def _fold(self, spark: SparkSession, before: int) -> None:
        through = self._through(spark)
        bucket = min(range(self.buckets), key=through.__getitem__)
        waiting = [n for n in self._batches(spark) if through[bucket] < n < before]
        if len(waiting) > self.deltas:
            own = self._read(spark, {bucket: through[bucket]}, waiting)
            self._current(own).write.mode("overwrite").parquet(self.base_path(bucket, waiting[-1]))

    def _read(self, spark: SparkSession, through: dict[int, int], batches: list[int]) -> DataFrame:
        """Rows of some buckets: their bases, and what ``batches`` added since."""
        since = F.create_map(*[F.lit(n) for pair in through.items() for n in pair])
        rows = spark.read.option("basePath", self.path).parquet(*map(self.batch_path, batches)).where(
            F.col("bucket").isin(*through) & (F.col("batch_id") > since[F.col("bucket")])).drop("batch_id", "bucket")
        bases = [self.base_path(bucket, n) for bucket, n in through.items() if n != NEVER]
        return rows.unionByName(spark.read.parquet(*bases)) if bases else rows

    def _current(self, log: DataFrame) -> DataFrame:
        # One shuffle by key serves both steps.
        log = log.repartition(*self.key)
        parts = [F.sum(c).alias(c) for c in self.sums] + [merged_ids(c).alias(c) for c in self.id_lists]
        rows = log.groupBy(*[c for c in log.columns if c not in self.sums + self.id_lists]).agg(
            *parts) if parts else log
        return latest_per_key(rows.select(*log.columns), self.key, self.order)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key: the greatest by ``order``, whichever micro-batch
        wrote it."""
        through = self._through(spark)
        batches = self._batches(spark)
        # The last batch is never folded, so there is always one to read.
        newer = [n for n in batches if n > min(through)]
        return self._current(self._read(spark, dict(enumerate(through)), newer))

    def compact(self, spark: SparkSession, new_path: str) -> "ChangeLog":
        """Write the current table to a new log, as its existing contents."""
        if new_path.rstrip("/") == self.path:
            raise ValueError("compact into a new folder, not the one being read")
        target = ChangeLog(new_path, self.key, self.order, self.sums, self.id_lists, self.buckets, self.deltas)
        target.write_initial(self.current(spark))
        return target


def merged_ids(column: str) -> Column:
    """One sorted comma-joined list from the lists of several rows."""
    lists = F.filter(F.collect_list(column), lambda ids: ids != "")
    together = F.array_join(F.array_sort(F.split(F.array_join(lists, ","), ",")), ",")
    return F.when(F.size(lists) > 1, together).otherwise(F.coalesce(F.get(lists, F.lit(0)), F.max(column)))
