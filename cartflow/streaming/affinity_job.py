"""The cart-affinity streaming job.

Per micro-batch it parses the cart records, skips 2-second batches without
events or without a user field (only rows without a user can come from
such batches, so the check is applied to those), builds sale lines, computes product
affinity per (batch, user, session, category, product) once and rolls it up
to purchase affinity, stamps both with the batch start and upserts them into
two keyed tables keyed by (user, month).  Of a key's rows in one micro-batch only
the last can ever be its current row, so only that one is written.  Rows whose user is null cannot be
keyed; they go to a side table instead.  Stage row counts and the consumed
offset ranges are written as metrics.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.timeparts import stamp_parts
from cartflow.operators import affinity as aff
from cartflow.operators.keyed import latest_per_key
from cartflow.operators.offsets import batch_offset_ranges
from cartflow.operators.profiles import user_field_presence
from cartflow.operators.stages import product_affinity_of, stage_counts_of, stage_groups
from cartflow.schemas import PRODUCT_AFFINITY_COLUMNS, PURCHASE_AFFINITY_COLUMNS
from cartflow.sinks.changelog import ChangeLog
from cartflow.sources.envelope import with_batch_start
from cartflow.sources.events import parse_events
from cartflow.sources.tables import spread_input

STAMP = ("year", "month", "day", "hour", "min")
KEY = ("user_id", "month")
PURCHASE_ORDER = ("batch_start", "session_id")
PRODUCT_ORDER = ("batch_start", "session_id", "product_category", "product_id")


def purchase_table(out_dir: str) -> ChangeLog:
    return ChangeLog(f"{out_dir}/purchase_affinity", KEY, PURCHASE_ORDER,
                     sums=("cart_amount", "product_price"), id_lists=("product_ids",))


def product_table(out_dir: str) -> ChangeLog:
    return ChangeLog(f"{out_dir}/product_affinity", KEY, PRODUCT_ORDER,
                     sums=("cart_amount", "product_price"))


class CartAffinityJob:
    """``foreachBatch`` handler writing both affinity tables under ``out_dir``."""

    def __init__(self, out_dir: str, batch_seconds: int = 2, month_base: int = 0):
        self.out_dir = out_dir.rstrip("/")
        self.batch_seconds = batch_seconds
        self.month_base = month_base
        self.purchase = purchase_table(self.out_dir)
        self.product = product_table(self.out_dir)

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.out_dir}/{name}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read by the parse, the guard, the batch list and
        # the offset audit; it is kept once instead of re-read for each.
        records = with_batch_start(spread_input(batch), self.batch_seconds).select(
            "batch_start", "topic", "partition", "offset", "value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The first micro-batch makes the tables even if it is empty.
            if batch_id and records.isEmpty():
                return
            events = parse_events(records, keep=["batch_start"], core=True)
            # One aggregate feeds both affinity tables and the stage counts.
            groups = stage_groups(events).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self._process(records, groups, batch_id)
            finally:
                groups.unpersist()
        finally:
            records.unpersist()

    def _process(self, records: DataFrame, groups: DataFrame, batch_id: int) -> None:
        per_product = product_affinity_of(groups)
        stamp = stamp_parts("batch_start", self.month_base)
        keyed = per_product.where(F.col("user_id").isNotNull())
        unkeyed = per_product.where(F.col("user_id").isNull())

        # A keyed row comes from an event with a user_id field, so its batch
        # always passes the guard (skip batches whose events name no user
        # field); only the set-aside rows need the guard checked.
        def last(rows: DataFrame, columns, order) -> DataFrame:
            by_month = rows.select("batch_start", *columns, stamp["month"].alias("month"))
            return latest_per_key(by_month, KEY, order).withColumns(stamp).select("batch_start", *columns, *STAMP)

        product = last(keyed, PRODUCT_AFFINITY_COLUMNS, PRODUCT_ORDER)
        purchase = last(aff.purchase_from_product(keyed, keys=["batch_start"]), PURCHASE_AFFINITY_COLUMNS, PURCHASE_ORDER)

        # Only a flag for each batch is shuffled, never the messages.
        set_aside = aff.purchase_from_product(unkeyed, keys=["batch_start"])
        present = user_field_presence(records).where(F.col("has_user_id")).select("batch_start")
        reports = {
            "null_user_rows": set_aside.join(present, "batch_start", "left_semi").withColumns(stamp).select(
                "batch_start", *PURCHASE_AFFINITY_COLUMNS, *STAMP),
            "stage_counts": stage_counts_of(groups, records.select("batch_start").distinct()),
            "offset_ranges": batch_offset_ranges(records)}

        # None of the writes needs another, so they run at the same time.
        writes = [lambda: self.product.write_batch(product, batch_id),
                  lambda: self.purchase.write_batch(purchase, batch_id)]
        writes += [lambda name=name, rows=rows: rows.write.mode("overwrite").parquet(self._path(name, batch_id))
                   for name, rows in reports.items()]
        with ThreadPoolExecutor(len(writes)) as pool:
            for done in [pool.submit(inheritable_thread_target(records.sparkSession)(write)) for write in writes]:
                done.result()
