"""Building small record tables for tests."""

from __future__ import annotations

import datetime as dt
import os

from cartflow.schemas import ENVELOPE

T0 = dt.datetime(2024, 1, 31, 23, 59, 56, tzinfo=dt.timezone.utc)


def envelope_rows(messages, start=T0, step_seconds=0.0, topic="carts", partition=0,
                  first_offset=0):
    """Envelope tuples for ``messages`` (text or None) at consecutive offsets."""
    rows = []
    for offset, text in enumerate(messages, start=first_offset):
        ts = start + dt.timedelta(seconds=step_seconds * (offset - first_offset))
        value = None if text is None else text.encode("utf-8")
        rows.append((None, value, topic, partition, offset, ts, 0))
    return rows


def write_cart_folder(spark, folder: str, rows) -> str:
    """Write ``rows`` as ``cart_messages.parquet`` in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "cart_messages.parquet"))
    return folder
