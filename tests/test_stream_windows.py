"""Streaming window counts equal the batch counts over the same records."""

from __future__ import annotations

import os

from cartflow.operators import windows
from cartflow.sources.envelope import envelope_stream
from cartflow.streaming.windows import windowed_message_counts
from tests.conftest import assert_same_rows


def test_stream_counts_equal_batch_counts(spark, sf0001, tmp_path):
    path = os.path.join(sf0001, "cart_messages.parquet")
    counts = windowed_message_counts(envelope_stream(spark, path), "10 seconds", "2 seconds",
                                     delay="1000 days")
    query = (counts.writeStream.outputMode("complete").format("memory").queryName("stream_windows")
             .option("checkpointLocation", str(tmp_path / "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = spark.sql("SELECT * FROM stream_windows").collect()
    batch = windows.sliding_counts(spark.read.parquet(path), 10, 2).collect()
    assert_same_rows(streamed, batch)
