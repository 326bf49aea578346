"""Publishing key/value records to a message-bus topic.

Rows must carry ``key`` and ``value`` (string or binary).  The Kafka
connector must be on the classpath; files with the same two columns serve
where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(records: DataFrame, brokers: str, topic: str, **options) -> None:
    """Publish a batch of records."""
    writer = (records.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", brokers).option("topic", topic))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def stream_to_topic(records: DataFrame, brokers: str, topic: str, checkpoint: str,
                    output_mode: str = "update", **options):
    """Publish a streaming frame; returns the started query."""
    writer = (records.select("key", "value").writeStream.format("kafka")
              .outputMode(output_mode)
              .option("kafka.bootstrap.servers", brokers).option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.start()
