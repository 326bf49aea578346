"""Readers: the table folder, the record envelope and cart-event parsing."""

from cartflow.sources.envelope import (
    decode_records, dedup_records, envelope_stream, kafka_stream,
    raw_messages, record_log_lines, topic_list, with_batch_start)
from cartflow.sources.events import (
    event_fields, event_key_names, event_maps, parse_events, parse_events_with_corrupt)
from cartflow.sources.tables import read_table, table_path

__all__ = [
    "dedup_records", "envelope_stream", "event_fields",
    "event_key_names", "event_maps", "kafka_stream", "parse_events",
    "parse_events_with_corrupt", "read_table",
    "record_log_lines", "table_path", "topic_list", "with_batch_start",
]
