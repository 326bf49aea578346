"""Shared inputs of the named jobs: records, parsed events and sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import lines as ln
from cartflow.sources.envelope import POSITION, with_batch_start
from cartflow.sources.events import parse_events
from cartflow.sources.tables import read_table

# The live job's micro-batch interval, in seconds.
BATCH_SECONDS = 2

RECORD = ("topic", "partition", "offset", "timestamp")


def cart_records(spark: SparkSession, data_dir: str, columns=None,
                 batches: bool = False, spread: bool = False) -> DataFrame:
    """Cart records.  ``spread`` when heavy per-record work (JSON parsing)
    follows; see :func:`cartflow.sources.tables.spread_input`."""
    records = read_table(spark, data_dir, "cart_messages", columns, spread=spread)
    if batches:
        records = with_batch_start(records, BATCH_SECONDS)
    return records


def cart_events(spark: SparkSession, data_dir: str, keep=RECORD, dedup: bool = False,
                batches: bool = False, core: bool = False, as_written: bool = False) -> DataFrame:
    """Parsed cart events with the ``keep`` record columns (``batch_start``
    among them when ``batches``).  Unused columns are pruned from the scan.

    ``dedup`` drops the events of redelivered copies, after the parse, so that
    only the fields in use are shuffled.  For ``core`` and ``as_written`` see
    :func:`cartflow.sources.events.parse_events`.
    """
    records = cart_records(spark, data_dir, ["value", *RECORD], batches=batches, spread=True)
    if not dedup:
        return parse_events(records, list(keep), core=core, as_written=as_written)
    events = parse_events(records, list(dict.fromkeys([*POSITION, *keep])), core=core, as_written=as_written)
    return events.dropDuplicates([*POSITION, "event_index"])


def cart_lines(spark: SparkSession, data_dir: str, keep=(), dedup: bool = False,
               batches: bool = False, raw: bool = False, core: bool = False) -> DataFrame:
    """Sale lines of the kept events, with the ``keep`` record columns;
    ``dedup`` first drops redelivered copies, ``core`` leaves product names and
    links null, ``raw`` keeps amount and price texts as written (see :func:`cartflow.operators.lines.sale_lines`)."""
    keep = list(keep)
    events = cart_events(spark, data_dir, keep=keep or ["offset"], dedup=dedup, batches=batches,
                         core=core, as_written=raw)
    return ln.sale_lines(events, keep, raw=raw)
