"""What each filter of a chain removes, in every order of the filters."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cartflow.llm.text import text_or_empty

_UPPER = bytes(range(65, 91))
_LATER_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def removal_steps(orders: np.ndarray, filters: int) -> np.ndarray:
    """The step (from 0) at which each order removes each set of failed filters.

    ``orders`` has a row per order: the filters' numbers as they are applied.
    Bit i of a mask says that filter i fails.  A document goes at the least
    position among its failed filters, which is a min-plus product: masks with 0
    for failed and infinity for passed filters, times the positions.  The result
    has a row per mask and a column per order; ``filters`` stands for never.
    """
    position = np.argsort(orders, axis=1)  # inverse permutations: where each filter stands
    failed = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    return np.where(failed[:, None, :] == 1, position[None], filters).min(axis=2, initial=filters)


def audit_filters(masks: DataFrame, filters: str, orders: Sequence[str] | None = None,
                  part: str = "part", mask: str = "mask", rows: str = "rows", of_interest: Sequence[str] = ()) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``filters`` names each filter by one letter, and ``orders`` are the orders to
    try, all permutations by default.  A row of ``masks`` stands for ``rows``
    documents of a ``part`` that fail the filters whose bits ``mask`` has, of
    which as many as the columns ``of_interest`` say matter in some way.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and, for the filter at
    that step: ``kept`` (left after it), ``removed``, ``redundant`` (fail it but
    went earlier), ``unique_fails`` (fail no other filter), ``<column>_lost`` for
    each column of interest (removed here) and ``shapley`` (removed by this
    filter, summed over all orders).  Every part has a row for each order and
    step, with zeros where nothing happens; null parts are a part, and null
    masks, rows and counts are 0.  Without rows there is no part.

    Documents are first summed by part and mask, so a large part is no burden: it
    ends as at most 2 ** filters sums.
    """
    size, names = len(filters), [*(orders or map("".join, permutations(filters)))]
    applied = np.array([[filters.index(name) for name in order] for order in names])
    going = removal_steps(applied, size)
    failing = np.arange(1 << size)[:, None] >> np.arange(size) & 1
    sums = [rows, *of_interest]
    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{c}_lost" for c in of_interest), "shapley"]
    schema = StructType([StructField("part", masks.schema[part].dataType), StructField("filter_order", StringType()),
                         StructField("step", IntegerType()), *(StructField(c, LongType()) for c in counts)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(len(names))
        for batch in batches:
            for row in range(batch.num_rows):
                totals = np.zeros((len(sums), 1 << size), np.int64)
                for group in batch.column(1)[row].as_py():
                    totals[:, group["mask"]] = [group[f"sum{i}"] for i in range(len(sums))]
                # Scatter each mask's sums to the step at which an order removes it.
                gone = np.zeros((len(sums), len(names), size + 1), np.int64)
                for of_mask, steps in enumerate(going):
                    gone[:, place, steps] += totals[:, of_mask, None]
                removed, fails = gone[0, :, :size], totals[0] @ failing
                by_filter = np.zeros(size, np.int64)
                np.add.at(by_filter, applied, removed)
                alone = totals[0, 1 << np.arange(size)]
                columns = [totals[0].sum() - removed.cumsum(axis=1), removed, fails[applied] - removed, alone[applied],
                           *gone[1:, :, :size], by_filter[applied]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(applied.size, row))), pa.array(np.repeat(names, size)),
                     pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(names))),
                     *(pa.array(c.ravel()) for c in columns)], schema.names)

    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    by_mask = masks.groupBy(F.col(part).alias("part"), zero(mask).cast("int").alias("mask")).agg(
        *(F.sum(zero(c)).cast("long").alias(f"sum{i}") for i, c in enumerate(sums)))
    return by_mask.groupBy("part").agg(
        F.collect_list(F.struct("mask", *(f"sum{i}" for i in range(len(sums))))).alias("masks")).mapInArrow(count, schema)


def text_masks(docs: DataFrame, text: str = "text", min_words: int = 50, min_distinct: int = 65,
               max_capitals: int = 5) -> DataFrame:
    """Struct ``doc`` (the row's other columns), ``digest`` of the text and ``mask``.

    The mask's bits stand for four filters that a text can fail: 1 for fewer than
    ``min_words`` words, 2 for under ``min_distinct`` percent different words, 4
    for over ``max_capitals`` percent letters A to Z, 8 for any of ``#$%&*|``.  A
    null text counts as empty, which fails the first only.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("doc"),
                        text_or_empty(F.col(f"`{text}`")).cast("binary").alias("body"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for value in batch.column(1):
                body = value.as_py()
                # bytes.split() cuts at ASCII white space only.
                words = body.split()
                capitals = len(body) - len(body.translate(None, _UPPER))
                symbols = len(body) - len(body.translate(None, _SYMBOLS))
                masks.append((len(words) < min_words) | (100 * len(set(words)) < min_distinct * len(words)) << 1
                             | (100 * capitals > max_capitals * len(body.translate(None, _LATER_BYTES))) << 2
                             | (symbols > 0) << 3)
                digests.append(hashlib.blake2b(body, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(masks, pa.int32())], ["doc", "digest", "mask"])

    kind = whole.schema["doc"].dataType.simpleString()
    return whole.mapInArrow(judge, f"doc {kind}, digest binary, mask int")


def with_repeats(masks: DataFrame, doc_id: str, digest: str, mask: str, bit: int, sums: Sequence[str],
                 by: Sequence[str]) -> DataFrame:
    """Sums of documents by ``by`` and ``mask``, with ``bit`` set for texts that an
    earlier document has.

    Returns ``by``, ``mask``, ``rows`` and ``sums``.  Earlier means a smaller
    ``doc_id``, in the whole table; null ids come last, and rows that repeat an id
    are not earlier than each other.  Documents are summed by text and id, then by
    text, so however many copies a text has, no task holds them all.
    """
    order = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"))
    keys, totals = [digest, *by, mask], ["rows", *sums]
    by_id = masks.groupBy(*keys, order.alias("place")).agg(
        F.count("*").alias("rows"), *(F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in sums))
    groups = by_id.groupBy(*keys).agg(F.min(F.struct("place", *totals)).alias("first"),
                                      *(F.sum(c).alias(c) for c in totals))
    # A text has few such groups, one for each part that holds it.
    placed = groups.withColumn("start", F.min("first.place").over(Window.partitionBy(digest)))
    own = F.col("first.place") == F.col("start")
    both = F.array(
        F.struct(F.col(mask).alias("mask"), *(F.when(own, F.col("first")[c]).otherwise(0).alias(c) for c in totals)),
        F.struct(F.col(mask).bitwiseOR(F.lit(bit)).alias("mask"),
                 *((F.col(c) - F.when(own, F.col("first")[c]).otherwise(0)).alias(c) for c in totals)))
    return placed.select(*by, F.explode(both).alias("b")).select(*by, "b.*").where("rows > 0")
