"""Document fingerprints: the smallest hashes of a text's word runs.

Fingerprints of parts merge into that of the whole, and two of them tell how
much their texts resemble each other without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cartflow.llm.shingles import shingle_set
from cartflow.llm.text import text_or_empty

#: Hashes in a fingerprint.  An estimated share is off by 1 / (2 * sqrt(SIZE))
#: at most, as a standard error.
SIZE = 256


def fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",), words: int = 5, size: int = SIZE) -> DataFrame:
    """Struct ``doc`` (the row's other columns) and a fingerprint for each text column.

    A fingerprint is an ascending array of the ``size`` smallest hashes of the
    text's different runs of ``words`` words, or of all runs if there are fewer,
    and carries the name of its text column.  Words are what ASCII white space
    separates, A-Z read as a-z.  A text of fewer words is one run as a whole; a
    null or blank text has an empty fingerprint.  A text that came up in the last few rows is
    not hashed again.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in texts)).alias("doc"),
                        *(text_or_empty(F.col(f"`{c}`")).cast("binary").alias(f"text{i}") for i, c in enumerate(texts)))
    schema = StructType([whole.schema["doc"], *(StructField(c, ArrayType(LongType(), False), False) for c in texts)])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def smallest(text: bytes) -> np.ndarray:
            return (shingle_set(text, words)[:size] >> np.uint64(1)).view(np.int64)

        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            columns = []
            for column in batch.columns[1:]:
                found = [smallest(text.as_py()) for text in column]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return whole.mapInArrow(sketch, schema)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' runs together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the runs of both texts that each of them has (0 to 1).

    Exact if both together have no more than ``size`` runs; 1 for two empty
    fingerprints.
    """
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the runs of ``a`` that ``b`` has too; 1 if ``a`` has none.

    Null if ``b`` has so many more runs that the smallest of both hold none of
    ``a``, which tells nothing.
    """
    own = F.array_intersect(a, merged(a, b, size))
    return F.when(F.size(a) == 0, 1.0).when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own))


def distinct_runs(fingerprint: Column, size: int = SIZE) -> Column:
    """Estimated number of different runs; exact below ``size``."""
    return F.when(F.size(fingerprint) < size, F.size(fingerprint).cast("double")).otherwise(
        (size - 1) * float(1 << 63) / F.element_at(fingerprint, -1))


def merged_fingerprints(parts: DataFrame, by: Sequence[str], fingerprint: str = "text", size: int = SIZE) -> DataFrame:
    """One ``fingerprint`` for all rows of each group, such as a source or a split text.

    Every task cuts a group to its ``size`` smallest hashes before they are
    shuffled, so a group may hold any number of rows.  Groups without a hash
    have an empty fingerprint.
    """
    hashes = parts.select(*by, F.explode_outer(fingerprint).alias("hash")).groupBy(*by, "hash").agg(F.lit(1).alias("one"))
    first = Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last())
    return hashes.withColumn("place", F.row_number().over(first)).where(F.col("place") <= size).groupBy(*by).agg(
        F.sort_array(F.collect_list("hash")).alias("fingerprint"))
