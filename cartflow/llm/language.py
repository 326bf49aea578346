"""Language identification with bit-sliced Bloom filters of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cartflow.session import fresh_dir

#: Bytes of an n-gram: four or five letters in Latin script, fewer in others.
GRAM = 5
HASHES = 3
#: An n-gram belongs to a language if it makes up this share of its n-grams,
#: so a language has at most 1 / RARE of them.
RARE = 1e-5
#: Bytes of text looked at in one go.
PIECE = 1 << 20

#: Lower-case letters; every other ASCII character separates.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = ord(" ")
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def grams(text: bytes) -> np.ndarray:
    """The n-grams of a text as numbers, without those that span a word's end
    other than with one separator at either side."""
    folded = _FOLD[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    if len(folded) < GRAM:
        return np.array([], dtype=np.uint64)
    count = len(folded) - GRAM + 1
    packed = np.zeros(count, dtype=np.uint64)
    for i in range(GRAM):
        packed = packed << np.uint64(8) | folded[i:i + count]
    inner = np.ones(count, dtype=bool)
    for i in range(1, GRAM - 1):
        inner &= folded[i:i + count] != ord(" ")
    return packed[inner]


def pieces(text: bytes) -> Iterator[bytes]:
    """A long text in overlapping pieces that share no n-gram."""
    for start in range(0, max(1, len(text)), PIECE):
        yield text[start:start + PIECE + (GRAM - 1 if start + PIECE < len(text) else 0)]


def positions(found: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        mixed = (found + np.uint64(k + 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k * 0x632BE59BD9B4E019 & 2 ** 64 - 1)
        yield (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - size.bit_length() + 1)


def holders(slots: np.ndarray, language: int) -> int:
    """How many slots have the bit of a language."""
    return np.count_nonzero(slots[:, language // 64] & np.uint64(1 << language % 64))


class Filters(NamedTuple):
    """One Bloom filter for each language, stored by slot: bit l of a slot is
    that of language l, so one look-up answers for all.  A slot has a 64-bit
    number for every 64 languages."""

    languages: tuple[str, ...]
    slots: np.ndarray
    #: How often each filter says yes to an n-gram it does not hold.
    false_yes: np.ndarray

    def shares(self, text: bytes) -> np.ndarray:
        """For each language the share of the text's n-grams it holds,
        corrected for false positives."""
        yes, total = np.zeros(len(self.languages)), 0
        for piece in pieces(text):
            found = grams(piece)
            total += len(found)
            masks = np.full((len(found), self.slots.shape[1]), ~np.uint64(0))
            for place in positions(found, len(self.slots)):
                masks &= self.slots[place.astype(np.int64)]
            yes += [holders(masks, i) for i in range(len(self.languages))]
        return np.clip((yes / max(total, 1) - self.false_yes) / (1 - self.false_yes), 0, 1)


def train_filters(docs: DataFrame, text: str = "text", language: str = "lang",
                  docs_per_language: int = 20_000, key: str = "doc_id") -> Filters:
    """Learn filters from labelled documents.

    Of each language about ``docs_per_language`` documents are read, chosen by
    a hash of ``key``, or all if there are fewer.  Rows without a text or a
    language teach nothing.
    """
    labelled = docs.select(F.col(language).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")).where(
        "lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return Filters((), np.zeros((1, 1), np.uint64), np.zeros(0))
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("lang") == name, F.lit(docs_per_language / count)).otherwise(share)
    lot = F.pmod(F.xxhash64(F.lit("train"), "key"), F.lit(1_000_000)) / 1_000_000

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(name, []).extend(map(grams, pieces(body.encode())))
            for name, found in by_language.items():
                gram, often = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.astype(np.int64)),
                                                  pa.array(often.astype(np.int64))], ["lang", "gram", "often"])

    every = labelled.where(lot < share).select("lang", "text").mapInArrow(
        count_grams, "lang string, gram long, often long").groupBy("lang", "gram").agg(F.sum("often").alias("often"))
    return _build(every, tuple(counts))


def _build(every: DataFrame, languages: tuple[str, ...]) -> Filters:
    folder = fresh_dir(every.sparkSession, "grams")
    every.write.parquet(folder)
    every = every.sparkSession.read.parquet(folder)
    total = every.groupBy("lang").agg(F.sum("often").alias("total"))
    # At most 1 / RARE rows for each language.
    kept = every.join(total, "lang").where(F.col("often") >= RARE * F.col("total")).select("lang", "gram").toPandas()
    size = 1 << max(10, int(8 * max(1, kept.groupby("lang").size().max() if len(kept) else 1)).bit_length())
    slots = np.zeros((size, -(-len(languages) // 64)), dtype=np.uint64)
    for i, name in enumerate(languages):
        own = kept.gram[kept.lang == name].to_numpy(dtype=np.int64).view(np.uint64)
        for place in positions(own, size):
            slots[place.astype(np.int64), i // 64] |= np.uint64(1 << i % 64)
    full = np.array([holders(slots, i) / size for i in range(len(languages))])
    return Filters(languages, slots, full ** HASHES)


def identify(docs: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """Struct ``doc`` (the row's columns), ``language`` and ``score`` (0 to 1).

    The language whose filter holds most of the text's n-grams wins, the first
    by name among equals; the score is its part of what all filters hold.  A
    text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.
    """
    known = docs.sparkSession.sparkContext.broadcast(filters)
    body = F.col(f"`{text}`").cast("string")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                        F.when(body.rlike(r"\p{L}"), body).alias("body"))
    schema = StructType([whole.schema["doc"], StructField("language", StringType(), False),
                         StructField("score", DoubleType(), False)])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in batches:
            names, scores = [], []
            for body in batch.column(1):
                if not body.is_valid or not model.languages:
                    names.append("und")
                    scores.append(0.0)
                    continue
                shares = model.shares(body.as_buffer().to_pybytes())
                best = int(np.argmax(shares))
                names.append(model.languages[best])
                scores.append(float(shares[best] / (shares.sum() or 1.0)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             schema.names)

    return whole.mapInArrow(decide, schema)
