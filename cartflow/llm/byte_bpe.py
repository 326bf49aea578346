"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from cartflow.llm.text import texts_together
from cartflow.llm.workers import SharedFile, share_file

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: A text is cut into matches of this pattern; merges never cross a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of words, pieces and ids that a worker remembers before it starts
#: afresh, and what an entry takes besides.
REMEMBERED = 120_000_000
ENTRY = 150


class PerfectHash:
    """Minimal perfect hash: each of n keys has a slot of its own in 0..n-1.

    Keys fall into buckets of about four.  Large buckets first, each gets the
    smallest displacement that sends its keys to free slots; a lone key takes
    any free slot, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]) -> None:
        n = len(keys)
        self.size, self.shift = n, np.zeros(n // 4 + 1, dtype=np.int64)
        hashes = self._hash(keys)
        bucket = (hashes % np.uint64(len(self.shift))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        free = np.ones(n, dtype=bool)
        for group in sorted(groups, key=len, reverse=True):
            place, lone = bucket[group[0]], len(group) == 1
            if lone:
                break
            tried = 0
            while True:
                slots = self._slot(hashes[group], np.arange(tried, tried + 256)[:, None])
                apart = np.diff(np.sort(slots, axis=1), axis=1).all(axis=1)
                good = np.flatnonzero(free[slots].all(axis=1) & apart)
                if len(good):
                    self.shift[place], free[slots[good[0]]] = tried + good[0], False
                    break
                tried += 256
        lone = [g[0] for g in groups if len(g) == 1]
        self.shift[bucket[lone]] = -1 - np.flatnonzero(free)
        self.slot_key = [b""] * n
        self.slot_rank = [0] * n
        for rank, slot in enumerate(self.slots(keys)):
            self.slot_key[slot], self.slot_rank[slot] = keys[rank], rank

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))

    def _slot(self, hashes: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: list[bytes]) -> list[int]:
        hashes = self._hash(keys)
        shift = self.shift[(hashes % np.uint64(len(self.shift))).astype(np.int64)]
        return np.where(shift < 0, -1 - shift, self._slot(hashes, shift)).tolist()

    def ranks(self, keys: list[bytes]) -> list[int | None]:
        """The rank of each key; None for one outside the vocabulary."""
        return [self.slot_rank[s] if self.slot_key[s] == k else None
                for k, s in zip(keys, self.slots(keys))]


def tokens_by_rank(ranks: bytes) -> list[bytes]:
    by_rank = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    if [rank for rank, _ in by_rank] != list(range(len(by_rank))):
        raise ValueError("ranks must be 0, 1, 2, ... without gaps")
    return [token for _, token in by_rank]


class Vocabulary:
    """The two tiers that turn a piece of text into ids."""

    def __init__(self, ranks: bytes) -> None:
        tokens = tokens_by_rank(ranks)
        self.whole = PerfectHash(tokens)
        rank = {token: i for i, token in enumerate(tokens)}
        self.byte = [rank[bytes([b])] for b in range(256)]
        # (left id, right id) as one number -> id of the two merged
        self.merged = {rank[t[:i]] << 32 | rank[t[i:]]: r for t, r in rank.items()
                       for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank}
        self.merged_bytes = [[self.merged.get(a << 32 | b, -1) for b in self.byte] for a in self.byte]
        self.cut = regex.compile(PATTERN)
        self.known: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def merge(self, piece: bytes) -> list[int]:
        """Merge a piece's bytes, lowest rank first and leftmost among equals.

        A heap holds the pairs that can merge.  The bytes are a linked list,
        so a merge only touches its neighbours; pairs that have changed since
        they were put on the heap are passed over.
        """
        merged, of_bytes, ids = self.merged.get, self.merged_bytes, [self.byte[b] for b in piece]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # What the pair that starts at each place merges to; -1 for nothing.
        pair = [of_bytes[a][b] for a, b in zip(piece, piece[1:])]
        pair.append(-1)
        # A heap entry is a rank and a place in one number.
        bits = end.bit_length()
        places = (1 << bits) - 1
        heap = [rank << bits | i for i, rank in enumerate(pair) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            item = heapq.heappop(heap)
            rank, i = item >> bits, item & places
            if pair[i] != rank:
                continue
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j], pair[i], pair[j] = rank, -1, -1, -1
            if k < end:
                before[k] = i
                r = pair[i] = merged(rank << 32 | ids[k], -1)
                if r >= 0:
                    heapq.heappush(heap, r << bits | i)
            h = before[i]
            if h >= 0:
                r = pair[h] = merged(ids[h] << 32 | rank, -1)
                if r >= 0:
                    heapq.heappush(heap, r << bits | h)
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as 32-bit integers."""
        new = list(set(pieces).difference(self.pieces))
        raw = [p.encode() for p in new]
        for piece, b, rank in zip(new, raw, self.whole.ranks(raw)):
            self.pieces[piece] = array("i", self.merge(b) if rank is None else (rank,)).tobytes()
        self.held += sum(map(len, raw)) + ENTRY * len(new)
        return list(map(self.pieces.__getitem__, pieces))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a space."""
        plain = [w for w in words if w and not (w[0].isspace() or w[-1].isspace())]
        self.known.update(dict.fromkeys(words))
        # Letters alone are one piece, which needs no pattern.
        cut = [[" " + w] if w.isalpha() else [" " + w[:-1], w[-1]] if w[-1] in ".,;:!?" and w[:-1].isalpha()
               else self.cut.findall(" " + w) for w in plain]
        ids = iter(self.encode_pieces([p for pieces in cut for p in pieces]))
        for word, pieces in zip(plain, cut):
            self.known[word] = next(ids) if len(pieces) == 1 else b"".join([next(ids) for _ in pieces])
        self.held += sum(map(len, words)) + ENTRY * len(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers.

        The pattern never cuts differently inside a word because of what
        stands beyond single spaces, so words are looked up one by one.  A
        text with other white space next to a space is cut as a whole.
        """
        if self.held > REMEMBERED:
            self.known, self.pieces, self.held = {}, {}, 0
        split = [text.split(" ") for text in texts]
        self._learn(list({word for _, *words in split for word in words}.difference(self.known)))
        return [self._joined(text, *words) for text, words in zip(texts, split)]

    def _joined(self, text: str, first: str, *words: str) -> bytes:
        if words and first and not first[-1].isspace():
            found = list(map(self.known.__getitem__, words))
            if None not in found:
                return b"".join(self.encode_pieces(self.cut.findall(first)) + found)
        return b"".join(self.encode_pieces(self.cut.findall(text)))


def _shared(docs: DataFrame, ranks_file: str | None) -> SharedFile:
    return share_file(docs.sparkSession, ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def encode_texts(docs: DataFrame, text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """Struct ``doc`` (the row's columns) and ``ids``, the token ids of its text.

    ``ranks_file`` is a vocabulary of base64 tokens with their ranks, by
    default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``; Spark's driver
    reads it.  Null and empty texts have no ids.  Strings of special tokens
    are ordinary text.  Rows are encoded where they are, without a shuffle.
    """
    ranks = _shared(docs, ranks_file)
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    schema = StructType([*whole.schema, StructField("ids", ArrayType(IntegerType(), False), False)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ranks.built(Vocabulary)
        for batch in batches:
            for first, texts in texts_together(batch.column(0).field(text)):
                found = vocabulary.encode(texts)
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), ids], ["doc", "ids"])

    return whole.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ids: str = "ids", ranks_file: str | None = None) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the bytes that their ids stand for.

    Null ids are no bytes; an id outside the vocabulary is an error.
    """
    ranks = _shared(encoded, ranks_file)
    schema = StructType([*encoded.schema, StructField("decoded", BinaryType(), False)])
    place = encoded.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ranks.built(tokens_by_rank)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [b"".join(map(tokens.__getitem__, (part.column(place)[i].values or pa.array([], pa.int32()))
                                      .to_numpy(zero_copy_only=False).tolist())) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], schema.names)

    return encoded.mapInArrow(decode, schema)
