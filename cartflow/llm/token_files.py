"""Token ids in binary files of patched frame-of-reference blocks.

A file holds the ids of consecutive documents: first the blocks, then one
Arrow-encoded index with the first byte of every block and, for each
document, its id and where its ids start, then the index's length (8 bytes).
A block stores its smallest id and the differences to it at a bit width that
fits nine in ten of them.  The others are stored whole behind the packed bits,
each with its position.
"""

from __future__ import annotations

import io
import json
import os
import string
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cartflow.llm.text import texts_together
from cartflow.llm.workers import share_file

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK = 4096
#: smallest id, number of ids, number of exceptions, bit width
HEAD = struct.Struct("<IHHB")
FITTING = 0.9
#: A run of these marks is apart from a word that ends with a plain character.
MARKS = string.punctuation.replace("'", "")
PLAIN = frozenset(string.ascii_letters + string.digits + "".join(map(chr, range(0xC0, 0x100)))) - {"×", "÷"}
#: Words given to the tokenizer as one text.
JOINED = 500
#: Bytes of words and ids that a worker remembers before it starts afresh, and
#: what an entry takes besides.
REMEMBERED = 120_000_000
ENTRY = 200
IDS_PER_BATCH = 2_000_000


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to 65,535 unsigned 32-bit ids."""
    low = int(ids.min())
    over = (ids - np.uint32(low)).astype(np.uint32)
    place = int((len(over) - 1) * FITTING)
    width = int(np.partition(over, place)[place]).bit_length()
    large = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.array([], np.int64)
    bits = np.unpackbits(over.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((HEAD.pack(low, len(ids), len(large), width),
                     np.packbits(bits, bitorder="little").tobytes(),
                     large.astype("<u2").tobytes(), over[large].astype("<u4").tobytes()))


def unpack_block(block: bytes) -> np.ndarray:
    low, count, exceptions, width = HEAD.unpack_from(block)
    packed = -(-count * width // 8)
    bits = np.zeros((count, 32), dtype=np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(block, np.uint8, packed, HEAD.size), count=count * width,
                                    bitorder="little").reshape(count, width)
    over = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    places = np.frombuffer(block, "<u2", exceptions, HEAD.size + packed)
    over[places] = np.frombuffer(block, "<u4", exceptions, HEAD.size + packed + 2 * exceptions)
    return over + np.uint32(low)


class TokenWriter:
    """Writes documents in order to a binary file; ids wait only for a full block."""

    def __init__(self, file) -> None:
        self.file, self.waiting, self.length = file, [], 0
        self.blocks, self.docs, self.starts, self.total = [0], [], [], 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.starts.append(self.total)
        self.total += len(ids)
        self.length += len(ids)
        self.waiting.append(ids)
        if self.length >= BLOCK:
            self._write(self.length - self.length % BLOCK)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.array([], np.uint32)
        for first in range(0, count, BLOCK):
            block = pack_block(ids[first:min(first + BLOCK, count)])
            self.file.write(block)
            self.blocks.append(self.blocks[-1] + len(block))
        self.waiting, self.length = [ids[count:]], len(ids) - count

    def close(self, id_type: pa.DataType) -> None:
        self._write(self.length)
        index = io.BytesIO()
        for name, column in (("blocks", pa.array(self.blocks, pa.int64())),
                             ("docs", pa.array(self.docs, id_type)), ("starts", pa.array(self.starts, pa.int64()))):
            with pa.ipc.new_stream(index, pa.schema([(name, column.type)])) as part:
                part.write_batch(pa.record_batch([column], [name]))
        self.file.write(index.getvalue() + struct.pack("<q", len(index.getvalue())))


def read_token_file(file) -> Iterator[tuple[object, int, np.ndarray]]:
    """(document id, start in the file, ids) of each document in order."""
    size = file.seek(0, io.SEEK_END) or file.tell()
    file.seek(size - 8)
    length = struct.unpack("<q", file.read(8))[0]
    file.seek(size - 8 - length)
    index = io.BytesIO(file.read(length))
    blocks, docs, starts = (pa.ipc.open_stream(index).read_all().column(0).to_pylist() for _ in range(3))
    file.seek(0)
    held, next_block, total = np.array([], np.uint32), 0, None
    for place, (doc_id, start) in enumerate(zip(docs, starts)):
        parts, end = [held], starts[place + 1] if place + 1 < len(starts) else None
        have = len(held)
        while next_block < len(blocks) - 1 and (end is None or have < end - start):
            parts.append(unpack_block(file.read(blocks[next_block + 1] - blocks[next_block])))
            have += len(parts[-1])
            next_block += 1
        ids = np.concatenate(parts)
        count = have if end is None else end - start
        held = ids[count:]
        yield doc_id, start, ids[:count]


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file whose tokens never span a space."""

    def __init__(self, definition: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, words: list[str]) -> dict[str, bytes]:
        """A call costs more than many words, so they go to the tokenizer together.

        Words of letters alone are joined to texts.  Each has one token or more
        that ends a word, so if a text has as many as words, they part the words.
        """
        known, apart = {}, [word for word in words if not word.isalpha()]
        letters = [word for word in words if word.isalpha()]
        groups = [letters[i:i + JOINED] for i in range(0, len(letters), JOINED)]
        joined = self.tokenizer.encode_batch_fast(list(map(" ".join, groups)), add_special_tokens=False)
        for group, tokens in zip(groups, joined):
            ids = np.array(tokens.ids, dtype=np.uint32)
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            if len(ends) == len(group):
                raw = ids.tobytes()
                known.update(zip(group, [raw[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                apart += group
        encoded = self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)
        known.update((word, array("I", tokens.ids).tobytes()) for word, tokens in zip(apart, encoded))
        return known

    def _learn(self, words: list[str]) -> None:
        """The tokenizer lower-cases and cuts before marks that follow a plain
        letter or digit, so words that differ in these share a stem.  Other
        letters can change when lower-cased in a way that takes in the mark."""
        cut = [word.rstrip(MARKS) for word in words]
        cut = [stem if stem[-1:] in PLAIN else word for word, stem in zip(words, cut)]
        stems = [stem.lower() if stem.isascii() else stem for stem in cut]
        marks = [word[len(stem):] for word, stem in zip(words, cut)]
        known, new = self.known, list({*stems, *marks}.difference(self.known))
        known.update(self._ids(new))
        whole = [(word, stem, mark) for word, stem, mark in zip(words, stems, marks) if word not in known]
        known.update((word, known[stem] + known[mark] if mark else known[stem]) for word, stem, mark in whole)
        for added in (new, [word for word, _, _ in whole]):
            self.held += sum(map(len, added)) + ENTRY * len(added)

    def encode(self, texts: list[str], end: int) -> list[np.ndarray]:
        """The ids of each text, ``end`` last.  Each different word is looked up once."""
        if not texts:
            return []
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = split.values.dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if self.held > REMEMBERED:
            self.known, self.held = {}, 0
        self._learn([word for word in words if word not in self.known])
        found = list(map(self.known.__getitem__, words))
        ids, sizes = np.frombuffer(b"".join(found), dtype=np.uint32), np.fromiter(map(len, found), np.int64) // 4
        # The ids of all words in a row, each word's copied from its place in ``ids``.
        lengths = sizes[places]
        ends = np.cumsum(lengths)
        row = ids[np.repeat((np.cumsum(sizes) - sizes)[places] - ends + lengths, lengths) + np.arange(ends[-1])]
        # Every text has a word, if only an empty one.
        return [np.append(part, np.uint32(end)) for part in np.split(row, ends[split.offsets.to_numpy()[1:-1] - 1])]


def write_tokens(docs: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id",
                 tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all texts to files in ``folder``, ascending by ``doc_id``.

    ``tokenizer_file`` (default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``) is
    read by Spark's driver.  Every document ends with ``end_id``; a null text
    is only that.  Null ids come first; rows that repeat an id follow each
    other by text.  Returns the list of files, also stored as
    ``folder/files``: ``file``, ``first`` (number of ids in earlier files),
    ``n_ids`` and ``n_docs``.

    Spark sorts the documents into ranges, one file each.  A task writes under
    a name of its own and renames at the end, so a repeated task leaves one
    complete file.  ``folder`` must be reachable from all executors.
    """
    spark = docs.sparkSession
    definition = share_file(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    sorted_docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    schema = "part int, file string, n_ids long, n_docs long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = definition.built(WordEncoder), TaskContext.get()
        store, base = pafs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        name = f"part-{task.partitionId():06d}.ids"
        own = f"{base}/_writing-{name}-{task.taskAttemptId()}"
        writer = None
        for batch in batches:
            for first, texts in texts_together(batch.column(1)):
                if writer is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(own)
                    writer = TokenWriter(out)
                for row, ids in enumerate(encoder.encode(texts, end_id), first):
                    writer.add(batch.column(0)[row].as_py(), ids)
        if writer is not None:
            writer.close(batch.schema.field(0).type)
            out.close()
            store.move(own, f"{base}/{name}")
            yield pa.RecordBatch.from_arrays(
                [pa.array([task.partitionId()], pa.int32()), pa.array([name]), pa.array([writer.total], pa.int64()),
                 pa.array([len(writer.docs)], pa.int64())], ["part", "file", "n_ids", "n_docs"])

    sorted_docs.mapInArrow(write, schema).write.parquet(f"{folder}/written")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{folder}/written").select(
        "file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("first"), "n_ids", "n_docs"
    ).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document."""
    files = spark.read.parquet(f"{folder}/files")
    schema = f"doc_id {id_type}, start long, ids array<int>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")

        def batch(rows: list) -> pa.RecordBatch:
            ends = np.cumsum([0, *(len(ids) for _, _, ids in rows)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.concatenate([ids for _, _, ids in rows]).view(np.int32)))
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.int64()), ids],
                ["doc_id", "start", "ids"])

        for part in batches:
            for name, first in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                with store.open_input_file(f"{base}/{name}") as file:
                    rows, held = [], 0
                    for doc_id, start, ids in read_token_file(file):
                        rows.append((doc_id, first + start, ids))
                        held += len(ids)
                        if held >= IDS_PER_BATCH:
                            yield batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch(rows)

    # A task for each file.  The number is stated because adaptive execution
    # would otherwise put the few bytes of file names into one task.
    return files.select("file", "first").repartition(max(1, files.count())).mapInArrow(read, schema)


def ids_crc32(ids: Column) -> Column:
    """Checksum of an array of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        flat, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        return pa.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64())

    return checksum(ids)
