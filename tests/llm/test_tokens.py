"""Token ids against the libraries, exact round trips of text and of files."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cartflow.llm.byte_bpe import PATTERN, RANKS_FILE, PerfectHash, decode_ids, encode_texts
from cartflow.llm.token_files import TOKENIZER_FILE, WordEncoder, pack_block, read_tokens, unpack_block, write_tokens

PIECES = ["a", "the", "The", "'s", "'T", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "\x85", " ", "1", "23", "é",
          "Éa", "ΟΔΟΣ", "한국", "\U0001f600", "...", ",", "!", "-", "<|endoftext|>", "ß", "́", "unseenword", "İ", "ŉ",
          ".", ";", ":", "?"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(1500)]
    return [None, "", " ", "x" * 20_000, "many words, " * 20_000, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_byte_ids_are_those_of_the_library(docs, texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_ids(encode_texts(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc["doc_id"]] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert decode_ids(encode_texts(docs.limit(0))).count() == 0


def test_workers_keep_one_vocabulary(spark, docs):
    """Ten jobs in one session do not add up in a worker."""
    from cartflow.llm import workers

    def kept(batches):
        list(batches)
        yield pa.RecordBatch.from_arrays([pa.array([len(workers._built)])], ["kept"])

    for _ in range(10):
        encode_texts(docs.limit(5)).count()
    assert spark.range(4).select("id").mapInArrow(kept, "kept long").agg({"kept": "max"}).first()[0] <= 3


def test_perfect_hash_is_minimal():
    keys = [b"key%d" % i for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    assert table.ranks([b"key7", b"other", b"key4999"]) == [7, None, 4999]


def test_blocks_come_back():
    rng = np.random.default_rng(3)
    for ids in ([5], [7] * 4096, rng.integers(0, 2 ** 32, 999), [0, 2 ** 32 - 1], [1] * 95 + [2 ** 31] * 5):
        ids = np.array(ids, dtype=np.uint32)
        assert (unpack_block(pack_block(ids)) == ids).all()
    assert len(pack_block(np.array([9] * 4000 + [2 ** 30], dtype=np.uint32))) < 20


def test_files_hold_the_library_ids_in_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    library.encode_special_tokens = True
    write_tokens(docs, str(tmp_path / "ids"))
    start = 0
    for row in sorted(read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id):
        assert row.start == start
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        start += len(row.ids)
    write_tokens(docs.limit(0), str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_new_words_are_encoded_many_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        encoder = WordEncoder(file.read())
    library, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéßñ한ΣX", k=rng.randint(1, 9))) + rng.choice(["", "!!", ",###", "'s", ".'"]) for _ in range(3000)]
    text = " ".join([*words, "İx", "xİ!!"])
    letters = " ".join(word for word in words if word.isalpha())
    assert encoder.encode([letters], 2)[0].tolist() == library.encode(letters, add_special_tokens=False).ids + [2]
    assert len(given) < 20
    assert encoder.encode([text], 2)[0].tolist() == library.encode(text, add_special_tokens=False).ids + [2]


def test_known_words_in_capitals_or_before_marks_are_not_encoded_again():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        encoder = WordEncoder(file.read())
    encoder.encode(["many words"], 2)
    given, ids = [], encoder._ids
    encoder._ids = lambda words: given.extend(words) or ids(words)
    text = "Many WORDS, words!! many"
    assert encoder.encode([text, ""], 2)[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]
    assert sorted(given) == ["!!", ","]
