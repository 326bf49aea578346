"""Exact deduplication: groups, ties, digest clashes and resumed state."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from cartflow.llm import exact
from cartflow.llm.exact import drop_copies, mark_copies, remember_first

SCHEMA = "doc_id long, text string, digest string"


def test_groups_and_ties(spark):
    rows = [(5, "a  b\n", "x"), (3, "a b ", "x"), (9, "a b", None), (7, None, "x"), (2, "", "x"), (2, "", "x"),
            (None, "lonely", "x"), (None, "a b", "y"), (4, "z" * 300_000, "x"), (6, "z" * 300_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    marked = mark_copies(docs).collect()
    assert len(marked) == len(rows)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    for r in marked:
        group = [d for d, t, _ in rows if plain(t) == plain(r.doc["text"])]
        ids = [d for d in group if d is not None]
        assert r.keep_id == (min(ids) if ids else None) and r.group_size == len(group)
        assert r.digest == hashlib.sha256(plain(r.doc["text"]).encode()).hexdigest()
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 2, 3, 4, 9]


def test_different_texts_under_one_digest_stay_apart(spark):
    docs = spark.createDataFrame([(1, "aa", ""), (2, "bb", ""), (3, "bb", ""), (4, "ccc", "")], SCHEMA)
    marked = mark_copies(docs, digest=lambda body: F.length(body).cast("string")).collect()
    assert {(r.doc["doc_id"], r.keep_id, r.group_size, r.kept) for r in marked} == {
        (1, 1, 1, True), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 1, True)}


def test_state_lasts_between_runs(spark, tmp_path):
    schema = "doc_id long, digest string, locator long"
    arrivals, state = str(tmp_path / "arrivals"), str(tmp_path / "state")
    for day in ([(8, "p", 0), (9, "q", 1)], [(3, "p", 2), (10, "q", 3), (11, "r", 4)]):
        days = spark.createDataFrame(day, schema)
        days.write.mode("append").parquet(arrivals)
        first = remember_first(spark, arrivals, days.schema, state)
    assert {tuple(r) for r in first.collect()} == {("p", 3, 2, 2), ("q", 9, 1, 2), ("r", 11, 4, 1)}


def test_no_documents(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_rows_take_less_room_than_the_input(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    texts = [(i, " ".join(rng.choices(words, k=400)), None) for i in range(1500)]
    spark.createDataFrame(texts, SCHEMA).coalesce(1).write.option("compression", "snappy").parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(exact, "fresh_dir", lambda spark, name: f"{tmp_path}/work")
    assert mark_copies(spark.read.parquet(f"{tmp_path}/docs")).where("kept").count() == 1500

    def stored(name: str) -> int:
        return sum(part.stat().st_size for part in (tmp_path / name).rglob("*.parquet"))
    assert stored("work/rows") + stored("work/marked") < 1.7 * stored("docs")
