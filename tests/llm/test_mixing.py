"""Source mix: targets by refilling, whole copies, closeness, repeatability."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartflow.llm.mixing import mix_sources, mixed_documents


def in_turn():
    return (F.col("position") - 1) % 3 + 1


def plain_targets(sizes: dict, most: int = 3) -> dict:
    """Share by weight; cap, and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        total = sum(weights[s] for s in free)
        target |= {s: left * weights[s] / total for s in free}
        above = [s for s in free if target[s] > most * sizes[s]]
        if not above:
            return target
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
            full.add(s)


def test_targets_and_taken_words(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        source = rng.choice([None, "b", "a", "é", "Z"] + ["hot"] * 5 + (["tiny"] if i % 40 == 0 else []))
        rows.append((i, source, "w " * rng.choice([0, 3, 50, 200]), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    mix = mix_sources(docs, in_turn())
    taken = mix.select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()
    assert sorted(r.doc_id for r in taken) == list(range(3000))
    sizes = {}
    for r in taken:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    target = plain_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in taken if r.source == source]
        assert own[0].source_size == size and own[0].target == pytest.approx(target[source])
        assert abs(sum(r.size * r.copies for r in own) - target[source]) <= 100  # half of the longest
        assert {r.copies for r in own if r.size} <= {int(target[source] / size), int(target[source] / size) + 1, 3}
    assert max(r.copies for r in taken) <= 3
    again = mix_sources(docs.repartition(3), in_turn()).select("doc.doc_id", "copies")
    assert {tuple(r) for r in again.collect()} == {(r.doc_id, r.copies) for r in taken}
    out = mixed_documents(docs, in_turn())
    assert out.columns == docs.columns and out.count() == sum(r.copies for r in taken)


def test_higher_odds_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                    F.when(F.col("id") < 2000, "a b").otherwise("c d").alias("text"),
                                    F.when(F.col("id") < 2000, 5.0).otherwise(1.0).alias("liked"))
    other = spark.range(4000, 8000).select(F.col("id").alias("doc_id"), F.lit("t").alias("source"),
                                           F.lit("e f").alias("text"), F.lit(1.0).alias("liked"))
    mix = mix_sources(docs.union(other), F.when(F.col("source") == "s", 1).otherwise(3), odds=F.col("liked"))
    drawn = dict(mix.where("doc.source = 's'").groupBy("doc.liked").agg(F.sum("copies")).collect())
    assert sum(drawn.values()) == 2000 and drawn[5.0] > 1.5 * drawn[1.0]


def test_long_documents_are_passed_over(spark):
    # Half of the words are in long documents; short ones reach the target closely.
    rows = [(i, "s", "w " * (4000 if i % 100 == 0 else 40)) for i in range(1000)] + [(5000, "t", "w " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for seed in (1, 2, 3):
        mix = mix_sources(docs, F.when(F.col("source") == "s", 2).otherwise(3), seed=seed).where("doc.source = 's'")
        target, taken = mix.agg(F.first("target"), F.sum(F.col("size") * F.col("copies"))).first()
        assert abs(taken - target) <= 20


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema), in_turn()).count() == 0
    blank = mix_sources(spark.createDataFrame([(1, "a", None), (None, None, " ")], schema), in_turn()).collect()
    assert [(r.size, r.copies, r.target) for r in blank] == [(0, 0, 0.0)] * 2
    twice = spark.createDataFrame([(1, "a", "b c")] * 4 + [(None, "a", None)], schema)
    assert sum(r.copies * r.size for r in mix_sources(twice, in_turn()).collect()) == 8
