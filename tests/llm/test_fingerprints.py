"""Fingerprints: exact on short texts, close on long ones, mergeable."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartflow.llm.fingerprints import containment, distinct_runs, fingerprints, merged, merged_fingerprints, resemblance


def runs(words: list[str]) -> set:
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_against_full_sets(spark):
    rng, rows = random.Random(5), []
    for i in range(60):
        base = [str(rng.randrange(10 ** 6)) for _ in range(rng.choice([0, 3, 40, 3000]))]
        cut = rng.randint(0, len(base))
        rows.append((i, " ".join(base), " ".join(base[:cut] + [str(rng.randrange(10 ** 6)) for _ in range(rng.randint(0, 900))]), "x"))
    found = fingerprints(spark.createDataFrame(rows, "doc_id long, text string, other string, doc string"), ["text", "other"])
    a, b = F.col("text"), F.col("other")
    for r in found.select("doc.doc_id", resemblance(a, b).alias("alike"), containment(a, b).alias("within"),
                          distinct_runs(a).alias("count"), distinct_runs(merged(a, b)).alias("together")).collect():
        one, two = (runs(rows[r.doc_id][i].split()) for i in (1, 2))
        exact = len(one | two) < 256
        alike = len(one & two) / len(one | two) if one | two else 1
        assert abs(r.alike - alike) <= (0 if exact else 0.15)
        if one and r.within is not None:
            assert abs(r.within - len(one & two) / len(one)) <= (0 if exact else 0.25)
        for estimate, true in ((r["count"], len(one)), (r.together, len(one | two))):
            assert estimate == true if true < 256 else abs(estimate / true - 1) < 0.3


def test_parts_merge_to_the_whole(spark):
    rng = random.Random(6)
    words = [str(rng.randrange(10 ** 6)) for _ in range(4000)]
    # Parts overlap by four words, so they have the runs of the whole.
    parts = [("a", " ".join(words[i:i + 104])) for i in range(0, 4000, 100)] + [("a", None), ("b", ""), (None, "one two")]
    found = {r.part: r.fingerprint for r in merged_fingerprints(
        fingerprints(spark.createDataFrame(parts, "part string, text string")).select("doc.part", "text"), ["part"]).collect()}
    whole = fingerprints(spark.createDataFrame([(" ".join(words),), ("ONE\ntwo",)], "text string")).collect()
    assert found == {"a": whole[0].text, "b": [], None: whole[1].text}
    assert len(found["a"]) == 256 and len(found[None]) == 1


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, " \n"), (3, "x " * 200_000), (3, "x " * 200_000)], "text long, body string")
    found = fingerprints(docs, ["body"]).collect()
    assert [(r.doc.text, len(r.body)) for r in found] == [(1, 0), (2, 0), (3, 1), (3, 1)]
    assert fingerprints(docs.limit(0), ["body"]).count() == 0
