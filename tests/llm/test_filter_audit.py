"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from cartflow.llm.filter_audit import audit_filters, text_masks, with_repeats

ROWS = "doc_id long, part string, text string, good int, rows string, digest string"


def fails(text: str | None) -> dict[str, bool]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 5, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def test_counts_equal_filters_applied_in_turn(spark):
    rng = random.Random(4)
    pool = [None, "", "é" * 9, " x y", *(" ".join(rng.choices(["a", "b", "Ce", "d#", "ee", "f", "gg\t", "h\n"], k=rng.randint(1, 12)))
                                                 for _ in range(25))]
    rows = [(i, rng.choice(["s", "t", None]), rng.choice(pool), rng.choice([0, 1, None]), "x", "y") for i in range(300)]
    rows += [rows[0], rows[7], (None, "s", pool[9], 1, None, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, ROWS)
    judged = text_masks(docs, min_words=5).selectExpr("doc.doc_id", "doc.part", "doc.good", "digest", "mask")
    masks = with_repeats(judged, "doc_id", "digest", "mask", 16, ["good"], ["part"])
    found = {(r.part, r.filter_order, r.step): r[3:] for r in audit_filters(masks, "ABCDE", of_interest=["good"]).collect()}

    place = lambda i: (i is None, i or 0)
    first: dict = {}
    for i, _, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", place(i)), place(i))
    judged = [(part, fails(text) | {"E": first[text or ""] < place(i)}, good or 0) for i, part, text, good, *_ in rows]
    expected, by_filter = {}, {}
    for part in ("s", "t", None):
        own = [(f, good) for p, f, good in judged if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(f, good) for f, good in left if f[name]]
                left = [(f, good) for f, good in left if not f[name]]
                alone = sum(f[name] and sum(f.values()) == 1 for f, _ in own)
                expected[part, order, step] = (len(left), len(gone), sum(f[name] for f, _ in own) - len(gone), alone,
                                               sum(good for _, good in gone))
                by_filter[part, name] = by_filter.get((part, name), 0) + len(gone)
    assert found == {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_given_orders_and_empty_tables(spark):
    masks = spark.createDataFrame([("p", 3, 5), ("p", None, 2), ("q", 2, None)], "part string, mask int, rows long")
    found = audit_filters(masks, "XY", orders=["YX"]).orderBy("part", "step").collect()
    assert [tuple(r) for r in found] == [
        ("p", "YX", 1, 2, 5, 0, 0, 5), ("p", "YX", 2, 2, 0, 5, 0, 0), ("q", "YX", 1, 0, 0, 0, 0, 0), ("q", "YX", 2, 0, 0, 0, 0, 0)]
    assert audit_filters(masks.limit(0), "XY").count() == 0
    assert text_masks(spark.createDataFrame([], "text string, doc string")).count() == 0
