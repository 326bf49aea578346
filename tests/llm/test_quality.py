"""Quality rules against a plain-Python reading of the same definitions."""

from __future__ import annotations

import re
from collections import Counter

from cartflow.llm.quality import Rule, keep_good, score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_plain_reading(spark):
    varied = " ".join(f"word{i} of the" for i in range(40))
    texts = [None, "", " \t\n\x0b ", "one", "a b c a b c", "x y\nx y\n\n \nx  y\n", "é ü # * |<>",
             "한국 \U0001f600 end", varied, varied + "\n" + varied, "long " * 3000,
             " ".join(f"w{i % 977}" for i in range(20000))]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, doc string")
    rows = {r.doc["doc_id"]: r for r in score_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(text), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_verdicts_and_columns(spark):
    clean = " ".join(f"the road{i} of town{i} is" for i in range(30))
    noisy = " ".join(w + "###" for w in clean.split())
    docs = spark.createDataFrame([(1, clean, "a"), (1, clean, "a"), (2, noisy, "b"), (3, None, None)],
                                 "doc_id long, text string, kept string")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(1, clean, "a")] * 2
    broken = {r.doc["doc_id"]: r.broken_rules for r in score_quality(docs).collect()}
    assert "symbols" in broken[2] and broken[1] == []
    strict = (Rule("few_words", "n_words", at_least=10_000),)
    assert keep_good(docs, rules=strict).count() == 0
    assert keep_good(docs.limit(0)).count() == 0


def test_texts_with_hardly_any_stop_words_fail(spark):
    terms = " ".join(f"term{i}" for i in range(96))
    docs = spark.createDataFrame([(1, terms + " the of the"), (2, terms + " The OF"), (3, terms)], "doc_id long, text string")
    found = {r.doc["doc_id"]: (r.n_stop_words, r.broken_rules) for r in score_quality(docs).collect()}
    assert found == {1: (3, []), 2: (2, ["stop_words"]), 3: (0, ["stop_words"])}
