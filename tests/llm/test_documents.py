"""Near-duplicates, repeated passages, languages and the whole pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cartflow.llm import near
from cartflow.llm.byte_bpe import decode_ids
from cartflow.llm.language import identify, train_filters
from cartflow.llm.near import drop_near_duplicates, near_duplicates
from cartflow.llm.passages import dense_parts, repeated_passages
from cartflow.operators.components import connected_components

SCHEMA = "doc_id long, text string, size string"


def prose(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(count)]


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for place in rng.sample(range(len(out)), edits):
        out[place] = "changed"
    return out


def runs(words: list[str], length: int) -> set:
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = random.Random(11)
    texts: list[list[str]] = [[], [], ["one"], ["ONE"], ["one", "two"]]
    for _ in range(12):
        base = prose(rng, rng.randint(60, 300))
        texts += [base, base, *(edited(rng, base, rng.randint(1, 8)) for _ in range(6))]
    rng.shuffle(texts)
    sets = [runs([w.lower() for w in t], 3) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    docs = spark.createDataFrame([(i, " ".join(t) or None, "s") for i, t in enumerate(texts)], SCHEMA)
    found = near_duplicates(docs, words=3, percent=85).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), root(i), root(i) == i) for i, s in enumerate(sets)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and 14 <= kept.count() < len(texts)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_without_a_common_original(spark):
    # Pairs of close copies, all cut from one text that none of them is close to.
    rng = random.Random(3)
    base, texts = prose(rng, 400), []
    for i in range(60):
        one = list(base)
        for place in rng.sample(range(400), 14):
            one[place] = f"own{i}"
        texts += [one, edited(rng, one, 8)]
    docs = spark.createDataFrame([(i, " ".join(t), "s") for i, t in enumerate(texts)], SCHEMA)
    found = near_duplicates(docs, words=3, percent=85).collect()
    sets = [runs(t, 3) for t in texts]
    close = [(i, j) for i in range(120) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    assert len(close) >= 50 and all(i == j + 1 for i, j in close)
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(120)} | dict(close)


def test_a_large_family_takes_few_comparisons(spark, tmp_path, monkeypatch):
    # Ten branches of one text, each with copies of its own; branches are far apart.
    rng = random.Random(8)
    base, branches = prose(rng, 300), []
    for i in range(10):
        branches.append(list(base))
        for place in rng.sample(range(300), 30):
            branches[-1][place] = f"own{i}"
    monkeypatch.setattr(near, "fresh_dir", lambda spark, name: f"{tmp_path}/work")
    texts = [(i, " ".join(edited(rng, branches[i % 10], rng.randint(1, 5))), "s") for i in range(800)]
    found = near_duplicates(spark.createDataFrame(texts, SCHEMA), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 10 for i in range(800)}
    assert spark.read.parquet(*map(str, (tmp_path / "work").glob("pairs-*"))).count() < 12 * 800


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select((F.col("id") + 1).alias("a"), F.col("id").alias("b")).union(
        spark.createDataFrame([(900, 905), (905, 901)], "a long, b long"))
    found = dict(connected_components(edges).collect())
    assert found == dict.fromkeys(range(301), 0) | dict.fromkeys((900, 901, 905), 900)


def test_passages_are_found_where_they_stand(spark):
    rng = random.Random(2)
    shared, rows, places = prose(rng, 120), [], {}
    for i in range(60):
        before, after = prose(rng, rng.randint(0, 90)), prose(rng, rng.randint(0, 90))
        middle = [] if i % 3 == 0 else edited(rng, shared, 1) if i % 3 == 1 else shared
        places[i] = (len(before), len(before) + len(middle))
        rows.append((i, " ".join(before + middle + after), "s"))
    rows += [(100, None, "s"), (None, " ".join(shared), "s"), (101, "la " * 5000, "s"), (102, "la " * 5000, "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {i for i in range(2, 60) if i % 3} | {102}
    for i in set(found) - {102}:
        assert places[i][0] <= found[i].first_word < found[i].end_word - 50 <= places[i][1] - 50
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passage_whose_parts_are_first_seen_in_several_texts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 60, 3):
        start, middle, end = prose(rng, 32), prose(rng, 12), prose(rng, 32)
        rows += [(i, " ".join(start + prose(rng, 70) + end), "s"),
                 *((i + k, " ".join(prose(rng, 60) + start + middle + end + prose(rng, 60)), "s") for k in (1, 2))]
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).where("doc_id % 3 = 2").collect()
    assert sorted(r.doc_id for r in found) == list(range(2, 60, 3))
    assert all((r.first_word, r.end_word) == (60, 136) for r in found)


def test_every_copy_within_a_document_is_found(spark):
    rng = random.Random(9)
    shared = prose(rng, 80)
    docs = spark.createDataFrame([
        (1, " ".join(prose(rng, 50) + shared), "s"),
        (2, " ".join(shared + prose(rng, 100) + shared + prose(rng, 100) + shared), "s")], SCHEMA)
    found = sorted((r.first_word, r.end_word) for r in repeated_passages(docs).where("doc_id = 2").collect())
    assert found == [(0, 80), (180, 260), (360, 440)]


def test_passages_with_a_changed_word_at_any_place(spark):
    rng = random.Random(14)
    rows, expected = [], set()
    for place in range(50):
        for size in (50, 40):
            passage = prose(rng, size)
            changed = passage[:place] + ["changed"] + passage[place + 1:] if place < size else passage
            first = len(rows)
            rows += [(first, " ".join(prose(rng, 70) + passage + prose(rng, place)), "s"),
                     (first + 1, " ".join(prose(rng, place) + changed + prose(rng, 70)), "s")]
            if size == 50:
                expected.add((first + 1, first))
    found = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.other_id) for r in found} == expected and len(found) == 50
    assert all(r.matched_words >= 47 for r in found)


def test_passages_equal_those_of_all_runs_of_words(spark):
    # Texts put together from a few equal stretches, so that many repeat at odd places.
    rng = random.Random(15)
    stretches = [prose(rng, rng.choice([20, 30, 60, 90])) for _ in range(25)]
    texts = [[w for _ in range(rng.randint(1, 4)) for w in (rng.choice(stretches) if rng.random() < 0.4 else prose(rng, 40))]
             for _ in range(120)]
    seen, expected = set(), set()
    for i, words in enumerate(texts):
        own = runs(words, 50) if len(words) >= 50 else set()
        if own & seen:
            expected.add(i)
        seen |= own
    docs = spark.createDataFrame([(i, " ".join(words), "s") for i, words in enumerate(texts)], SCHEMA)
    found = repeated_passages(docs).collect()
    assert expected <= {r.doc_id for r in found}
    # Whatever else is found consists of parts that earlier texts have.
    for r in found:
        before = set().union(*(runs(words, 8) for words in texts[:r.doc_id]))
        own = texts[r.doc_id][r.first_word:r.end_word]
        assert len(own) >= 45 and sum(run in before for run in runs(own, 8)) >= len(own) / 2


def test_passages_with_clashing_columns_and_repeated_ids(spark):
    shared = prose(random.Random(16), 60)
    docs = spark.createDataFrame([(1, " ".join(shared), 0, 0, 0), (2, " ".join(shared), 0, 0, 0), (2, " ".join(shared), 0, 0, 0),
                                  (2, "", 0, 0, 0), (3, None, 0, 0, 0)], "doc_id long, text string, seed int, doc int, low int")
    assert {(r.doc_id, r.first_word, r.end_word, r.other_id) for r in repeated_passages(docs).collect()} == {(2, 0, 60, 1)}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    parts = {"xa": ["sch", "ung", "ein", "der", "ß"], "xb": ["tion", "eau", "que", "les", "é"], "xc": ["한", "국", "말", "글", "은"]}
    rows = [(i, " ".join("".join(rng.choices(parts[name], k=3)) for _ in range(30)), name)
            for i, name in enumerate(rng.choices(list(parts), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = train_filters(docs.where("doc_id % 4 != 2"))
    found = identify(docs.where("doc_id % 4 = 2"), filters).collect()
    assert all(r.language == r.doc["lang"] and 0 < r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, "xa"), (2, "", "xa"), (3, "12 -- !", "xa"), (4, "é", None)],
                                "doc_id long, text string, lang string")
    assert [r.language for r in identify(odd, filters).orderBy("doc.doc_id").collect()][:3] == ["und"] * 3
    assert {r.language for r in identify(odd, train_filters(docs.limit(0))).collect()} == {"und"}


def test_more_languages_than_bits_in_a_number(spark):
    # Made-up languages, each with six syllables of its own.
    rng = random.Random(12)
    syllables = {f"l{k:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(6)] for k in range(70)}
    rows = [(i, " ".join("".join(rng.choices(syllables[name], k=2)) for _ in range(40)), name)
            for i, name in enumerate([*syllables] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(docs.where("doc_id >= 700"), train_filters(docs.where("doc_id < 700"))).collect()
    assert len(found) == 140 and all(r.language == r.doc["lang"] for r in found)


def test_pipeline_keeps_clean_documents(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, sf0001)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.6 * sizes[0]


def test_last_stages_mix_and_encode_whole_documents(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(17)
    docs = spark.createDataFrame([(i, " ".join(prose(rng, 30)), "abc"[i % 7 // 3]) for i in range(210)], "doc_id long, text string, source string")
    (_, mix), (_, encode) = pipeline.STAGES[3:]
    mixed = mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.exceptAll(mixed.distinct()).count() > 0
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # Weights 1, 2 and 3; the last source stops at three times its size.
    assert taken == {"a": 40, "b": 80, "c": 90}
    texts = {r.doc_id: r.text for r in docs.collect()}
    back = decode_ids(encode(spark, mixed, "").select("doc_id", "ids")).collect()
    assert len(back) == 210 and all(bytes(r.decoded).decode() == texts[r.doc_id] for r in back)
    assert encode(spark, mix(spark, docs.limit(0), ""), "").count() == 0


def test_passage_in_a_text_edited_everywhere_else():
    # Matches of 3 words every 10 places, and 60 equal words among them.
    own = [(p, p + 5, 3) for p in range(0, 1000, 10)] + [(1000, 1005, 60)] + [(p, p + 5, 3) for p in range(1070, 2000, 10)]
    assert list(dense_parts(list(range(len(own))), own, 35)) == [(1000, 1060, 60, 1005)]
