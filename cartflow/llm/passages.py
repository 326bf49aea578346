"""Passages that recur across documents, found by chains of shared seeds."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartflow.llm.shingles import windows, word_hashes
from cartflow.session import fresh_dir

#: A seed is a run of SEED words; of every SPREAD runs in a row at least one is
#: chosen, by smallest hash and so alike in all documents.
SEED = 8
SPREAD = 16
#: Words around a seed that travel with it.  With one word changed, the part of
#: a passage without a shared seed is no longer than this.
REACH = 2 * (SEED + SPREAD)
#: Where texts differ, at most this many words are skipped, up to the next EQUAL
#: words that they share.
SKIP = 8
EQUAL = 3
#: What a word skipped in either text costs, in matched words.
GAP = 0.25
#: Matched words make up this share of a passage at least.
ALIKE = 0.5


def seeds(words: np.ndarray) -> np.ndarray:
    """Places of the chosen runs, ascending."""
    runs = windows(words, SEED)
    if len(runs) <= SPREAD:
        return np.array([int(np.argmin(runs))]) if len(runs) else np.array([], np.int64)
    near = np.lib.stride_tricks.sliding_window_view(runs, SPREAD)
    return np.unique(np.concatenate([
        near[i:i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(near))) for i in range(0, len(near), 65536)]))


def numbered(runs: np.ndarray) -> np.ndarray:
    """How many equal runs come before each, so that texts that repeat
    themselves match in order."""
    order = np.argsort(runs, kind="stable")
    first = np.flatnonzero(np.diff(runs[order], prepend=runs[order][:1] + np.uint64(1)))
    number = np.zeros(len(runs), dtype=np.int32)
    number[order] = np.arange(len(runs)) - np.repeat(first, np.diff(first, append=len(runs)))
    return number


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc, version, seed, number, place) from rows of (doc, version, body)."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            found, numbers, places = [], [], []
            for body in part.column(2):
                words = word_hashes(body.as_buffer().to_pybytes())
                places.append(seeds(words))
                found.append(windows(words, SEED)[places[-1]])
                numbers.append(numbered(found[-1]))
            row = pa.array(np.repeat(np.arange(part.num_rows), [len(at) for at in places]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(row), part.column(1).take(row), pa.array(np.concatenate(found).view(np.int64)),
                 pa.array(np.concatenate(numbers)), pa.array(np.concatenate(places).astype(np.int32))],
                ["doc", "version", "seed", "number", "place"])


HITS = pa.schema([("doc", pa.int64()), ("low", pa.int64()), ("seed", pa.int64()), ("number", pa.int32()),
                  ("place", pa.int32()), ("before", pa.binary()), ("follow", pa.binary())])


def _words_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give shared seeds the words around them, as 16-bit hashes.

    ``follow`` starts with the seed; ``before`` starts with the word next to it
    and goes backwards.  The first document with a seed keeps all words within
    reach.  Others keep those up to the next seed that they share with the same
    document, and nothing before a seed that follows such a one.
    """
    out: list[tuple] = []

    def rows() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), HITS)], schema=HITS)
        out.clear()
        return made

    for batch in batches:
        for doc, body, hits in zip(batch.column(0), batch.column(1), batch.column(2)):
            doc, short = doc.as_py(), (word_hashes(body.as_buffer().to_pybytes()) >> np.uint64(48)).astype(np.uint16)
            ahead, behind = short.tobytes(), short[::-1].tobytes()
            places, found, numbers, lows = (hits.values.field(i).to_pylist() for i in range(4))
            ends, following = [0] * len(places), {}
            for i in range(len(places) - 1, -1, -1):
                ends[i] = min(following.get(lows[i], len(short)), places[i] + SEED + REACH)
                following[lows[i]] = places[i]
            passed: dict[int, int] = {}
            for place, seed, number, low, end in zip(places, found, numbers, lows, ends):
                if low == doc:
                    end = place + SEED + REACH
                reach = REACH if low == doc or place - passed.get(low, -REACH - 1) > REACH else 0
                passed[low] = place
                back = 2 * (len(short) - place)
                out.append((doc, low, seed, number, place, behind[back:back + 2 * reach], ahead[2 * place:2 * end]))
                if len(out) >= 50_000:
                    yield rows()
    if out:
        yield rows()


def common_start(a: bytes, b: bytes) -> tuple[int, int, int]:
    """Words that two runs share from their starts on, and how far they reach in each."""
    if b.startswith(a):
        return (len(a) // 2,) * 3
    x, y = memoryview(a).cast("H").tolist(), memoryview(b).cast("H").tolist()
    i = j = words = 0
    while True:
        while i < len(x) and j < len(y) and x[i] == y[j]:
            i, j, words = i + 1, j + 1, words + 1
        for skipped in range(1, SKIP + 1):
            again = next((k for k in range(skipped + 1) if i + k + EQUAL <= len(x)
                          and x[i + k:i + k + EQUAL] == y[j + skipped - k:j + skipped - k + EQUAL]), None)
            if again is not None:
                i, j = i + again, j + skipped - again
                break
        else:
            return words, i, j


def chains(matches: list[tuple[int, int, int]]) -> list[list[int]]:
    """Chains of matches (place, other place, words) that ascend in both texts.

    A chain scores its words less ``GAP`` for each place passed in either
    text.  A Fenwick tree over the other text's places holds the best score so
    far, so each match finds its best predecessor in logarithmic time.  The
    best chain comes first; a match belongs to one chain.
    """
    rank = {q: i + 1 for i, q in enumerate(sorted({q for _, q, _ in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(matches), [-1] * len(matches)
    for i, (p, q, words) in enumerate(matches):
        best, k = (float("-inf"), -1), rank[q] - 1
        while k > 0:
            if tree[k][1] >= 0:
                best = max(best, tree[k])
            k &= k - 1
        reached = best[0] - GAP * (p + q)
        score[i], before[i] = (words + reached, best[1]) if reached > 0 else (words, -1)
        # A place behind this match's words costs nothing up to there.
        entry, k = (score[i] + GAP * (p + q + 2 * words), i), rank[q]
        while k < len(tree):
            if tree[k][1] < 0 or tree[k] < entry:
                tree[k] = entry
            k += k & -k
    used, found = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def dense_parts(chain: list[int], own: list[tuple[int, int, int]], least: int) -> Iterator[tuple[int, int, int, int]]:
    """Stretches (start, end, matched words, other start) of a chain in which
    enough words match.

    A chain through two texts that differ in most places may still hold a long
    equal passage, so a chain with too few matched words is cut at its wide gaps
    and its parts are looked at on their own.  Parts need ``least`` matched words.
    """
    waiting = [chain]
    while waiting:
        part = waiting.pop()
        first, last = own[part[0]], own[part[-1]]
        words, end = sum(own[i][2] for i in part), last[0] + last[2]
        if words >= ALIKE * max(end - first[0], last[1] + last[2] - first[1]):
            if part is chain or words >= least:
                yield first[0], end, words, first[1]
        elif len(part) > 1:
            gaps = [max(own[b][0] - own[a][0], own[b][1] - own[a][1]) - own[a][2] for a, b in zip(part, part[1:])]
            cuts = [i + 1 for i, gap in enumerate(gaps) if 2 * gap >= max(gaps)]
            waiting += [part[a:b] for a, b in zip([0, *cuts], [*cuts, len(part)])]


def dense_runs(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """Joined stretches (start, end, matched words, ...), cut at wide gaps until
    enough words match; with each part its matched words and end."""
    waiting = [pieces]
    while waiting:
        part = waiting.pop()
        words, end, gaps = part[0][2], part[0][1], []
        for piece in part[1:]:
            gaps.append(piece[0] - end)
            words += max(0, min(piece[2], piece[1] - end))
            end = max(end, piece[1])
        widest = max(gaps, default=0)
        if widest <= 0 or words >= ALIKE * (end - part[0][0]):
            yield words, end, part
        else:
            cuts = [i + 1 for i, gap in enumerate(gaps) if 2 * gap >= widest]
            waiting += [part[a:b] for a, b in zip([0, *cuts], [*cuts, len(part)])]


def _passages(least: int):
    def spans(links: Iterator[tuple]) -> Iterator[tuple]:
        """Stretches of one document that chains with other documents cover."""
        for other, group in groupby(links, key=lambda link: link[1]):
            own, before = [], {}
            for _, _, p, q, follow, other_follow, *sides in group:
                own.append((p, q, common_start(follow, other_follow)[0]))
                before[p, q] = sides
            for chain in chains(own):
                for start, end, words, place in dense_parts(chain, own, 1):
                    more, back, other_back = common_start(*before[start, place])
                    yield start - back, end, words + more, other, place - other_back

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(RESULT.names, row)) for row in out], schema=RESULT)

        for doc, links in groupby(rows, key=lambda row: row[0]):
            # Stretches with less than a seed between them are one passage, also
            # if each was first seen in a document of its own.  Only then must
            # they be long enough.
            joined: list[list[tuple]] = []
            reached = 0
            for piece in sorted(spans(links)):
                if joined and piece[0] < reached + SEED:
                    joined[-1].append(piece)
                    reached = max(reached, piece[1])
                else:
                    joined.append([piece])
                    reached = piece[1]
            for words, end, part in (run for pieces in joined for run in dense_runs(pieces)):
                if words >= least:
                    most = max(part, key=lambda piece: piece[2])
                    out.append((doc, part[0][0], end, words, most[3], most[4]))
            if len(out) >= 10_000:
                yield batch()
                out.clear()
        if out:
            yield batch()
    return search


RESULT = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                    ("matched_words", pa.int64()), ("other_id", pa.int64()), ("other_first_word", pa.int64())])


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words or more that an earlier document has.

    Returns a row per passage: ``doc_id``, its words ``first_word`` up to
    ``end_word``, how many of them match, and the document ``other_id`` that
    has most of it, from ``other_first_word``.  The earlier document (smaller
    id) is not reported itself, so cutting all passages leaves one copy.  Some
    words may differ, be missing or added: a tenth of ``min_words`` need not
    match.  Parts of a passage may first stand in different texts.

    Ids are whole numbers.  Rows without an id or a text have no passages;
    rows that repeat an id are one document.

    Every occurrence of a seed is joined with one occurrence in the first
    document that has it, so a passage that a third of all documents share costs one row for
    each of them.  The words around shared seeds travel along as 16-bit hashes,
    so passages are followed to their true ends on both sides.
    """
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    # The version tells apart the texts of rows that repeat an id.
    bodies = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("body")).where(
        "doc is not null and body is not null").select("doc", F.xxhash64("body").alias("version"), "body")
    found = stored(bodies.mapInArrow(_find_seeds, "doc long, version long, seed long, number int, place int"), "seeds")
    shared = stored(found.groupBy("seed").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where(
        "low < high").select("seed", "low"), "shared")
    by_text = found.join(shared, "seed").groupBy("doc", "version").agg(
        F.array_sort(F.collect_set(F.struct("place", "seed", "number", "low"))).alias("hits"))
    hits = stored(bodies.join(by_text, ["doc", "version"]).select("doc", "body", "hits").mapInArrow(
        _words_around, "doc long, low long, seed long, number int, place int, before binary, follow binary"), "hits")
    first = stored(hits.where("doc = low").groupBy("seed", "number").agg(
        F.min(F.struct("place", "before", "follow")).alias("first")).select("seed", "number", "first.*").toDF(
        "seed", "number", "other_place", "other_before", "other_follow"), "first")
    # Occurrences beyond those of the first document match its last one.  Stored,
    # so that the join can split a seed that very many occurrences have.
    last = stored(first.groupBy("seed").agg(F.max("number").alias("last")), "last")
    later = hits.where("doc != low")
    later = later.where("number = 0").unionByName(later.where("number > 0").join(last, "seed").withColumn(
        "number", F.least("number", "last")).drop("last"))
    # Of the first document's words, only those that can match go on.
    links = later.join(first, ["seed", "number"]).select(
        "doc", F.col("low").alias("other"), "place", "other_place", "follow",
        F.expr(f"substring(other_follow, 1, length(follow) + {2 * SKIP})").alias("other_follow"), "before",
        F.expr("if(length(before) = 0, before, other_before)").alias("other_before"))
    return links.repartition("doc").sortWithinPartitions("doc", "other", "place").mapInArrow(
        _passages(min_words - min_words // 10), "doc_id long, first_word long, end_word long, matched_words long, "
        "other_id long, other_first_word long")
