"""Near-duplicate documents by MinHash with tensored banding."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from cartflow.llm.shingles import factors, shingle_set
from cartflow.llm.text import text_or_empty
from cartflow.operators.components import connected_components
from cartflow.session import fresh_dir

#: Two collections of bands; a table's key is one band of each, so 2 * 8 bands
#: of 2 minimum hashes serve 64 tables of 4.  Texts of similarity 0.85 meet in
#: at least one table with probability 0.9999, of 0.8 with 0.9994.
BANDS = 8
HASHES = 2
_FACTORS = factors(2 * BANDS * HASHES, 3)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The hashes of both collections' bands, one collection after the other."""
    low = np.full(len(_FACTORS), ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[start:start + 4096, None] * _FACTORS).min(axis=0))
    return (low.reshape(-1, HASHES) * factors(HASHES, 4)).sum(axis=1, dtype=np.uint64)


def _signatures(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, rows = [], [], []
            for body in batch.column(1):
                found = shingle_set(body.as_buffer().to_pybytes(), length)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                rows.append(bands(found))
            flat = np.concatenate(rows).view(np.int64) if rows else np.array([], np.int64)
            ends = np.arange(0, len(flat) + 1, 2 * BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["row", "size", "digest", "bands"])
    return sign


def _confirm(length: int, percent: int):
    """Pairs (a, b, their texts) whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.array([], np.uint64)
        for batch in batches:
            alike = []
            for b, own, text in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if b != last:
                    last, other = b, shingle_set(text.as_buffer().to_pybytes(), length)
                mine = shingle_set(own.as_buffer().to_pybytes(), length)
                common = len(np.intersect1d(mine, other, assume_unique=True))
                alike.append(100 * common >= percent * (len(mine) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return confirm


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                    percent: int = 80, leaders: int = 2) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its class) and ``kept`` (true for the
    row that has it).  Documents are linked if their sets of ``words``-word runs
    overlap by at least ``percent`` percent of their union, and a class is all
    that links reach.  Texts without words are linked with nothing; null ids
    come last and form classes like others.  Rows that repeat an id and a text
    are kept or dropped together.

    Documents with equal sets are merged first.  Then those that share a
    table's key are candidates.  A table's bucket may hold any number of them,
    so each document is first compared with the bucket's leader: the one with the
    most company in all tables, as the original of many edited copies has.  Most
    of a document's buckets have the same one.  Documents of a bucket that are not
    in one class yet meet the next, up to ``leaders`` of them.  Those still apart are then joined on the
    rarest of what sets them apart from one of them, which misses no pair of the
    bucket that is similar enough.  Every link is confirmed on the full sets.
    """
    return _classes(docs, text, doc_id, words, percent, leaders).select(
        F.col("row.id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.col("class.id").alias("component_id"), (F.col("row") == F.col("class")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The documents that :func:`near_duplicates` keeps, with their own columns."""
    dropped = _classes(docs, text, doc_id, words, percent, 2).where("row != class").select("row").distinct()
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), _row(doc_id, text).alias("row"))
    return whole.join(dropped, "row", "left_anti").select("doc.*")


def _row(doc_id: str, text: str) -> Column:
    """Order of rows: by id, null ids last, then by text."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"),
                    F.xxhash64(text_or_empty(F.col(text))).alias("text"))


def _deviations(length: int, percent: int):
    """How each text's shingle set differs from that of its pivot."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, np.array([], np.uint64)
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            sizes, differing = [], []
            for pivot, own, text in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if pivot != last:
                    last, other = pivot, shingle_set(text.as_buffer().to_pybytes(), length)
                mine = shingle_set(own.as_buffer().to_pybytes(), length)
                apart = np.setxor1d(mine, other, assume_unique=True)
                common = (len(mine) + len(other) - len(apart)) // 2
                sizes.append((len(mine), len(other), 100 * common < percent * (common + len(apart))))
                differing.append(apart)
            ends = np.cumsum([0, *map(len, differing)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([s[i] for s in sizes], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.bool_()))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *differing]).view(np.int64)))],
                ["row", "pivot", "size", "pivot_size", "far", "differing"])
    return compare


def _close_pairs(untried: DataFrame, texts: DataFrame, words: int, percent: int, stored) -> DataFrame:
    """All pairs (a, b) of rows that share a key, are of different classes and can be similar enough.

    Sets of one key are compared by how they differ from a pivot, the member with
    the most company.  Let b be the share of two sets' summed sizes that similar
    ones may differ by.  Of two similar sets that are not one class, one is far
    from the pivot, so it differs from it by more than its share.  The other then
    has over half of its differences in common with it: what an edited copy has of
    its own cannot bring the two together.  With differences ordered from rare to
    common, two sets with k in common share one among all but the last k - 1 of
    each.  Most of those are a text's own, so few pairs remain even in a large group.
    """
    chosen = untried.groupBy("key").agg(F.max(F.struct("company", F.xxhash64("row"), "row"))["row"].alias("pivot"))
    members = stored(untried.join(chosen, "key").select("row", "pivot", "class").distinct(), "members")
    held = members.join(texts.select("row", F.col("body").alias("own")), "row").join(
        texts.select(F.col("row").alias("pivot"), F.col("body").alias("other")), "pivot")
    kind = texts.schema["row"].dataType
    compared = stored(held.select("row", "pivot", "own", "other").mapInArrow(_deviations(words, percent), StructType([
        StructField("row", kind), StructField("pivot", kind), StructField("size", LongType()), StructField("pivot_size", LongType()),
        StructField("far", BooleanType()), StructField("differing", ArrayType(LongType()))])), "compared")

    single = compared.select("row", "pivot", F.explode("differing").alias("difference"))
    common = stored(single.groupBy("pivot", "difference").agg(F.count("*").alias("others")).where("others > 1"), "common")
    ordered = single.join(common, ["pivot", "difference"]).groupBy("row", "pivot").agg(
        F.array_sort(F.collect_list(F.struct("others", "difference"))).alias("shared"))
    # Differences that no other set has come first, and are not in `shared`.
    many, share = F.size("differing"), (100 - percent) / (100 + percent)
    own = many - F.size("shared")
    early = many - F.floor((many + share * (F.col("pivot_size") - F.col("size"))) / 2 - 1e-9) - own
    late = F.when(F.col("far"), many - F.greatest(
        F.lit(1), F.ceil(many - share * F.col("size") * (1 + 100 / percent) - 1e-9)) + 1 - own).otherwise(0)
    firsts = stored(ordered.join(compared, ["row", "pivot"]).join(members, ["row", "pivot"]).select(
        "row", "pivot", "class", "size", many.alias("many"), own.alias("own"), early.alias("early"), late.alias("late"),
        F.posexplode(F.slice("shared", F.lit(1), F.greatest(early, late, F.lit(0)).cast("int"))).alias("place", "at")).select(
        "pivot", F.col("at.difference").alias("difference"),
        F.struct("row", "class", "size", "many", (F.col("many") - F.col("own") - F.col("place")).alias("left")).alias("set"),
        (F.col("place") < F.col("early")).alias("early"), (F.col("place") < F.col("late")).alias("late")), "firsts")
    # The rarest difference in common leaves enough behind it for all that must be.
    needed = (F.col("x.many") + F.col("y.many") - share * (F.col("x.size") + F.col("y.size"))) / 2 - 1e-9
    pairs = firsts.where("early").withColumnRenamed("set", "x").drop("early", "late").join(
        firsts.where("late").withColumnRenamed("set", "y").drop("early", "late"), ["pivot", "difference"]).where(
        "x.class != y.class").where(F.least("x.left", "y.left") >= needed).select(
        F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b"))
    near_pivot = compared.where("not far and row != pivot").select(F.least("row", "pivot").alias("a"), F.greatest("row", "pivot").alias("b"))
    return pairs.union(near_pivot).distinct()


def _classes(docs: DataFrame, text: str, doc_id: str, words: int, percent: int, leaders: int) -> DataFrame:
    """``row``, ``size`` of its set and ``class``, the first row that links lead to."""
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    bodies = docs.select(_row(doc_id, text).alias("row"), text_or_empty(F.col(text)).alias("body"))
    signature = StructType([bodies.schema["row"], StructField("size", LongType()), StructField("digest", BinaryType()),
                            StructField("bands", ArrayType(LongType()))])
    signed = stored(bodies.mapInArrow(_signatures(words), signature), "signed")
    sets = stored(signed.where("size > 0").groupBy("digest").agg(
        F.min(F.struct("row", "size", "bands")).alias("first")).select("digest", "first.*"), "sets")

    # Company: with how many others a document shares each band.
    band = sets.select("row", "size", F.posexplode("bands").alias("place", "band"))
    shared = stored(band.groupBy("place", "band").agg(F.count("*").alias("others")).where("others > 1"), "shared")
    company = stored(band.join(shared, ["place", "band"]).groupBy("row", "size").agg(
        F.floor(F.log(1.05, F.sum("others"))).alias("company"),
        F.collect_list(F.struct("place", "band")).alias("bands")), "company")
    half = lambda low: F.filter("bands", lambda b: (b["place"] < BANDS) == F.lit(low))
    keyed = company.select("row", "size", "company", F.explode(half(True)).alias("u"), half(False).alias("vs")).select(
        "row", "size", "company", "u", F.explode("vs").alias("v")).select(
        F.xxhash64("u.place", "u.band", "v.place", "v.band").alias("key"), "row", "size", "company")
    crowded = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    buckets = stored(keyed.join(crowded, "key"), "buckets")
    texts = stored(bodies.join(buckets.select("row").distinct(), "row", "left_semi").dropDuplicates(["row"]), "texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"pairs-{name}")
        held = pairs.join(texts.select(F.col("row").alias("a"), F.col("body").alias("own")), "a").join(
            texts.select(F.col("row").alias("b"), F.col("body").alias("other")), "b").select("a", "b", "own", "other")
        return stored(held.mapInArrow(_confirm(words, percent), pairs.schema), f"links-{name}")

    links = classes = None
    untried = buckets.withColumn("class", F.col("row"))
    # Leaders join most of a large class at little cost; what they miss is
    # found by differences below.
    for turn in range(leaders):
        chosen = untried.groupBy("key").agg(F.max(F.struct("company", F.xxhash64("row"), "row", "size", "class")).alias("leader"))
        led = stored(untried.join(chosen, "key"), f"led-{turn}")
        # Sets whose sizes differ too much cannot be similar enough.
        pairs = led.where("class != leader.class").where(
            100 * F.least("size", "leader.size") >= percent * F.greatest("size", "leader.size")).select(
            F.col("row").alias("a"), F.col("leader.row").alias("b")).distinct()
        found = confirmed(pairs, str(turn))
        linked = not found.isEmpty()
        if linked:
            links = found if links is None else links.unionByName(found)
            classes = connected_components(links)
        # A leader has met its whole bucket.  What is left matters where it is
        # of more than one class.
        left = led.where("row != leader.row").drop("class", "leader")
        left = left.withColumn("class", F.col("row")) if classes is None else left.join(
            classes.withColumnRenamed("node", "row"), "row", "left").select(
            "key", "row", "size", "company", F.coalesce("component", "row").alias("class"))
        left = stored(left, f"left-{turn}")
        untried = left.join(left.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where(
            "low < high").select("key"), "key")
        if not linked:
            break
    untried = stored(untried, "untried")
    if not untried.isEmpty():
        found = confirmed(_close_pairs(untried, texts, words, percent, stored), "rest")
        if not found.isEmpty():
            classes = connected_components(found if links is None else links.unionByName(found))

    first = sets.select("digest", F.col("row").alias("node"))
    if classes is not None:
        first = first.join(classes, "node", "left").select("digest", F.coalesce("component", "node").alias("node"))
    return signed.select("row", "size", "digest").join(
        first.select(F.col("digest"), F.col("node").alias("found")), "digest", "left").select(
        "row", "size", F.when(F.col("size") > 0, F.col("found")).otherwise(F.col("row")).alias("class"))
