"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.llm.text import word_count
from cartflow.session import fresh_dir

#: Steps in which a source's documents are counted along their random order.
BINS = 1024


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def source_targets(sizes: DataFrame, weight: Column, most: int = 3) -> DataFrame:
    """``target`` words for each row (``source``, ``source_size``) of ``sizes``.

    The sources share the words of all by ``weight``, an expression that may
    read ``source`` and ``position`` (from 1 by code point, null last).  No
    target exceeds ``most`` times its source; the excess goes to the others by
    weight.  Sources are few, so one task orders them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("position", F.row_number().over(by_name)).withColumn(
        "weight", weight.cast("double"))
    # Sources reach their ceiling in order of size per weight: behind those
    # that have, `level` is what a weight of one gets.
    order = Window.orderBy(F.try_divide("source_size", "weight").asc_nulls_last(), "position")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ceiling = most * F.col("source_size")
    levels = weighed.withColumn("level", F.try_divide(
        F.sum("source_size").over(everything) - F.coalesce(F.sum(ceiling).over(before), F.lit(0)),
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    below = F.col("weight") * F.col("level") < ceiling
    level = F.coalesce(F.min(F.when(below, F.struct(F.try_divide("source_size", "weight"),
                                                    "position", "level")))
                       .over(everything)["level"], F.lit(0.0))
    return levels.withColumn("shared", level).select(
        "source", "source_size", "position",
        F.least(ceiling.cast("double"), F.col("weight") * F.col("shared")).alias("target"))


def _drawn(place: Column, size: Column) -> Column:
    """True for documents that one of their source's ``cuts`` takes."""
    return F.coalesce(F.exists("cuts", lambda cut: (place > cut["after"]) & (place <= cut["last"]) & (size <= cut["gap"])),
                      F.lit(False))


def mix_sources(docs: DataFrame, weight: Column, text: str = "text", source: str = "source",
                doc_id: str = "doc_id", odds: Column | None = None, most: int = 3,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per document: struct ``doc`` (its columns), ``size`` (words),
    ``source_size``, ``target`` (see :func:`source_targets`) and ``copies``.

    A source whose target is 2.3 times its size gives every document twice.
    The other 0.3 are drawn by Pareto order sampling: documents are ranked by
    random odds divided by inclusion odds, and taken in this order if they fit
    into the words still missing; longer ones are passed over.  One more, chosen
    by size, fills the gap.  ``odds`` (default 1)
    raises or lowers a document's own inclusion odds; those of its source are
    the same for all of its documents and leave their order as it is.

    The random number is a hash of ``doc_id`` and ``seed``, so reruns agree.
    Rows that repeat an id and a text are taken or left together.  Null
    sources form a source of their own; null and blank texts have size 0.
    """
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "mix")
    row = F.col("doc")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                        (F.lit(1.0) if odds is None else odds).alias("odds"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row[doc_id]), 11) + 0.5) / float(1 << 53)
    rank = uniform / (1 - uniform) / F.greatest(F.coalesce("odds", F.lit(0.0)), F.lit(1e-12))
    ranked = whole.select(
        "doc", row[source].alias("source"), word_count(row[text]).alias("size"),
        F.struct((rank / (1 + rank)).alias("rank"),
                 F.xxhash64(row[doc_id], row[text]).alias("tie")).alias("place"))
    step = F.floor(F.col("place.rank") * BINS).cast("int")

    # Sizes and places are computed once; no text is stored or shuffled.
    places = _stored(ranked.select("source", "size", "place", step.alias("bin")), f"{work}/places")
    bins = _stored(places.groupBy("source", "bin").agg(F.sum("size").alias("words")), f"{work}/bins")
    wanted = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weight, most)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    wanted = _stored(wanted.withColumn("whole", F.floor(rate).cast("int")).withColumn(
        "missing", F.col("target") - F.col("whole") * F.col("source_size")), f"{work}/targets")

    # Documents are taken in order up to the first that does not fit into the
    # gap; then again behind it, among those that fit into what is left.
    along = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    inside = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spot = lambda rank, tie: F.struct(F.lit(rank).cast("double").alias("rank"), F.lit(tie).cast("long").alias("tie"))
    left = wanted.select("source", F.col("missing").alias("gap"), spot(-1, 0).alias("after"))
    cuts, turn = None, 0
    while True:
        turn += 1
        fitting = places.alias("p").join(F.broadcast(left.alias("l")), F.col("p.source").eqNullSafe(F.col("l.source"))).where(
            "size > 0 and size <= gap and place > after").select("p.*", "gap", "after")
        counted = _stored(fitting.groupBy("source", "bin", "gap", "after").agg(F.sum("size").alias("words")).withColumn(
            "upto", F.sum("words").over(along)), f"{work}/counted-{turn}")
        if counted.isEmpty():
            break
        # The step in which the gap is filled (none if all fit), then the last place in it that fits.
        full = counted.groupBy("source", "gap", "after").agg(
            F.min(F.when(F.col("upto") > F.col("gap"), F.struct("bin", (F.col("upto") - F.col("words")).alias("sum")))).alias("full"),
            F.sum("words").alias("all"))
        within = fitting.select("source", "bin", "place", "size").alias("p").join(
            F.broadcast(full.where("full is not null").alias("f")),
            F.col("p.source").eqNullSafe(F.col("f.source")) & (F.col("p.bin") == F.col("f.full.bin"))).select(
            "p.*", "gap", F.col("full.sum").alias("before")).withColumn(
            "sum", F.col("before") + F.sum("size").over(inside)).where("sum <= gap").groupBy("source").agg(
            F.max("place").alias("last"), F.max("sum").alias("sum"))
        cut = full.alias("f").join(within.alias("w"), F.col("f.source").eqNullSafe(F.col("w.source")), "left").select(
            "f.source", "gap", "after",
            F.when(F.col("full").isNull(), spot(2, 0)).otherwise(
                F.coalesce("last", F.struct((F.col("full.bin") / BINS).alias("rank"), F.lit(-(1 << 63)).alias("tie")))).alias("last"),
            F.when(F.col("full").isNull(), F.col("all")).otherwise(F.coalesce("sum", "full.sum")).alias("sum"))
        cut = _stored(cut, f"{work}/cut-{turn}")
        cuts = cut if cuts is None else cuts.unionByName(cut)
        left = cut.select("source", (F.col("gap") - F.col("sum")).alias("gap"), F.col("last").alias("after"))
    if cuts is None:
        cuts = left.select("source", "gap", "after", F.col("after").alias("last"), F.lit(0).alias("sum"))
    # What is still missing in the end; one more document, of the closest size, fills it.
    taken = cuts.groupBy("source").agg(F.collect_list(F.struct("gap", "after", "last")).alias("cuts"), F.sum("sum").alias("sum"))
    taken = _stored(wanted.alias("w").join(taken.alias("t"), F.col("w.source").eqNullSafe(F.col("t.source")), "left").select(
        "w.*", "cuts", (F.col("missing") - F.coalesce("sum", F.lit(0))).alias("rest")), f"{work}/taken")
    later = places.alias("p").join(taken.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).where(
        ~_drawn(F.col("place"), F.col("size")) & (F.abs(F.col("size") - F.col("rest")) < F.col("rest")))
    filling = later.groupBy("t.source").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("rest")), "place"))["place"].alias("filling"))
    cuts = _stored(taken.alias("w").join(filling.alias("f"), F.col("w.source").eqNullSafe(F.col("f.source")), "left")
                   .select("w.*", "filling"), f"{work}/cuts")

    drawn = _drawn(F.col("place"), F.col("size")) | F.coalesce(F.col("place") == F.col("filling"), F.lit(False))
    return ranked.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))).select(
        "doc", "size", "source_size", "target", (F.col("whole") + drawn.cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, weight: Column, **names) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    taken = mix_sources(docs, weight, **names).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
