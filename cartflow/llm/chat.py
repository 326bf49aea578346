"""Reply trees formatted as conversations for training."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartflow.llm.text import text_or_empty
from cartflow.session import fresh_dir


class Template(NamedTuple):
    """A turn reads ``open role middle text close``.

    ``reserved`` lists control strings of other common templates, which a
    tokenizer may also read as such.
    """

    open: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                                 "<<SYS>>", "<</SYS>>")
    learned_role: str = "assistant"

    def _controls(self, slashes: str) -> str:
        every = (self.open, self.middle, self.close, *self.reserved)
        heads = "".join(sorted({re.escape(c[0]) for c in every}))
        # A tail may follow another first character, which harms nothing.
        return f"([{heads}]){slashes}(?={'|'.join(sorted({re.escape(c[1:]) for c in every}))})"

    def escape(self, text: Column) -> Column:
        """Put one backslash behind the first character of every control
        string, also where backslashes stand there already."""
        return F.regexp_replace(text, self._controls(r"(\\*)"), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls(r"\\(\\*)"), "$1$2")


def threads(turns: DataFrame, thread: str = "conv_id", turn: str = "turn", role: str = "role",
            text: str = "text") -> DataFrame:
    """Rows by turn as messages that each answer the one before.

    Rows without a turn come last; rows of the same turn follow each other by
    role and text.  No row is left out.
    """
    one = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return turns.select(F.col(thread).alias("tree"), F.col(turn).alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text")).select(
        "tree", F.row_number().over(one).cast("long").alias("message"), "role", "text").withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1))


def format_reply_trees(messages: DataFrame, branches: int = 1, score: str | None = None,
                       template: Template = Template()) -> DataFrame:
    """The best root-to-leaf paths of each tree, each formatted as one text.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent``,
    ``role``, ``text`` and, if ``score`` names it, a score.  A path's rank is
    its sum of scores, then its length, then its leaf.  Returns ``tree``,
    ``leaf``, ``score``, ``formatted`` and ``loss_spans``: position (from 0)
    and length, in code points, of the texts that a model learns to write.

    Paths are found by self-joins that double their reach: after k of them
    every message knows its 2^k-th ancestor, so a chain of a thousand replies
    takes ten.  Only ids and scores are joined until the paths are chosen.

    A null tree is a tree of its own; null roles, texts and scores are empty
    or 0.  A message whose parent is null or missing starts a tree's path.  Of
    rows that repeat a message id, the smallest by role and text counts.
    Messages on or below a circle of parents have no root and are left out.
    """
    spark, work = messages.sparkSession, fresh_dir(messages.sparkSession, "reply-trees")
    value = F.coalesce(F.col(score).cast("double"), F.lit(0.0)) if score else F.lit(0.0)
    messages.where("message is not null").groupBy("tree", "message").agg(F.min(F.struct(
        text_or_empty(F.col("role")).alias("role"), text_or_empty(F.col("text")).alias("text"),
        "parent", value.alias("score"))).alias("m")).select(
        F.struct("tree", "message").alias("node"),
        F.when(F.col("m.parent").isNotNull(), F.struct("tree", F.col("m.parent").alias("message")))
        .alias("parent"), "m.role", "m.text", "m.score").write.parquet(f"{work}/messages")
    every = spark.read.parquet(f"{work}/messages")

    def hop(reach: int) -> DataFrame:
        return spark.read.parquet(f"{work}/hops-{reach}")

    known = every.select(F.col("node").alias("up"))
    every.select("node", F.col("parent").alias("up"), "score").join(
        known.withColumn("found", F.lit(True)), "up", "left").select(
        "node", F.when(F.col("found"), F.col("up")).alias("up"), "score",
        F.lit(1).cast("long").alias("length")).write.parquet(f"{work}/hops-0")
    reach, most = 0, every.count().bit_length()
    while reach <= most and not hop(reach).where("up is not null").isEmpty():
        above = hop(reach).select(F.col("node").alias("up"), F.col("up").alias("next"),
                                  F.col("score").alias("more"), F.col("length").alias("further"))
        hop(reach).join(above, "up", "left").select(
            "node", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("length") + F.coalesce("further", F.lit(0))).alias("length")
        ).write.parquet(f"{work}/hops-{reach + 1}")
        reach += 1

    leaves = hop(reach).where("up is null").join(
        hop(0).where("up is not null").select(F.col("up").alias("node")), "node", "left_anti")
    best = Window.partitionBy("node.tree").orderBy(F.desc("score"), F.desc("length"), "node.message")
    paths = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select(
        F.col("node").alias("leaf"), F.col("score").alias("path_score"), "node", F.lit(0).alias("height"))
    # From each chosen leaf upwards: the farthest ancestors first, then those between.
    for k in reversed(range(reach)):
        farther = hop(k).where("up is not null").select("node", "up")
        paths.write.parquet(f"{work}/paths-{k}")
        paths = spark.read.parquet(f"{work}/paths-{k}")
        paths = paths.unionByName(paths.join(farther, "node").select(
            "leaf", "path_score", F.col("up").alias("node"), (F.col("height") + 2 ** k).alias("height")))

    head = F.concat(F.lit(template.open), template.escape(F.col("role")), F.lit(template.middle))
    turns = paths.join(every, "node").select(
        "leaf", "path_score", "height", head.alias("head"), template.escape(F.col("text")).alias("body"),
        (F.col("role") == template.learned_role).alias("learned"))
    earlier = Window.partitionBy("leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + len(template.close)
    placed = turns.withColumn("start", F.coalesce(F.sum(length).over(earlier), F.lit(0)) + F.length("head"))
    return placed.groupBy("leaf").agg(
        F.first("path_score").alias("score"),
        F.sort_array(F.collect_list(F.struct(
            "start", F.length("body").alias("length"), "learned",
            F.concat("head", "body", F.lit(template.close)).alias("turn")))).alias("turns")
    ).select(
        "leaf.tree", F.col("leaf.message").alias("leaf"), "score",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
        .alias("loss_spans"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The array of (role, text) that a formatted conversation holds."""
    return F.transform(
        F.filter(F.split(formatted, re.escape(template.open)), lambda turn, place: place > 0),
        lambda turn: F.struct(
            template.unescape(F.substring_index(turn, template.middle, 1)).alias("role"),
            template.unescape(F.substring_index(F.substring_index(
                turn, template.middle, -1), template.close, 1)).alias("text")))


def read_learned(formatted: Column, spans: Column, template: Template = Template()) -> Column:
    """The texts under the loss mask, in order, as an array."""
    return F.transform(spans, lambda s: template.unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"])))
