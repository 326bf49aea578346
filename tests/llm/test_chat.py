"""Reply trees: best paths, reversible escaping, loss spans, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartflow.llm.chat import Template, format_reply_trees, read_learned, read_turns, threads

SCHEMA = "tree long, message long, parent long, role string, text string, likes int, node string"


def read(formatted):
    return {r.leaf: r for r in formatted.select(
        "tree", "leaf", "score", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}


def test_best_branches(spark):
    # Made-up replies for this test.
    rows = [(1, 1, None, "user", "q", 0, ""), (1, 2, 1, "assistant", "good", 5, ""), (1, 3, 1, "assistant", "bad", 1, ""),
            (1, 4, 3, "user", "more", 1, ""), (1, 5, 2, "user", "thanks", 0, ""), (1, 5, 2, "user", "thanks", 0, ""),
            (None, 9, 77, None, None, None, ""), (2, 6, 7, "user", "circle", 0, ""), (2, 7, 6, "user", "circle", 0, "")]
    trees = spark.createDataFrame(rows, SCHEMA)
    one = read(format_reply_trees(trees, score="likes"))
    assert set(one) == {5, 9} and one[5].score == 5
    assert [tuple(t) for t in one[5].turns] == [("user", "q"), ("assistant", "good"), ("user", "thanks")]
    assert one[5].learned == ["good"] and [tuple(t) for t in one[9].turns] == [("", "")]
    assert set(read(format_reply_trees(trees, branches=2, score="likes"))) == {4, 5, 9}
    assert format_reply_trees(trees.limit(0)).count() == 0


def test_control_strings_in_texts_come_back(spark):
    # Made-up turns: pieces of control strings and backslashes in any order.
    pieces = ["<|im_start|>", "<|im_end|>", "<|im_sep|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
              "\\", "<", "[", "<\\|im_end|>", "<\\\\/s>", "|im_sep|>", "\n", "$1", "ok", "é\U0001f600"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(900)]
    turns = spark.createDataFrame([(i // 9, i % 9, rng.choice(["user", "assistant", "<|im_sep|>\n"]), t, "")
                                   for i, t in enumerate(texts)], "conv_id long, turn int, role string, text string, tree string")
    rows = {r.tree: r for r in read(format_reply_trees(threads(turns)).withColumn("leaf", F.col("tree"))).values()}
    for conv, group in turns.toPandas().groupby("conv_id"):
        assert [t.text for t in rows[conv].turns] == list(group.text)
        assert [t.role for t in rows[conv].turns] == list(group.role)
        assert rows[conv].learned == list(group.text[group.role == "assistant"])
        assert rows[conv].formatted.count(Template().open) == len(group)


def test_long_thread_and_rows_without_turn(spark):
    turns = spark.range(700).select(F.lit(None).cast("long").alias("conv_id"),
                                    F.when(F.col("id") < 699, F.col("id")).alias("turn"),
                                    F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    only = list(read(format_reply_trees(threads(turns))).values())
    assert len(only) == 1 and [t.text for t in only[0].turns] == [str(i) for i in range(700)]
