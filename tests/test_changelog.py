"""Tables that many micro-batches write: same contents, few files to read."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from cartflow.operators import windows
from cartflow.operators.keyed import latest_per_key
from cartflow.plans import tables
from cartflow.schemas import ENVELOPE
from cartflow.sinks.changelog import ChangeLog
from cartflow.streaming.jobs import ReplaceFolderEachBatch
from cartflow.streaming.windows import WindowCounts
from tests.conftest import assert_same_rows
from tests.helpers import T0, envelope_rows

ROWS = "user string, stamp int, amount double, ids string"


def test_a_read_takes_one_base_and_the_newest_batches(spark, tmp_path):
    rng = random.Random(1)
    log = ChangeLog(str(tmp_path / "log"), ["user"], ["stamp"], sums=["amount"], id_lists=["ids"], buckets=3, deltas=2)
    # Parts of one row (same user and stamp) come in any batch, late ones too.
    batches = [[(f"u{rng.randrange(9)}", rng.randrange(6), float(rng.randrange(50)), f"p{rng.randrange(9)}") for _ in range(12)]
               for _ in range(14)]
    log.write_initial(spark.createDataFrame([("u1", -1, 5.0, "old"), ("gone", -1, 1.0, "")], ROWS))
    for n, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, ROWS), n)
        if n % 5 == 4:  # a restart repeats the last batch
            log.write_batch(spark.createDataFrame(rows, ROWS), n)

    expected = {"gone": (-1, 1.0, "")}
    for user, stamp, *_ in sorted(row for rows in batches for row in rows):
        parts = [r for rows in batches for r in rows if r[:2] == (user, stamp)]
        expected[user] = stamp, sum(r[2] for r in parts), ",".join(sorted(r[3] for r in parts))
    current = log.current(spark)
    assert {r.user: tuple(r)[1:] for r in current.collect()} == expected
    read = current.inputFiles()
    assert len({re.search(r"bucket=\d+", f)[0] for f in read if "/bases/" in f}) == 3
    assert {re.search(r"bucket=(\d+)/through=(\d+)", f).groups() for f in read if "/bases/" in f} == {
        (str(b), str(n)) for b, n in enumerate(log._through(spark))}
    # Batches since a bucket was folded: `deltas`, and one for each bucket that waits its turn.
    assert len({re.search(r"batch_id=(\d+)", f)[1] for f in read if "batch_id" in f}) <= 2 + 3 + 1


def test_latest_rows_carry_each_column_once(spark):
    rows = spark.createDataFrame([("a", 1, 2.0, "x"), ("a", 3, 1.0, None), (None, 1, 0.0, "z")], ROWS)
    latest = latest_per_key(rows, ["user"], ["stamp"])
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    columns = re.findall(r"(\w+)#\d+", re.search(r"max\((.*?)\)", plan)[1])
    assert sorted(columns) == ["amount", "ids", "stamp"]
    assert set(map(tuple, latest.collect())) == {("a", 3, 1.0, None), (None, 1, 0.0, "z")}


def test_a_read_shuffles_rows_once(spark, tmp_path):
    log = ChangeLog(str(tmp_path / "log"), ["user"], ["stamp"], sums=["amount"], id_lists=["ids"])
    log.write_initial(spark.createDataFrame([("u1", 1, 5.0, "a")], ROWS))
    assert log.current(spark)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_late_records_are_added_to_closed_windows(spark, tmp_path):
    rng = random.Random(2)
    rows = envelope_rows(["x"] * 400, step_seconds=0.5)
    rows = [(*r[:5], r[5] - dt.timedelta(seconds=rng.choice([0] * 9 + [90])), r[6]) for r in rows]
    records = spark.createDataFrame(rows, ENVELOPE)
    counts = WindowCounts(str(tmp_path / "live"), "10 seconds", "2 seconds", delay="5 seconds")
    for n in range(8):
        part = records.where(F.col("offset").between(50 * n, 50 * n + 49))
        counts(part, n)
        if n == 4:
            counts(part, n)
    live = counts.current(spark)
    assert_same_rows(live.select("window_start", "window_end", "messages").collect(),
                     windows.sliding_counts(records, 10, 2).collect())
    late = counts.late(spark).agg(F.sum("late_messages")).first()[0]
    assert late == live.agg(F.sum("late_messages")).first()[0] > 0


def test_folder_of_the_newest_batch_reads_only_its_parts(spark, tmp_path):
    def carts(user, seconds):
        message = f'{{"user_id":"{user}","cart_amount":"1","products":[]}}'
        return spark.createDataFrame(envelope_rows([message], start=T0 + dt.timedelta(seconds=seconds)), ENVELOPE)

    sink, shown = ReplaceFolderEachBatch(str(tmp_path / "latest")), []
    for n, (user, seconds) in enumerate([("a", 0), ("b", 10), ("c", 4), ("d", 11), ("d", 11), ("e", 20)]):
        sink(carts(user, seconds), n if n < 4 else n - 1)
        shown.append(sorted(r.user_id for r in spark.read.schema("user_id string").json(sink.path).collect()))
    assert shown == [["a"], ["b"], ["b"], ["b", "d"], ["b", "d"], ["e"]]


def test_rows_by_user_are_read_without_a_shuffle(spark, sf0001):
    plan = tables.user_month_order(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    with pytest.raises(ValueError):
        ChangeLog("/a", ["k"], []).compact(spark, "/a/")
