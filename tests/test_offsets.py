"""Blocked scans over offsets against brute force, with blocks small enough
that gaps and late records cross block boundaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cartflow.operators.offsets import late_records, offset_gaps, redelivery

BASE = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def made_up_records(seed: int):
    """Positions with gaps, repeated deliveries and out-of-order times,
    made up for the test."""
    rng = random.Random(seed)
    rows = []
    for topic in ("carts", "carts-eu"):
        for partition in range(3):
            offset = rng.randrange(5)
            for _ in range(rng.randrange(20, 60)):
                offset += 1 if rng.random() < 0.8 else rng.randrange(2, 9)
                seconds = offset * 10 - (rng.randrange(1, 500) if rng.random() < 0.15 else 0)
                ts = BASE + dt.timedelta(seconds=seconds, microseconds=rng.randrange(1000))
                copies = 2 if rng.random() < 0.1 else 1
                rows += [(topic, partition, offset, ts)] * copies
    rng.shuffle(rows)
    return rows


def brute_late(rows):
    positions = {(t, p, o): ts for t, p, o, ts in rows}
    out = set()
    for (t, p, o), ts in positions.items():
        earlier = [v for (t2, p2, o2), v in positions.items() if (t2, p2) == (t, p) and o2 < o]
        if earlier and max(earlier) > ts:
            late = max(earlier) - ts
            out.add((t, p, o, (late.days * 86_400_000_000 + late.seconds * 1_000_000
                               + late.microseconds) // 1000))
    return out


def brute_gaps(rows):
    out = set()
    by_partition = {}
    for t, p, o, _ in rows:
        by_partition.setdefault((t, p), set()).add(o)
    for (t, p), offsets in by_partition.items():
        ordered = sorted(offsets)
        for a, b in zip(ordered, ordered[1:]):
            if b > a + 1:
                out.add((t, p, a + 1, b, b - a - 1))
    return out


@pytest.mark.parametrize("seed,block", [(1, 4), (2, 7), (3, 1 << 16)])
def test_late_records_match_brute_force(spark, seed, block):
    rows = made_up_records(seed)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.topic, r.partition, r.offset, r.lateness_ms) for r in late_records(df, block).collect()}
    assert got == brute_late(rows)


@pytest.mark.parametrize("seed,block", [(4, 4), (5, 5), (6, 1 << 16)])
def test_offset_gaps_match_brute_force(spark, seed, block):
    rows = made_up_records(seed)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {tuple(r) for r in offset_gaps(df, block).collect()}
    assert got == brute_gaps(rows)


def test_redelivery_counts(spark):
    rows = made_up_records(7)
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    for r in redelivery(df).collect():
        mine = [o for t, p, o, _ in rows if (t, p) == (r.topic, r.partition)]
        assert (r.records, r.positions, r.copies) == (len(mine), len(set(mine)), len(mine) - len(set(mine)))
        assert (r.first_offset, r.last_offset) == (min(mine), max(mine))


def test_kafka_starting_offsets_json(spark):
    import json

    from cartflow.operators.offsets import kafka_starting_offsets

    resume = spark.createDataFrame([("carts", 0, 12), ("carts", 3, 7), ("carts-eu", 1, 0)],
                                   "topic string, partition int, resume_offset long")
    assert json.loads(kafka_starting_offsets(resume)) == {
        "carts": {"0": 12, "3": 7}, "carts-eu": {"1": 0}}


def test_bounded_broadcast_respects_its_bound(spark):
    from cartflow.operators.joins import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, 100), "k")._jdf.queryExecution().executedPlan().toString()
        plain = big.join(bounded_broadcast(small, 5), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in plain
