"""Left carts, the daily archive, linked users and tested recommendations
against plain Python, over small made-up carts."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartflow.operators import baskets, visits
from cartflow.schemas import ENVELOPE
from cartflow.sources.envelope import envelope_stream
from cartflow.streaming.archive import DailyArchive
from cartflow.streaming.left_carts import LeftCarts
from cartflow.streaming.runner import run_until_done

START = dt.datetime(2024, 2, 28, 21, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
# Made-up values without a cart event.
UNREADABLE = [None, b"", b"hello", b"[]", b"[1, null]", b'{"user_id": "u1"', b'"text"']


@pytest.fixture(scope="module")
def records():
    rng = random.Random(21)

    def event():
        return {"user_id": rng.choice(["u1", "u2", "u3", None]), "session_id": f"s{rng.randint(0, 9)}", "cart_amount": rng.choice(["3.5", 4, "x"]),
                "products": [{"id": rng.choice(["p1", "p2", "p3", None])} for _ in range(rng.randint(0, 3))], "device": {"os": "x"}}
    rows = []
    for offset in range(160):
        if rng.random() < 0.15:
            value = rng.choice(UNREADABLE)
        else:
            value = json.dumps([event() for _ in range(rng.randint(1, 3))] if rng.random() < 0.3 else event()).encode()
        # Whole quarters of an hour give equal times and silences of exactly an hour.
        at = START + dt.timedelta(minutes=15 * rng.randint(0, 260))
        rows.append((None, value, rng.choice(["carts", "carts-eu"]), offset % 3, offset, at, 0))
    # A user who never comes back.
    once = {"user_id": "u9", "session_id": "s", "cart_amount": None, "products": [{"id": "p1"}]}
    return rows + rng.sample(rows, 25) + [(None, json.dumps(once).encode(), "carts", 0, 999, START, 0)]


def events_of(row) -> list[dict]:
    try:
        parsed = json.loads(row[1] or b"")
    except ValueError:
        return []
    return [e for e in (parsed if isinstance(parsed, list) else [parsed]) if isinstance(e, dict)]


def streamed(spark, rows, parts, folder, job, checkpoint="checkpoint"):
    """Run ``job`` over ``rows`` cut into ``parts`` micro-batches."""
    if not (folder / "in").exists():
        for k in range(parts):
            spark.createDataFrame(rows[k::parts], ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    run_until_done(envelope_stream(spark, f"{folder}/in", max_files_per_trigger=1), job, f"{folder}/{checkpoint}")
    return job


def test_left_carts_however_the_stream_is_cut(spark, records, tmp_path):
    users = defaultdict(list)
    for row in {r[2:5]: r for r in records}.values():
        for place, e in enumerate(events_of(row)):
            if e["user_id"]:
                users[e["user_id"]].append(((row[5], *row[2:5], place), e))
    latest, expected = max(r[5] for r in records), set()
    for user, seen in users.items():
        seen.sort(key=lambda x: x[0])
        for (key, e), after in zip(seen, [*(k[0] for k, _ in seen[1:]), None]):
            ids = {p["id"] for p in e["products"]} - {None}
            if ids and (after or latest) - key[0] >= HOUR:
                amount = None if e["cart_amount"] in ("x", None) else float(e["cart_amount"])
                expected.add((user, key[0].timestamp(), e["session_id"], len(ids), amount, after and after.timestamp()))
    for parts in (1, 4):
        found = streamed(spark, records, parts, tmp_path / str(parts), LeftCarts(f"{tmp_path}/{parts}/out")).read(spark).select(
            "user_id", F.unix_timestamp("left_at"), "session_id", "products", "cart_amount", F.unix_timestamp("returned_at"))
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(
            str((u, int(a), s, n, x, None if r is None else int(r))) for u, a, s, n, x, r in expected)
    assert len(expected) > 20 and any(r is None for *_, r in expected)


def test_archive_holds_each_record_once(spark, records, tmp_path):
    expected = defaultdict(lambda: [0, 0, 0])
    for row in {r[2:5]: r for r in records}.values():
        own, n = expected[row[5].date(), row[2]], len(events_of(row))
        for k, more in enumerate((1, n, n == 0)):
            own[k] += more
    expected = {(*key, *counts) for key, counts in expected.items()}
    archive = streamed(spark, records, 3, tmp_path, DailyArchive(f"{tmp_path}/out", "first"))
    assert {tuple(r) for r in archive.contents(spark).collect()} == expected
    # A micro-batch that is replayed, and a new stream over the same records.
    archive(spark.read.schema(ENVELOPE).parquet(f"{tmp_path}/in"), 2)
    streamed(spark, records, 3, tmp_path, DailyArchive(f"{tmp_path}/out", "second"), "again")
    assert {tuple(r) for r in archive.contents(spark).collect()} == expected
    kept = {(r.topic, r.partition, r.offset, r.place): json.loads(r.event) for r in archive.table(spark, "events").collect()}
    assert kept == {(*row[2:5], place): e for row in records for place, e in enumerate(events_of(row), 1)}
    apart = {(r.topic, r.partition, r.offset): r.value and bytes(r.value) for r in archive.table(spark, "quarantine").collect()}
    assert apart == {row[2:5]: row[1] for row in records if not events_of(row)}


def test_linked_users(spark):
    rng = random.Random(5)
    events = [(f"u{rng.randint(0, 60)}", f"s{rng.randint(0, 70)}") for _ in range(90)]
    # A chain of ids, each of which shares a session with the next.
    events += [(f"chain{k + d:02}", f"link{k}") for k in range(30) for d in (0, 1)]
    events += [("alone", None), ("alone", ""), ("other", ""), (None, "s1"), ("U1", None)]
    person = {u: u for u, _ in events if u}
    changed = True
    while changed:
        changed = False
        for session in {s for _, s in events if s}:
            ids = {u for u, s in events if s == session and u}
            least = min((person[u] for u in ids), default=None)
            changed |= any(person[u] != least for u in ids)
            person.update(dict.fromkeys(ids, least))
    ids = Counter(person.values())
    sessions = Counter(p for p, _ in {(person[u], s) for u, s in events if u and s})
    df = spark.createDataFrame(events, "user_id string, session_id string")
    assert {tuple(r) for r in visits.linked_users(df).collect()} == {(u, p, ids[p], sessions[p]) for u, p in person.items()}
    assert visits.linked_users(df.where("session_id is null")).count() == 2
    assert visits.linked_users(df.limit(0)).count() == 0


def test_backtest(spark):
    rng = random.Random(9)
    weights = [1 / (k + 1) for k in range(40)]

    def carts(n):
        return [(rng.choice(["u1", "u2", "u3", "u4", None]), sorted(set(rng.choices([f"p{i}" for i in range(40)], weights, k=4)))) for _ in range(n)]
    past, later = carts(50), [*carts(25), ("only later", ["p1"])]
    schema = "user_id string, ids array<string>"
    recommended = defaultdict(set)
    for r in baskets.recommendations(spark.createDataFrame(past, schema)).collect():
        recommended[r.user_id].add(r.product_id)
    count, expected = Counter(i for _, ids in past for i in ids), set()
    for user in {u for u, _ in past if u} & {u for u, _ in later}:
        own = {i for u, ids in past if u == user for i in ids}
        new = {i for u, ids in later if u == user for i in ids} - own
        popular = sorted(count.keys() - own, key=lambda i: (-count[i], i))[:10]
        expected.add((user, len(new), len(recommended[user]), len(new & recommended[user]), len(new & set(popular))))
    found = baskets.backtest(spark.createDataFrame(past, schema), spark.createDataFrame(later, schema))
    assert {tuple(r) for r in found.collect()} == expected
    assert sum(e[4] for e in expected) > 0
