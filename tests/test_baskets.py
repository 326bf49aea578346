"""Basket jobs against plain Python over small random carts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from cartflow.operators import baskets
from cartflow.plans import baskets as marketing, streams
from cartflow.schemas import ENVELOPE
from cartflow.sources.tables import read_table
from tests.helpers import envelope_rows

ALL = 10


@pytest.fixture(scope="module")
def carts():
    rng = random.Random(7)
    return [(rng.choice(["u1", "u2", "u3", None]), rng.sample([f"p{i}" for i in range(25)], rng.randint(1, 6)))
            for _ in range(60)]


def expected_companions(carts):
    single, pair = Counter(), Counter()
    for _, ids in carts:
        single.update(ids)
        pair.update((a, b) for a in ids for b in ids if a != b)
    found = defaultdict(list)
    for (a, b), n in pair.items():
        found[a].append((-n, single[b], b))
    return {(a, k + 1, b, -n, round(-n / single[a], 9), round(-n * len(carts) / single[a] / single[b], 9))
            for a, rows in found.items() for k, (n, _, b) in enumerate(sorted(rows)[:ALL])}


def test_companions(spark, carts):
    df = spark.createDataFrame(carts, "user_id string, ids array<string>")
    assert {(*r[:4], round(r[4], 9), round(r[5], 9)) for r in baskets.companions(df).collect()} == expected_companions(carts)


def test_recommendations(spark, carts):
    beside = defaultdict(list)
    for a, _, b, n, *_ in expected_companions(carts):
        beside[a].append((b, n))
    expected = set()
    for user in ("u1", "u2", "u3"):
        owned = {i for u, ids in carts if u == user for i in ids}
        votes, together = Counter(), Counter()
        for a in owned:
            for b, n in beside[a]:
                if b not in owned:
                    votes[b] += 1
                    together[b] += n
        best = sorted(votes, key=lambda b: (-votes[b], -together[b], b))[:ALL]
        expected |= {(user, k + 1, b, votes[b], together[b]) for k, b in enumerate(best)}
    df = spark.createDataFrame(carts, "user_id string, ids array<string>")
    assert {tuple(r) for r in baskets.recommendations(df).collect()} == expected

    plan = baskets.recommendations(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan, "own products are counted with the votes, not joined with them"


def test_only_product_ids_are_shuffled_to_find_copies(spark, tmp_path, monkeypatch):
    message = '{"user_id": "u1", "products": [{"id": "p1", "price": 2}]}'  # made up for this test
    spark.createDataFrame(envelope_rows([message]), ENVELOPE).write.parquet(f"{tmp_path}/cart_messages.parquet")
    seen = []
    monkeypatch.setattr(marketing, "_stored", lambda carts: seen.append(carts) or carts)
    marketing._carts(spark, str(tmp_path))
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert "first(products" in aggregate and "first(session_id" not in aggregate
    assert [f.name for f in marketing._events(spark, str(tmp_path)).schema["products"].dataType.elementType] == ["id"]


def test_scores(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    amounts = {"10.005": "10.01", "-3": "-3", "n/a": "0", "NaN": "0", None: "0", " 7.5 ": "7.5", "1e2": "100",
               "12345678901234567": "0"}
    events = [(f"u{rng.randint(0, 12)}" if rng.random() < .9 else None, rng.choice(["a", "b", "c", None]),
               rng.choice(list(amounts)), start + dt.timedelta(hours=rng.randint(0, 9))) for _ in range(80)]
    users = defaultdict(lambda: [start, set(), Decimal(0)])
    for user, session, amount, at in events:
        if user:
            own = users[user]
            own[0], own[2] = max(own[0], at), own[2] + Decimal(amounts[amount])
            own[1] |= {session} - {None}
    values = {u: (at, len(sessions), total) for u, (at, sessions, total) in users.items()}

    def score(value, k):
        return 1 + 5 * sum(v[k] < value for v in values.values()) // len(values)
    expected = {(u, *v[1:], *(score(v[k], k) for k in range(3))) for u, v in values.items()}
    df = spark.createDataFrame(events, "user_id string, session_id string, cart_amount string, timestamp timestamp")
    assert {(r[0], *r[2:]) for r in baskets.rfm_scores(df).collect()} == expected


def test_a_second_restart_reads_nothing_twice(spark, sf0001, tmp_path):
    first = streams.cart_affinity_commits(spark, sf0001)
    rows = first.collect()
    assert sum(r.records for r in rows) > 0
    for name in ("cart_messages", "consumer_jobs"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    log = read_table(spark, sf0001, "offset_commits")
    log.unionByName(first.select("group_id", "topic", "partition", "committed_offset", "committed_at"),
                    allowMissingColumns=True).write.parquet(f"{tmp_path}/offset_commits.parquet")
    again = streams.cart_affinity_commits(spark, str(tmp_path)).collect()
    assert all(r.records == 0 for r in again)
    assert {r[1:3] + (r.committed_offset,) for r in again} == {r[1:3] + (r.committed_offset,) for r in rows}
