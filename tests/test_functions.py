"""Column functions and small operators on rows built in the test."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cartflow.functions import interval_start, parse_number, stamp_parts, to_money, utf8_text, word_tokens
from cartflow.operators.keyed import latest_per_key, upsert
from cartflow.operators.words import big_endian_long
from cartflow.sources.envelope import topic_list
from cartflow.sources.events import parse_events


def test_parse_number_forms(spark):
    texts = ["12.50", " 7 ", "-3.5", "NaN", "", "n/a", "12,50", "1.5d", "Infinity", "true", "[1,2]", None, "1e3"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_number("t")).collect()]
    assert got[:3] == [12.5, 7.0, -3.5]
    assert math.isnan(got[3])
    assert got[4:12] == [None] * 8
    assert got[12] == 1000.0


def test_to_money_rounds_half_up(spark):
    texts = ["1.005", " 2 ", "NaN", "abc", "1e30"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(to_money("t")).collect()]
    assert [None if g is None else str(g) for g in got] == ["1.01", "2.00", None, None, None]


def test_interval_and_stamp_do_not_depend_on_session_zone(spark):
    ts = dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(F.unix_seconds(interval_start("ts", 2)).alias("s"),
                        *[c.alias(n) for n, c in stamp_parts("ts").items()]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.s == int(ts.timestamp()) - 1
    assert (row.year, row.month, row.day, row.hour, row.min) == (2025, 11, 31, 23, 59)


def test_word_tokens(spark):
    df = spark.createDataFrame([("Café au-lait\t2x_B ÄBC",), ("",), (None,), ("...",)], "t string")
    got = [r[0] for r in df.select(word_tokens("t")).collect()]
    assert got == [["caf", "au", "lait", "2x_b", "bc"], [], None, []]


def test_topic_list(spark):
    df = spark.createDataFrame([(" carts , carts-replay,carts",), ("data,,data",), ("carts,Carts",)], "t string")
    got = [r[0] for r in df.select(topic_list("t")).collect()]
    assert got == [["carts", "carts-replay"], ["data"], ["carts", "Carts"]]


def test_utf8_invalid_bytes_become_replacement(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,)], "b binary")
    assert [r[0] for r in df.select(utf8_text("b")).collect()] == ["a�b", None]


def test_big_endian_count(spark):
    got = spark.range(1).select(big_endian_long(F.lit(258).cast("long"))).first()[0]
    assert bytes(got) == (258).to_bytes(8, "big")


def test_malformed_json_yields_no_event(spark):
    # Made-up messages: one truncated inside a product, one a bare scalar,
    # one with a category given as a bare string instead of a list.
    texts = ['{"user_id":"a","cart_amount":"1","products":[{"id":"p","price":',
             '"text"',
             '{"user_id":"b","cart_amount":"1","products":[{"id":"q","category":"shoes"}]}',
             '[{"user_id":"c"},{"user_id":"d"}]',
             '[{"user_id":"e","cart_amount":2.50},5,"x",{"user_id":"f"},null]',
             '[1,2]']
    records = spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary")
    events = {r.user_id: r for r in parse_events(records, keep=[]).collect()}
    assert sorted(events) == ["b", "c", "d", "e", "f"]
    assert events["e"].cart_amount == "2.5" and events["e"].event_index == 0
    assert events["f"].event_index == 1
    categories = parse_events(records, keep=[]).where("user_id = 'b'").first().products[0].category
    assert categories is None


def test_latest_per_key_and_replayed_upsert(spark):
    existing = spark.createDataFrame(
        [("u1", 0, "s0", 1.0), ("u2", 0, "s9", 2.0)], "user_id string, month int, session_id string, v double")
    updates = spark.createDataFrame(
        [("u1", 0, "s1", 5.0, 10), ("u1", 0, "s2", 6.0, 10), ("u1", 0, None, 7.0, 12)],
        "user_id string, month int, session_id string, v double, batch int")
    once = upsert(existing, updates, ["user_id", "month"], ["batch", "session_id"])
    twice = upsert(once, updates, ["user_id", "month"], ["batch", "session_id"])
    expected = {("u1", 0, None, 7.0), ("u2", 0, "s9", 2.0)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected
    dup = spark.createDataFrame([("k", 1, "a"), ("k", 1, "a"), ("k", 2, None)], "k string, o int, s string")
    assert [tuple(r) for r in latest_per_key(dup, ["k"], ["o", "s"]).collect()] == [("k", 2, None)]


def test_work_dir_uses_the_configured_folder(spark):
    from cartflow.session import fresh_dir, work_dir

    folder = work_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert fresh_dir(spark, "x").startswith(folder + "/x-")
    assert spark.range(3).checkpoint(eager=True).count() == 3
