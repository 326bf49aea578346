"""Hand-checked results on ten small messages covering the row-level rules.

The messages are made up for the test: two carts of one user, JSON numbers
instead of text, empty and null amounts, an unparsable price, empty product
and category lists, a missing user and a record that is not JSON.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cartflow.plans import affinity, streams
from tests.helpers import T0, envelope_rows, write_cart_folder

MESSAGES = [
    '{"user_id":"u1","session_id":"s1","cart_amount":"30.0","products":[{"id":"p1","name":"Shoe","price":"10.0","category":["shoes","sport"],"imgUrl":"i1","url":"l1"},{"id":"p2","name":"Hat","price":"20.0","category":["hats"],"imgUrl":"i2","url":"l2"}]}',
    '{"user_id":"u1","session_id":"s2","cart_amount":"5.5","products":[{"id":"p3","price":"5.5","category":["bags"]}]}',
    '{"user_id":"u1","session_id":"s1","cart_amount":10,"products":[{"id":"p1","price":10,"category":["shoes"]}]}',
    '{"user_id":"u2","session_id":"s3","cart_amount":"","products":[{"id":"p1","price":"10.0","category":["shoes"]}]}',
    '{"user_id":"u3","session_id":"s4","cart_amount":null,"products":[{"id":"p2","price":"20.0","category":["hats"]}]}',
    '{"user_id":"u4","session_id":"s5","cart_amount":"0","products":[{"id":"p4","price":"n/a","category":["misc"]}]}',
    '{"user_id":"u5","session_id":"s6","cart_amount":"7","products":[]}',
    '{"user_id":"u6","session_id":"s7","cart_amount":"8","products":[{"id":"p5","price":"8","category":[]}]}',
    '{"session_id":"s8","cart_amount":"4","products":[{"price":"4","category":["misc"]}]}',
    "not json",
]


@pytest.fixture(scope="module")
def one_batch(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden_one"))
    return write_cart_folder(spark, folder, envelope_rows(MESSAGES))


@pytest.fixture(scope="module")
def two_batches(spark, tmp_path_factory):
    # Offsets 0-1 in one 2-second batch, offsets 2-9 in the next.
    folder = str(tmp_path_factory.mktemp("golden_two"))
    later = T0 + dt.timedelta(seconds=2)
    rows = envelope_rows(MESSAGES[:2]) + envelope_rows(MESSAGES[2:], start=later, first_offset=2)
    return write_cart_folder(spark, folder, rows)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_purchase_affinity(spark, one_batch):
    got = rows_of(affinity.purchase_affinity(spark, one_batch),
                  "user_id", "session_id", "cart_amount", "product_price", "product_ids")
    assert got == sorted([
        ("u1", "s1", 100.0, 50.0, "p1,p1,p1,p2"),
        ("u1", "s2", 5.5, 5.5, "p3"),
        ("u2", "s3", None, 10.0, "p1"),
        ("u4", "s5", 0.0, None, "p4"),
        (None, "s8", 4.0, 4.0, ""),
    ], key=repr)


def test_product_affinity(spark, one_batch):
    got = rows_of(affinity.product_affinity(spark, one_batch),
                  "user_id", "session_id", "product_category", "product_id", "cart_amount", "product_price")
    assert got == sorted([
        ("u1", "s1", "shoes", "p1", 40.0, 20.0),
        ("u1", "s1", "sport", "p1", 30.0, 10.0),
        ("u1", "s1", "hats", "p2", 30.0, 20.0),
        ("u1", "s2", "bags", "p3", 5.5, 5.5),
        ("u2", "s3", "shoes", "p1", None, 10.0),
        ("u4", "s5", "misc", "p4", 0.0, None),
        (None, "s8", "misc", None, 4.0, 4.0),
    ], key=repr)


def test_count_once(spark, one_batch):
    got = {(r.user_id, r.session_id): (r.cart_amount, r.product_price, r.product_ids)
           for r in affinity.purchase_affinity_count_once(spark, one_batch).collect()}
    assert got[("u1", "s1")] == (40.0, 40.0, "p1,p1,p2")


def test_stamp_of_batch(spark, one_batch):
    row = affinity.purchase_affinity_per_batch(spark, one_batch).where("user_id = 'u1'").first()
    assert (row.year, row.month, row.day, row.hour, row.min) == (2024, 0, 31, 23, 59)


def test_keyed_table_one_batch(spark, one_batch):
    got = rows_of(streams.cart_affinity_stream(spark, one_batch), "user_id", "session_id")
    assert got == sorted([("u1", "s2"), ("u2", "s3"), ("u4", "s5")], key=repr)


def test_keyed_table_later_batch_replaces(spark, two_batches):
    rows = {r.user_id: r for r in streams.cart_affinity_stream(spark, two_batches).collect()}
    u1 = rows["u1"]
    assert (u1.session_id, u1.cart_amount, u1.product_price, u1.product_ids) == ("s1", 10.0, 10.0, "p1")
