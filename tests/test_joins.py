"""Join rules on a few sale lines made up for the test."""

from __future__ import annotations

import math

from cartflow.operators import joins
from cartflow.plans import joins as jobs
from tests.helpers import envelope_rows, write_cart_folder

LINES = [
    # user, session, category, product, amount, price
    ("u1", "s1", "shoes", "p1", 10.0, 4.0),
    ("u1", "s1", "hats", "p2", 10.0, 1.0),
    ("u1", None, "bags", "p3", 5.0, 5.0),
    (None, "s9", "misc", "p4", 1.0, 1.0),
    ("u2", "s2", "misc", "p5", 2.0, float("nan")),
]
SCHEMA = ("user_id string, session_id string, product_category string, product_id string, "
          "cart_amount double, price double")


def test_join_on_user_pairs_every_session_total(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    got = sorted(((r.product_id, r.total_session_id, r.total_cart_amount)
                  for r in joins.join_on_user(df).collect()), key=repr)
    assert got == sorted([("p1", "s1", 20.0), ("p1", None, 5.0), ("p2", "s1", 20.0),
                          ("p2", None, 5.0), ("p3", "s1", 20.0), ("p3", None, 5.0),
                          ("p5", "s2", 2.0)], key=repr)


def test_join_on_session_drops_null_keys(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    got = {r.product_id for r in joins.join_on_session(df).collect()}
    assert got == {"p1", "p2", "p5"}


def test_join_filtered_rejects_nan(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    got = {r.product_id for r in joins.join_filtered(df).collect()}
    assert got == {"p1"}


def test_grand_totals_propagate_nan(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    rows = joins.cross_join_totals(df).collect()
    assert len(rows) == len(LINES)
    assert all(r.total_cart_amount == 28.0 and math.isnan(r.total_product_price) for r in rows)


def test_own_totals_shuffle_lines_once(spark):
    # Made up for the test: half of all lines are one product of one session.
    hot = [("u1", "s1", "shoes", "p1", 1.0, 2.0)] * 400
    rest = [(f"v{n % 90}", "s1", "hats", f"p{n}", 3.0, None) for n in range(400)]
    joined = joins.join_on_product(spark.createDataFrame(hot + rest + LINES, SCHEMA))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    rows = joined.collect()
    assert len(rows) == 400 + 400 + 3
    assert {(r.total_cart_amount, r.total_product_price) for r in rows if r.price == 2.0} == {(410.0, 804.0)}
    assert all((r.total_cart_amount, r.total_product_price) == (3.0, None) for r in rows if r.price is None)


def test_totals_of_a_user_parse_messages_once(spark, tmp_path):
    message = '{"user_id":"u","session_id":"s","cart_amount":"1","products":[{"id":"p","price":"2","category":["x"]}]}'
    joined = jobs.join_on_user(spark, write_cart_folder(spark, str(tmp_path), envelope_rows([message] * 3)))
    assert "from_json" not in joined._jdf.queryExecution().toString()
    assert [r.total_product_price for r in joined.collect()] == [6.0] * 3
