"""Approximate jobs against exact brute-force answers at sf0.01."""

from __future__ import annotations

import math

import pytest

from cartflow.plans import approx
from cartflow.plans.reference_sql import NUMBER, with_events, with_lines
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


def test_distinct_users_per_hour_within_five_percent(spark, sf001, duck):
    got = {r.hour_start.replace(tzinfo=None): r.users
           for r in approx.approx_distinct_users_per_hour(spark, sf001).collect()}
    exact = dict(duck.sql(with_events("""
        SELECT CAST(date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS TIMESTAMP), count(DISTINCT user_id)
        FROM ev WHERE user_id IS NOT NULL GROUP BY 1""")).fetchall())
    assert set(got) == set(exact)
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n, hour


def test_daily_quantiles_within_rank_error(spark, sf001, duck):
    got = {r.day: r for r in approx.approx_cart_amount_quantiles(spark, sf001).collect()}
    amounts = duck.sql(with_events("""
        SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, list(a ORDER BY a) FROM (
          SELECT "timestamp", """ + NUMBER.format(t="cart_amount_text") + """ AS a FROM ev)
        WHERE a IS NOT NULL AND NOT isnan(a) AND NOT isinf(a) GROUP BY 1""")).fetchall()
    assert set(got) == {day for day, _ in amounts}
    for day, values in amounts:
        row = got[day]
        n = len(values)
        assert row.events == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (day, q)


def test_frequent_products_bounds(spark, sf001, duck):
    got = {r.product_id: r.lines for r in approx.approx_frequent_products(spark, sf001).collect()}
    counts = dict(duck.sql(with_lines(
        "SELECT product_id, count(*) FROM lines WHERE product_id IS NOT NULL GROUP BY 1")).fetchall())
    total = sum(counts.values())
    for product, n in counts.items():
        if n > 0.005 * total:
            assert product in got
        if n <= 0.004 * total:
            assert product not in got
    for product, lines in got.items():
        assert math.isclose(lines, counts[product], abs_tol=0.001 * total)
