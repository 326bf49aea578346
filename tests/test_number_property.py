"""The numeric-text rule against plain Python on random strings."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cartflow.functions.numbers import parse_number, to_money

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
PIECES = st.sampled_from(["0", "1", "7", "42", ".", "-", "+", "e", "E", " ", ",", "NaN", "n", "a", "\t"])
TEXTS = st.lists(PIECES, max_size=6).map("".join)


def expected(text):
    t = text.strip(" ")
    if DECIMAL.fullmatch(t):
        return float(t)
    if t == "NaN":
        return "nan"
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXTS, min_size=50, max_size=200))
def test_parse_number_matches_rule(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number("t").alias("n"))
    for r in rows.collect():
        got = "nan" if isinstance(r.n, float) and math.isnan(r.n) else r.n
        want = expected(r.t)
        if isinstance(want, float) and isinstance(got, float):
            assert math.isclose(got, want, rel_tol=1e-12) or (math.isinf(got) and math.isinf(want)), r.t
        else:
            assert got == want, r.t


@settings(max_examples=3, deadline=None)
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False), min_size=20, max_size=100))
def test_money_rounds_half_up(spark, values):
    texts = [f" {v} " for v in values]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(to_money("t")).collect()]
    assert got == [Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for v in values]
