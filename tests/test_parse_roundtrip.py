"""Cart parsing against a plain-Python reading of the same rules, on
generated messages.  Every message here is made up for the test."""

from __future__ import annotations

import json
import math
import random
import re

from cartflow.operators import lines as ln
from cartflow.schemas import ENVELOPE
from cartflow.sources.events import parse_events
from tests.helpers import envelope_rows

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
MISSING = object()


def amount_form(rng):
    return rng.choice([
        lambda: f"{rng.randrange(1, 50000) / 100:.2f}",
        lambda: rng.randrange(1, 50000) / 100,
        lambda: rng.randrange(1, 500),
        lambda: f" {rng.randrange(1, 9000) / 100:.2f} ",
        lambda: "", lambda: "0", lambda: f"-{rng.randrange(1, 900) / 10:.1f}",
        lambda: "NaN", lambda: "12,50", lambda: "n/a", lambda: None, lambda: MISSING,
        lambda: True, lambda: [1, 2],
    ])()


def product(rng):
    p = {}
    if rng.random() < 0.9:
        p["id"] = f"P{rng.randrange(40)}"
    p["name"] = rng.choice(["Küchen tray", "mug", "çift rug " * rng.randrange(1, 4)])
    price = amount_form(rng)
    if price is not MISSING:
        p["price"] = price
    p["category"] = rng.choice([
        lambda: [rng.choice(["shoes", " Shoes", "Küche", "hats"]) for _ in range(rng.randrange(0, 4))],
        lambda: "shoes", lambda: None, lambda: MISSING])()
    if p["category"] is MISSING:
        del p["category"]
    if rng.random() < 0.7:
        p["url"] = "u"
    return p


def event(rng):
    e = {}
    user = rng.choice(["a", "b", "B ", None, MISSING, "case"])
    if user == "case":
        e["User_Id"] = "c"
    elif user is not MISSING:
        e["user_id"] = user
    e["session_id"] = rng.choice(["s1", "s2", None])
    amount = amount_form(rng)
    if amount is not MISSING:
        e["cart_amount"] = amount
    products = rng.choice([lambda: [product(rng) for _ in range(rng.randrange(0, 4))],
                           lambda: None, lambda: MISSING])()
    if products is not MISSING:
        e["products"] = products
    return e


def message(rng):
    kind = rng.random()
    if kind < 0.6:
        return json.dumps(event(rng))
    if kind < 0.75:
        items = [event(rng) for _ in range(rng.randrange(1, 4))]
        if rng.random() < 0.3:
            items.insert(rng.randrange(len(items) + 1), rng.choice([5, "x", None, [1]]))
        return json.dumps(items)
    if kind < 0.85:
        text = json.dumps(event(rng))
        return text[: rng.randrange(1, len(text))]
    return rng.choice(["ping", "", None, "5", '"s"', "null", "[]", "[1,2]"])


def reference_events(text):
    if text is None:
        return []
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list):
        return [e for e in doc if isinstance(e, dict)]
    return []


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def as_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        t = v.strip(" ")
        if DECIMAL.fullmatch(t):
            return float(t)
        if t == "NaN":
            return float("nan")
    return None


def reference_lines(texts):
    out = []
    for text in texts:
        for e in reference_events(text):
            if e.get("cart_amount") is None:
                continue
            products = e.get("products")
            if not isinstance(products, list):
                continue
            for p in products:
                categories = p.get("category")
                if not isinstance(categories, list):
                    continue
                for c in categories:
                    out.append((as_text(e.get("user_id")), as_text(e.get("session_id")),
                                as_number(e["cart_amount"]), c, as_text(p.get("id")),
                                as_number(p.get("price"))))
    return out


def key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_events_and_lines_match_reference(spark):
    rng = random.Random(20250101)
    texts = [message(rng) for _ in range(600)]
    records = spark.createDataFrame(envelope_rows(texts), ENVELOPE)
    events = parse_events(records, keep=["offset"])
    got_events = sorted(((r.offset, r.event_index, r.user_id, r.session_id, r.cart_amount)
                         for r in events.collect()), key=repr)
    want_events = sorted(((i, j, as_text(e.get("user_id")), as_text(e.get("session_id")),
                           as_text(e.get("cart_amount")))
                          for i, t in enumerate(texts) for j, e in enumerate(reference_events(t))),
                         key=repr)
    assert got_events == want_events
    got_lines = sorted((key(tuple(r)) for r in ln.sale_lines(events).select(
        "user_id", "session_id", "cart_amount", "product_category", "product_id", "price").collect()),
        key=repr)
    assert got_lines == sorted((key(r) for r in reference_lines(texts)), key=repr)
