"""Messages at the edges of JSON.  All of them are made up for these tests."""

from __future__ import annotations

import re
from cartflow.schemas import ENVELOPE
from cartflow.sinks.tables import read_text_lines, write_text_lines
from cartflow.sources.events import event_fields, parse_events, parse_events_with_corrupt
from tests.helpers import envelope_rows


def records(spark, messages):
    return spark.createDataFrame(envelope_rows(messages), ENVELOPE)


def test_numbers_keep_their_form(spark):
    amounts = ["188.30", "100.0", "1e3", "123456789012345678.25", "-0.50"]
    messages = [f'{{"cart_amount": {a}, "note": "\\"price\\": 5.0", "products": [{{"price":{a}}}]}}' for a in amounts]
    rows = parse_events(records(spark, messages), ["offset"], as_written=True).orderBy("offset").collect()
    assert [r.cart_amount for r in rows] == amounts
    assert [r.products[0].price for r in rows] == amounts


def test_numbers_that_are_not_json_give_no_event(spark):
    broken = [f'{{"cart_amount":{n},"products":[{{"price":1}}]}}' for n in ("12-3", "1.2.3", "007", "1e", "5.", "-", "1e+")]
    df = records(spark, [*broken, '{"cart_amount":-0.5e-3}'])
    for as_written in (True, False):
        assert [r.offset for r in parse_events(df, ["offset"], as_written=as_written).collect()] == [len(broken)]
    corrupt = parse_events_with_corrupt(df, ["offset"]).where("corrupt_record is not null").orderBy("offset")
    assert [r.corrupt_record for r in corrupt.collect()] == broken


def test_a_text_that_holds_an_object_is_no_product(spark):
    messages = ['{"products":["{\\"id\\":\\"px\\"}",{"id":"q"}]}', '[{"products":[{"id":"r"},"{}"]},{"user_id":"u","products":null}]']
    for as_written in (True, False):
        rows = parse_events(records(spark, messages), ["offset"], as_written=as_written).orderBy("offset", "event_index").collect()
        assert [[p and p.id for p in r.products or []] for r in rows] == [[None, "q"], ["r", None], []]


def test_a_stray_product_loses_no_others(spark):
    message = '{"cart_amount":2,"products":[{"id":"p","category":["x"]},5,"s",null,{"id":"q","category":"y"}]}'
    for core in (False, True):
        [row] = parse_events(records(spark, [message]), ["offset"], core=core).collect()
        assert [p and p.id for p in row.products] == ["p", None, None, None, "q"]
        assert row.products[0].category == ["x"]


def test_a_repeated_field_counts_once_with_its_last_value(spark):
    df = records(spark, ['{"user_id":"g","user_id":"h"}'])
    assert parse_events(df, ["offset"]).first().user_id == "h"
    assert event_fields(df, ["offset"]).count() == 1


def test_archived_texts_come_back_whole(spark, tmp_path):
    texts = ["a,b", "two\nlines", "carriage\r\nreturn", "\x1e", "\x1en", "\x1e\n\x1es", "", "\n"]
    write_text_lines(spark.createDataFrame([(t,) for t in texts], "line string"), f"{tmp_path}/log")
    assert sorted(r.line for r in read_text_lines(spark, f"{tmp_path}/log", "line").collect()) == sorted(texts)


def test_a_message_is_parsed_once(spark):
    plan = parse_events(records(spark, ["{}"]), ["offset"])._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"from_json\(ArrayType\(StructType\((?:StructField\(\w+,StringType,true\),)+"
                          r"StructField\(products,ArrayType\(StructType", plan)) == 1
