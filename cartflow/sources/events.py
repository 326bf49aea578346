"""Parsing cart JSON carried in record values.

A value is UTF-8 JSON holding one event object or an array of them.  Field
names match exactly.  Scalars are kept as text (see ``schemas.CART_EVENT``),
so ``"12.50"`` and ``12.5`` both arrive, and numbers are parsed later.

Two parsers are offered.  :func:`parse_events` uses the declared schema and
is the fast path every affinity job takes.  :func:`event_fields` parses into
``VARIANT`` to see every top-level field with its JSON type, including fields
the schema does not know and the difference between a missing field and a
JSON null; it serves the profiling jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions.text import utf8_text
from cartflow.schemas import CART_EVENT, PRODUCT, PRODUCT_CORE

EVENT_COLUMNS = tuple(f.name for f in CART_EVENT.fields)

STRICT = {"allowSingleQuotes": "false"}


# A number after one of these keys.  Inside a text the key's closing quote
# would be escaped, so texts never match.
_BARE_AMOUNT = r'"(cart_amount|price)"(\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def valid_json_container(text: Column) -> Column:
    """True when ``text`` is one whole JSON object or array.

    The text is only tokenized.  As an element of an array it must leave that
    array with exactly two elements, which rules out text after its end.
    """
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return text.rlike(r"^\s*[\[{]") & F.coalesce(whole, F.lit(False))


def amounts_as_written(text: Column) -> Column:
    """The message with quotes around amounts and prices that are JSON
    numbers.  A parsed number would lose its form (``188.30``, ``1e3``) and
    its digits beyond those of a double."""
    return F.regexp_replace(text, _BARE_AMOUNT, '"$1"$2"$3"')


def _object_elements(text: Column) -> Column:
    # The object elements of a JSON array, as variants.
    elements = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    return F.filter(elements,
                    lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())


def event_schema(core: bool = False) -> T.StructType:
    """The cart event; ``core`` leaves out product names and links."""
    products = T.StructField("products", T.ArrayType(PRODUCT_CORE if core else PRODUCT))
    return T.StructType([products if f.name == "products" else f for f in CART_EVENT])


def _product_by_product(text: Column, event: T.StructType) -> Column:
    # from_json drops a whole list when one element is not an object.  Here
    # each element is parsed alone, and one that is no object becomes null.  A
    # text that holds an object is told from one by its type.
    loose = lambda element: T.ArrayType(T.StructType([
        T.StructField(f.name, T.ArrayType(element)) if f.name == "products" else f for f in event]))
    product = event["products"].dataType.elementType
    typed = F.from_json(text, loose(T.VariantType()), STRICT)

    def parse(e: Column, place: Column) -> Column:
        is_object = lambda i: F.try_variant_get(
            F.get(F.get(typed, place)["products"], i), "$", "map<string,variant>").isNotNull()
        products = F.transform(e["products"], lambda p, i: F.when(is_object(i), F.from_json(p, product, STRICT)))
        return F.when(e.isNotNull(), F.struct(*[
            (products if f.name == "products" else e[f.name]).alias(f.name) for f in event]))
    return F.transform(F.from_json(text, loose(T.StringType()), STRICT), parse)


def _parsed(text: Column, core: bool = False, sent: Column | None = None) -> Column:
    # `sent` is the message before its numbers were put in quotes, which would
    # hide that one is no JSON number.
    # An object parses as a one-element array and an array of objects as
    # its elements; a JSON scalar gives null, i.e. no event.  Malformed text
    # is ruled out first: given a truncated message, from_json would return
    # the readable prefix as an event.  from_json rejects a whole array when
    # one element is not an object; only then are the object elements cast
    # one by one from VARIANT.
    event = event_schema(core)
    mixed = F.transform(_object_elements(text),
                        lambda e: F.try_variant_get(e, "$", event.simpleString()))
    parsed = F.coalesce(F.from_json(text, T.ArrayType(event), STRICT),
                        F.when(F.json_array_length(text) > 0, mixed))

    def with_products(events: Column) -> Column:
        unread = text.rlike(r'"products"\s*:\s*\[') & F.exists(events, lambda e: e["products"].isNull())
        return F.when(unread, F.coalesce(_product_by_product(text, event), events)).otherwise(events)
    # As the one element of an array, a message is parsed once for all uses.
    parsed = F.get(F.transform(F.array(parsed), with_products), F.lit(0))
    # A JSON null inside an array parses as a null element, not an event.
    return F.when(valid_json_container(text if sent is None else sent), F.filter(parsed, lambda e: e.isNotNull()))


def _texts(records: DataFrame, keep: list[str], value: str, as_written: bool) -> DataFrame:
    # The text is projected once, so the decode is not repeated for the
    # validity check and the parse.
    text = utf8_text(value)
    return records.select(*keep, text.alias("_text"),
                          (amounts_as_written(text) if as_written else text).alias("_message"))


def parse_events(records: DataFrame, keep=("topic", "partition", "offset", "timestamp"),
                 value: str = "value", core: bool = False, as_written: bool = False) -> DataFrame:
    """One row per cart event: the ``keep`` columns, ``event_index`` (position
    among the message's events, 0 for a lone object) and the event's fields.

    ``core`` skips product names and links.  ``as_written`` keeps the digits of
    amounts and prices that are JSON numbers; callers that only read them as
    doubles do without.
    """
    keep = list(keep)
    exploded = _texts(records, keep, value, as_written).select(
        *keep, F.posexplode(_parsed(F.col("_message"), core, F.col("_text"))).alias("event_index", "event"))
    return exploded.select(*keep, "event_index", *[f"event.{c}" for c in EVENT_COLUMNS])


def parse_events_with_corrupt(records: DataFrame,
                              keep=("topic", "partition", "offset", "timestamp"),
                              value: str = "value") -> DataFrame:
    """As :func:`parse_events` with amounts as written, plus one row per record
    that yields no event, whose fields are null and whose ``corrupt_record``
    is the value text."""
    keep = list(keep)
    parsed = _texts(records, keep, value, True).select(
        *keep, "_text", _parsed(F.col("_message"), sent=F.col("_text")).alias("_events"))
    events = F.when(F.size("_events") > 0, F.col("_events"))
    exploded = parsed.select(
        *keep, "_text", F.posexplode_outer(events).alias("event_index", "event"))
    return exploded.select(
        *keep, "event_index", *[f"event.{c}" for c in EVENT_COLUMNS],
        F.when(F.col("event").isNull(), F.col("_text")).alias("corrupt_record"))


def event_texts(text: Column) -> Column:
    """Every event of a message as JSON text with all its fields; null for a
    message that is no JSON object or array."""
    events = F.when(text.rlike(r"^\s*\{"), F.array(text)).otherwise(F.transform(_object_elements(text), lambda e: F.to_json(e)))
    return F.when(valid_json_container(text), events)


def _variant_events(v: Column) -> Column:
    # Objects of a parsed message as variants: the message itself when it is
    # an object, the object elements when it is an array, else nothing.
    as_object = F.try_variant_get(v, "$", "map<string,variant>")
    elements = F.try_variant_get(v, "$", "array<variant>")
    objects = F.filter(
        elements, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())
    return F.when(as_object.isNotNull(), F.array(v)).otherwise(objects)


def json_type(v: Column) -> Column:
    """The JSON type of a variant value: string, number, boolean, null,
    array or object."""
    scalar = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), F.lit("null"))
            .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit("object"))
            .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
            .when(scalar == F.lit("STRING"), F.lit("string"))
            .when(scalar == F.lit("BOOLEAN"), F.lit("boolean"))
            .otherwise(F.lit("number")))


def event_maps(records: DataFrame, keep=("topic", "partition", "offset", "timestamp"),
               value: str = "value") -> DataFrame:
    """One row per event: the ``keep`` columns, ``event_index`` and
    ``fields``, a map from each top-level field name (as written) to its
    value as VARIANT.  A missing field is absent from the map, while a JSON
    null is present with a variant null."""
    keep = list(keep)
    # The message is parsed once into a column; the generator reads it.
    texts = records.select(*keep, utf8_text(value).alias("_text"))
    parsed = texts.select(*keep, F.when(
        valid_json_container(F.col("_text")), F.try_parse_json("_text")).alias("_v"))
    events = parsed.select(*keep, F.posexplode(_variant_events(F.col("_v"))).alias("event_index", "ev"))
    return events.select(*keep, "event_index",
                         F.try_variant_get("ev", "$", "map<string,variant>").alias("fields"))


def event_fields(records: DataFrame, keep=("topic", "partition", "offset", "timestamp"),
                 value: str = "value") -> DataFrame:
    """One row per top-level field of each event: the ``keep`` columns,
    ``event_index``, ``field`` (as written), ``json_type`` and ``field_value``
    (VARIANT).  Events without fields give no row."""
    keep = list(keep)
    fields = event_maps(records, keep, value).select(
        *keep, "event_index", F.explode("fields").alias("field", "field_value"))
    return fields.withColumn("json_type", json_type(F.col("field_value")))


def event_key_names(value: str = "value", text: Column | None = None) -> Column:
    """Top-level field names of every event in the message, as one array.

    Cheaper than :func:`event_fields` when only names matter: an object's
    keys are listed without building its values.  ``text`` may be given
    when the decoded value is already a column.
    """
    text = utf8_text(value) if text is None else text
    object_keys = F.json_object_keys(text)
    array_keys = F.flatten(F.transform(
        _object_elements(text),
        lambda e: F.map_keys(F.try_variant_get(e, "$", "map<string,variant>"))))
    return F.when(valid_json_container(text), F.coalesce(object_keys, array_keys))
