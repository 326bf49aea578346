"""Schemas of the record envelope, the cart event and the output tables."""

from pyspark.sql import types as T

# The message-bus record as Spark's Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One product inside a cart.  Scalars are read as text: a JSON number keeps
# its digits and a JSON string its content, so numbers are parsed later.
PRODUCT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("imgUrl", T.StringType()),
    T.StructField("url", T.StringType()),
])

# The product fields that affinity needs.  Names and links can be kilobytes
# long; a parse without them skips their text.
PRODUCT_CORE = T.StructType([PRODUCT[name] for name in ("id", "price", "category")])

# One cart event.  Field names match exactly (``User_Id`` is not ``user_id``).
CART_EVENT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("cart_amount", T.StringType()),
    T.StructField("products", T.ArrayType(PRODUCT)),
])

# Fields every cart event is expected to carry.
KNOWN_FIELDS = ("user_id", "session_id", "cart_amount", "products")

TEXT_LINE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

STAMP_COLUMNS = ("year", "month", "day", "hour", "min")

PURCHASE_AFFINITY_COLUMNS = (
    "user_id", "session_id", "cart_amount", "product_price", "product_ids")

PRODUCT_AFFINITY_COLUMNS = (
    "user_id", "session_id", "product_category", "product_id",
    "cart_amount", "product_price")

SALE_LINE_COLUMNS = (
    "user_id", "session_id", "cart_amount", "product_category", "product_id",
    "imgurl", "product_name", "price", "product_url")
