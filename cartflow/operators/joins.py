"""Sale lines joined to their totals.

Totals are renamed before any join (both sides carry ``cart_amount``).
Null keys match nothing.

A user or session with very many lines is a hot join key.  Adaptive
skew-join splitting does not apply here, because the totals side has an
aggregate between its shuffle and the join, so hot keys are salted
explicitly.  All lines are thought of as even pieces, ``PIECES`` for each
shuffle partition.  A key with more lines than one piece gets as many salts as
it fills pieces, by the totals' own line counts; fewer keys than pieces can be
that large, so they are broadcast.  Each hot line gets one of its key's salts
from a hash of the line and its record's position, and each hot total is
repeated once per salt.  Other keys keep salt 0.  The hash is deterministic, so
a retried task salts its lines the same way.

Lines come from parsed messages and are read several times, so they are stored
first.  Where a line needs only its own key's totals, these are summed where the
lines of that key meet, so that lines are shuffled once and totals never.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.session import stored

LINE_COLUMNS = ("user_id", "session_id", "product_category", "product_id", "cart_amount", "price")

POSITION = ("topic", "partition", "offset")

# Salted keys are cut into pieces of this fraction of a task's even share, so
# that chance puts about equally many lines into every task.
PIECES = 8

# Lines are counted by this many hashes of their keys before they are counted by key.
HASHES = 1 << 16


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows,
    else returned as is for a shuffle join.  The bound is checked with a
    count over at most ``max_rows + 1`` rows."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def line_frame(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_COLUMNS)


def placed_lines(lines: DataFrame) -> DataFrame:
    """The line columns and, where ``lines`` has it, the position of the record,
    which tells identical lines apart when they are salted."""
    return lines.select(*LINE_COLUMNS, *(c for c in POSITION if c in lines.columns))


def totals(lines: DataFrame, keys, required=None) -> DataFrame:
    """Summed line amounts and prices per ``keys``.  Rows where a key named
    in ``required`` (default: all keys) is null are left out, as they can
    match nothing; other null keys form their own groups."""
    keys = list(keys)
    cond = F.lit(True)
    for k in (keys if required is None else list(required)):
        cond = cond & F.col(k).isNotNull()
    return (lines.where(cond).groupBy(*keys)
            .agg(F.sum("cart_amount").alias("total_cart_amount"),
                 F.sum("price").alias("total_product_price"),
                 F.count(F.lit(1)).alias("_lines")))


def hot_keys(totals_with_lines: DataFrame, keys, pieces: int) -> DataFrame:
    """Values of ``keys`` with more lines than one of ``pieces`` even pieces of
    all lines, and ``_salts``, the number of pieces they fill.  Fewer than
    ``pieces`` rows."""
    keys = list(keys)
    per_key = totals_with_lines.groupBy(*keys).agg(F.sum("_lines").alias("_n"))
    filled = F.col("_n") * F.lit(pieces) / totals_with_lines.agg(F.sum("_lines")).scalar()
    return per_key.select(*keys, F.ceil(filled).cast("int").alias("_salts")).where("_salts > 1")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder.  Used for
    totals, which are read three times (hot keys, their share, the join) and
    would otherwise be recomputed from the raw messages each time."""
    from cartflow.session import work_dir

    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def salted_join(lines: DataFrame, totals_with_lines: DataFrame, keys, tasks: int | None = None) -> DataFrame:
    """Inner join of lines and totals on ``keys`` with hot keys salted for
    ``tasks`` tasks (default: the session's shuffle partitions).
    The totals are materialized first (see :func:`materialized`)."""
    keys = list(keys)
    tasks = tasks or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals_with_lines = materialized(totals_with_lines)
    hot = F.broadcast(hot_keys(totals_with_lines, keys, tasks * PIECES))
    salts = F.coalesce("_salts", F.lit(1))
    salted_lines = (lines.join(hot, keys, "left")
                    .withColumn("_salt", F.pmod(F.xxhash64(*lines.columns), salts).cast("int"))
                    .drop("_salts"))
    salted_totals = (totals_with_lines.drop("_lines").join(hot, keys, "left")
                     .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts"))
    return salted_lines.join(salted_totals, keys + ["_salt"], "inner").drop("_salt")


def _hot_totals(lines: DataFrame, keys: list[str], pieces: int) -> DataFrame:
    """The totals of the keys with more lines than one of ``pieces`` even pieces,
    and ``_salts``, the number of pieces they fill.

    Lines are counted by a hash of the key first.  Only the few hashes that are
    large enough to hold such a key are summed by key.
    """
    share = lines.agg(F.count(F.lit(1)) / F.lit(pieces)).scalar()
    by_hash = F.pmod(F.xxhash64(*keys), F.lit(HASHES)).alias("_hash")
    full = lines.groupBy(by_hash).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > share).select("_hash")
    suspects = lines.withColumn("_hash", by_hash).join(F.broadcast(full), "_hash", "left_semi")
    return totals(suspects, keys).where(F.col("_lines") > share).select(
        *keys, F.ceil(F.col("_lines") / share).cast("int").alias("_salts"),
        F.col("total_cart_amount").alias("_amount"), F.col("total_product_price").alias("_price"))


def with_own_totals(lines: DataFrame, keys) -> DataFrame:
    """Each line whose ``keys`` are not null with the totals of its key.  A hot
    key's lines are spread by salts and get totals summed beforehand."""
    keys = list(keys)
    lines = stored(placed_lines(lines).dropna(subset=keys), "lines")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(stored(_hot_totals(lines, keys, tasks * PIECES), "hot-totals"))
    salted = lines.join(hot, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*lines.columns), F.coalesce("_salts", F.lit(1))).cast("int")).repartition(*keys, "_salt")
    own = Window.partitionBy(*keys, "_salt")

    def total(column: str, hot_total: str):
        return F.when(F.col("_salts").isNull(), F.sum(column).over(own)).otherwise(F.col(hot_total))
    return salted.select(*LINE_COLUMNS, total("cart_amount", "_amount").alias("total_cart_amount"),
                         total("price", "_price").alias("total_product_price"))


def join_on_user(lines: DataFrame) -> DataFrame:
    """Each line paired with every session total of its user."""
    lines = stored(placed_lines(lines).where(F.col("user_id").isNotNull()), "lines")
    t = totals(lines, ["user_id", "session_id"], required=["user_id"]).withColumnRenamed("session_id", "total_session_id")
    return salted_join(lines, t, ["user_id"]).select(
        *LINE_COLUMNS, "total_session_id", "total_cart_amount", "total_product_price")


def join_on_session(lines: DataFrame) -> DataFrame:
    """Each line with its own session's totals."""
    return with_own_totals(lines, ["user_id", "session_id"])


def join_on_product(lines: DataFrame) -> DataFrame:
    """Each line with the totals of its product within its session."""
    return with_own_totals(lines, ["user_id", "session_id", "product_id"])


def join_filtered(lines: DataFrame) -> DataFrame:
    """Lines with their session totals where the doubled price exceeds the
    session's summed price.  Null or NaN on either side fails the test
    (Spark orders NaN above every number, so it is excluded explicitly)."""
    joined = join_on_session(lines)
    price, total = F.col("price"), F.col("total_product_price")
    return joined.where(~F.isnan(price) & ~F.isnan(total) & (price * 2 > total))


def cross_join_totals(lines: DataFrame) -> DataFrame:
    """Every line with the grand totals of all lines.

    The totals are a one-row aggregate attached as a scalar subquery, so no
    join is planned and the line side is never shuffled.
    """
    grand = lines.agg(F.struct(F.sum("cart_amount").alias("a"),
                               F.sum("price").alias("p")).alias("g"))
    return (line_frame(lines).withColumn("_g", grand.scalar())
            .select(*LINE_COLUMNS, F.col("_g.a").alias("total_cart_amount"),
                    F.col("_g.p").alias("total_product_price")))
