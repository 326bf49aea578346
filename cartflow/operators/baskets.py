"""What is carted together, and how valuable each user is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import to_money
from cartflow.session import fresh_dir


def carts(events: DataFrame) -> DataFrame:
    """One row per event with products: ``user_id`` and its distinct ``ids``."""
    ids = F.array_distinct(F.array_compact(F.transform("products", lambda p: p["id"])))
    return events.select("user_id", ids.alias("ids")).where(F.size("ids") > 0)


def _first(rows: DataFrame, key: str, order: list, n: int) -> DataFrame:
    # Spark keeps the first n rows of each key before it shuffles them.
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def companions(baskets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products found in most carts beside each product.

    Takes :func:`carts`.  Ties go to the companion in fewer carts, then to the
    lesser id.  Each pair is counted once, with the lesser id first, and turned
    round afterwards; a cart yields pairs of its own products only.
    """
    spark, work = baskets.sparkSession, fresh_dir(baskets.sparkSession, "companions")
    # A null id counts all carts.
    baskets.select(F.explode(F.array_append("ids", F.lit(None).cast("string"))).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("carts")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    total = counts.where(F.col("id").isNull()).select("carts").scalar()
    pairs = baskets.select("ids", F.explode("ids").alias("a")).select(
        "a", F.explode(F.filter("ids", lambda b: b > F.col("a"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("carts_together"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "carts_together"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"), "carts_together"))).alias("p")).select("p.*")
    known = both.join(counts.select(F.col("id").alias("companion_id"), F.col("carts").alias("_companion")), "companion_id")
    top = _first(known, "product_id", [F.desc("carts_together"), "_companion", "companion_id"], n)
    confidence = F.col("carts_together") / F.col("carts")
    # Whole numbers are multiplied first, so both directions of a pair agree.
    lift = F.col("carts_together").cast("double") * total / (F.col("carts").cast("double") * F.col("_companion"))
    return top.join(counts.withColumnRenamed("id", "product_id"), "product_id").select(
        "product_id", "rank", "companion_id", "carts_together", confidence.alias("confidence"), lift.alias("lift"))


def recommendations(baskets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products each user never carted that most of their products
    have as a companion; see :func:`companions`."""
    carted = baskets.where(F.col("user_id").isNotNull()).select(
        "user_id", F.explode("ids").alias("product_id")).distinct()
    voted = carted.join(companions(baskets).select("product_id", "companion_id", "carts_together"), "product_id").select(
        "user_id", F.col("companion_id").alias("product_id"), "carts_together", F.lit(False).alias("own"))
    # The user's own products are counted along, which saves a join with all votes.
    fresh = voted.union(carted.select("user_id", "product_id", F.lit(0).cast("long"), F.lit(True))).groupBy(
        "user_id", "product_id").agg(F.count(F.lit(1)).alias("votes"), F.sum("carts_together").alias("carts_together"),
                                     F.max("own").alias("own")).where(~F.col("own"))
    return _first(fresh, "user_id", [F.desc("votes"), F.desc("carts_together"), "product_id"], n).select(
        "user_id", "rank", "product_id", "votes", "carts_together")


def _fifths(users: DataFrame, value: str, total: int):
    """The least values that a fifth, two, three and four fifths of all users
    stay below, as one struct.

    Users are counted per value, values are dealt in ascending blocks, and the
    users before each block are added to the running count inside it, so no
    task sees all values.
    """
    spark, path = users.sparkSession, fresh_dir(users.sparkSession, "value-blocks")
    users.groupBy(value).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(value).withColumn(
        "block", F.spark_partition_id()).write.parquet(path)
    values = spark.read.parquet(path)
    sizes = values.groupBy("block").agg(F.sum("n").alias("size"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("block").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = values.join(before, "block").select(
        value, (F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0))).alias("below"))
    return below.agg(F.struct(*[
        F.min(F.when(5 * F.col("below") >= k * F.lit(total), F.col(value))).alias(f"from_{k + 1}")
        for k in range(1, 5)]).alias("fifths")).scalar()


def rfm_scores(events: DataFrame) -> DataFrame:
    """Every user's last event, sessions and summed amounts, each scored 1 to 5
    by the share of users with a lower value.

    ``events`` carries ``timestamp`` and amounts as written.  Amounts that are
    no number or have more than 16 digits before the point add nothing.
    """
    spark, path = events.sparkSession, fresh_dir(events.sparkSession, "user-totals")
    amount = F.coalesce(to_money("cart_amount"), F.lit(0)).cast("decimal(28,2)")
    events.where(F.col("user_id").isNotNull()).groupBy("user_id", "session_id").agg(
        F.max("timestamp").alias("last_seen"), F.sum(amount).alias("amount")).groupBy("user_id").agg(
        F.max("last_seen").alias("last_seen"), F.count("session_id").alias("sessions"),
        F.sum("amount").cast("decimal(38,2)").alias("cart_amount")).write.parquet(path)
    users = spark.read.parquet(path)
    total = users.count()

    def score(value: str, name: str):
        fifths = _fifths(users, value, total)
        reached = [F.coalesce(F.col(value) >= fifths[f"from_{k}"], F.lit(False)).cast("int") for k in range(2, 6)]
        return (1 + sum(reached[1:], reached[0])).cast("int").alias(name)

    return users.select("user_id", "last_seen", "sessions", "cart_amount", score("last_seen", "recency"),
                        score("sessions", "frequency"), score("cart_amount", "monetary"))


def _by_popularity(baskets: DataFrame) -> DataFrame:
    """``product_id`` and its ``place`` by carts, then id, counted in ordered blocks."""
    spark, path = baskets.sparkSession, fresh_dir(baskets.sparkSession, "popularity")
    order = [F.desc("carts"), F.asc("product_id")]
    baskets.select(F.explode("ids").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("carts")).repartitionByRange(*order).withColumn("block", F.spark_partition_id()).write.parquet(path)
    products = spark.read.parquet(path)
    before = products.groupBy("block").agg(F.count(F.lit(1)).alias("size")).select("block", F.coalesce(F.sum("size").over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return products.join(before, "block").select("product_id", (F.col("before") + F.row_number().over(
        Window.partitionBy("block").orderBy(*order))).alias("place"))


def backtest(past: DataFrame, later: DataFrame, n: int = 10) -> DataFrame:
    """How many products that users first carted later were recommended to them before.

    Both take :func:`carts`.  For each user with carts in both: ``new_products``,
    ``recommended`` (see :func:`recommendations`), ``hits`` among them, and
    ``popular_hits``, the hits of the ``n`` products in most past carts that the
    user had not carted.  A product is among those if at most ``n`` products stand
    up to its place once the user's own are left out, so no list is made for each user.
    """
    spark, work = past.sparkSession, fresh_dir(past.sparkSession, "backtest")

    def carted(baskets: DataFrame) -> DataFrame:
        return baskets.where(F.col("user_id").isNotNull()).select("user_id", F.explode("ids").alias("product_id")).distinct()

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    # A product is the user's own if it was carted before, and new if only later.
    carted(past).select("*", F.lit(True).alias("own")).union(carted(later).select("*", F.lit(False))).groupBy("user_id", "product_id").agg(
        F.max("own").alias("own"), F.min("own").alias("only_past")).write.parquet(f"{work}/products")
    products = spark.read.parquet(f"{work}/products")
    recommendations(past, n).select("user_id", "product_id").write.parquet(f"{work}/recommended")
    recommended = spark.read.parquet(f"{work}/recommended")

    users = products.groupBy("user_id").agg(
        F.count_if("own").alias("owned"), F.count_if(~F.col("only_past")).alias("carted_later"),
        F.count_if(~F.col("own")).alias("new_products")).where("owned > 0 and carted_later > 0").select("user_id", "new_products")
    new = products.where(~F.col("own")).select("user_id", "product_id")
    earlier = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    popular = products.join(_by_popularity(past), "product_id").withColumn(
        "own_before", F.coalesce(F.count_if("own").over(earlier), F.lit(0))).where(~F.col("own") & (F.col("place") - F.col("own_before") <= n))
    out = users
    for rows, name in ((recommended, "recommended"), (recommended.join(new, ["user_id", "product_id"]), "hits"), (popular, "popular_hits")):
        out = out.join(counted(rows, name), "user_id", "left")
    return out.select("user_id", "new_products", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("recommended", "hits", "popular_hits")))
