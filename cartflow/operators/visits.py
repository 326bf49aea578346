"""When users come back, which products rise, and who sent an event without a name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.text import utf8_text
from cartflow.functions.timeparts import utc_date
from cartflow.operators.components import connected_components
from cartflow.session import fresh_dir


def cohorts(events: DataFrame) -> DataFrame:
    """Users by the week of their first event, and how many are seen in each later week.

    ``events`` has ``user_id`` and ``timestamp``; weeks start on Monday,
    00:00 UTC.  Every cohort has a row for each week up to the last one
    with an event, also those in which none of its users came back.  Events are
    reduced to one row for each user and week before anything else.
    """
    weeks = events.where(F.col("user_id").isNotNull()).select(
        "user_id", F.trunc(utc_date("timestamp"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    seen = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    # From here on there is a row for two weeks at most.
    users = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users")))
    grown = seen.groupBy("cohort_week").agg(
        users.alias("users"), F.map_from_entries(F.collect_list(F.struct("week", "active_users"))).alias("active"))
    last = seen.agg(F.max("week")).scalar()
    every = grown.select("cohort_week", "users", "active", F.explode(
        F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    active = F.coalesce(F.element_at("active", F.col("week")), F.lit(0)).cast("long")
    return every.select("cohort_week", F.expr("CAST(datediff(week, cohort_week) / 7 AS INT)").alias("weeks_later"), "users",
                        active.alias("active_users"), (active / F.col("users")).alias("share"))


def rising(carts: DataFrame, n: int = 10, days: int = 7) -> DataFrame:
    """For each day the ``n`` products whose carts rose most above their daily average of the ``days`` before.

    ``carts`` has ``day`` and the distinct product ``ids`` of a cart.  The first
    ``days`` days have no full past and give no row.  Ties go to more carts, then to
    the lesser id.  Each daily count is added to its own day and the days after it,
    so products need no window over their whole history.
    """
    spans = carts.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last")).alias("span")).scalar()
    daily = carts.select("day", F.explode("ids").alias("product_id")).groupBy("day", "product_id").agg(
        F.count(F.lit(1)).alias("carts"))
    spread = daily.select("product_id", "carts", F.posexplode(F.sequence("day", F.date_add("day", days))).alias("later", "day"))
    counts = spread.groupBy("day", "product_id").agg(
        F.sum(F.when(F.col("later") == 0, F.col("carts")).otherwise(0)).alias("carts"),
        F.sum(F.when(F.col("later") > 0, F.col("carts")).otherwise(0)).alias("carts_before"))
    above = days * F.col("carts") - F.col("carts_before")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(above.desc(), F.desc("carts"), "product_id"))
    return counts.where((above > 0) & (F.col("day") >= F.date_add(spans["first"], days)) & (F.col("day") <= spans["last"])).withColumn(
        "rank", rank).where(F.col("rank") <= n).select(
        "day", "rank", "product_id", "carts", "carts_before", (F.col("carts") - F.col("carts_before") / days).alias("rise"))


def recovered_users(events: DataFrame) -> DataFrame:
    """Events that name no user, with the user their record's key or session gives.

    The key counts first.  Else it is the user whom most other events of the session
    name, the lesser id among equals; a null or empty session tells nothing.
    ``events`` has ``key``, ``event_index`` and the record's position.  Sessions are
    reduced to one row each before the join.
    """
    named = events.where(F.col("user_id").isNotNull() & (F.col("session_id") != "")).groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("n")).groupBy("session_id").agg(
        F.min(F.struct(F.negative("n"), "user_id"))["user_id"].alias("by_session"))
    key = F.when(F.length("key") > 0, utf8_text("key"))
    return events.where(F.col("user_id").isNull()).join(named, "session_id", "left").select(
        "topic", "partition", "offset", (F.col("event_index") + 1).alias("place"), "session_id",
        F.coalesce(key, "by_session").alias("user_id"),
        F.when(key.isNotNull(), "key").when(F.col("by_session").isNotNull(), "session").otherwise("none").alias("found_by"))


def linked_users(events: DataFrame) -> DataFrame:
    """The person behind each user id: ids that share a session, directly or through others, are one.

    Returns ``user_id``, ``person_id`` (the person's least id), and the number of
    ``ids`` and ``sessions`` of that person.  Null and empty session ids link
    nothing.  Each id is linked to the least one of its session only, so a session
    with many ids gives no more links than ids.
    """
    spark, path = events.sparkSession, fresh_dir(events.sparkSession, "user-sessions")
    events.where(F.col("user_id").isNotNull()).select(
        "user_id", F.when(F.col("session_id") != "", F.col("session_id")).alias("session_id")).distinct().write.parquet(path)
    seen = spark.read.parquet(path)
    sessions = seen.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.min("user_id").alias("first"))
    links = seen.join(sessions, "session_id").where("user_id != first").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    persons = seen.select("user_id").distinct().join(
        connected_components(links).withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("person_id"))
    # All ids of a session belong to one person, so its least id tells whose it is.
    totals = persons.join(sessions.groupBy(F.col("first").alias("user_id")).agg(F.count(F.lit(1)).alias("n")), "user_id", "left").groupBy(
        "person_id").agg(F.count(F.lit(1)).alias("ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("sessions"))
    return persons.join(totals, "person_id").select("user_id", "person_id", "ids", "sessions")
