"""Jobs on users' visits and on demand from day to day.  Redelivered copies count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.functions.timeparts import utc_date
from cartflow.operators import baskets, visits
from cartflow.plans.inputs import cart_events, cart_records
from cartflow.plans.reference_sql import NUMBER, with_events
from cartflow.session import fresh_dir
from cartflow.sources.envelope import POSITION, envelope_stream
from cartflow.sources.events import parse_events
from cartflow.sources.tables import table_path
from cartflow.streaming.archive import DailyArchive
from cartflow.streaming.left_carts import LeftCarts
from cartflow.streaming.runner import run_until_done


def _stored(rows: DataFrame, name: str) -> DataFrame:
    # Read several times, so parsed once.
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of users seen again in each week after their first."""
    return visits.cohorts(_stored(cart_events(spark, data_dir, keep=["timestamp"], dedup=True, core=True).select(
        "user_id", "timestamp"), "visits"))


def rising_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day the ten products whose carts rose most above the week before."""
    events = cart_events(spark, data_dir, keep=["timestamp"], dedup=True, core=True)
    carts = baskets.carts(events.withColumn("user_id", utc_date("timestamp"))).withColumnRenamed("user_id", "day")
    return visits.rising(_stored(carts, "daily-carts"))


def recover_null_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user of every event that names none, from its record's key or its session."""
    records = cart_records(spark, data_dir, ["key", "value", *POSITION], spread=True)
    events = parse_events(records, ["key", *POSITION], core=True).select(
        "key", *POSITION, "event_index", "user_id", "session_id").dropDuplicates([*POSITION, "event_index"])
    return visits.recovered_users(_stored(events, "named-events"))


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user ids that belong to one person because they share sessions."""
    return visits.linked_users(cart_events(spark, data_dir, keep=[], core=True))


def left_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled carts left untouched for an hour, and when their users came back."""
    out = fresh_dir(spark, "left-carts")
    job = LeftCarts(f"{out}/tables")
    run_until_done(envelope_stream(spark, table_path(data_dir, "cart_messages")), job, f"{out}/checkpoint")
    return job.read(spark)


def daily_cart_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an archive of cart events by day holds of each day and topic."""
    out = fresh_dir(spark, "cart-archive")
    job = DailyArchive(f"{out}/tables", run="archive")
    run_until_done(envelope_stream(spark, table_path(data_dir, "cart_messages")), job, f"{out}/checkpoint")
    return job.contents(spark)


_ONCE = """,
once AS (SELECT DISTINCT ON (topic, "partition", "offset", event_index) * FROM ev)"""

WEEKLY_COHORTS_SQL = with_events(_ONCE + """,
weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS week
          FROM once WHERE user_id IS NOT NULL),
born AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS users FROM born GROUP BY 1),
grid AS (SELECT cohort_week, users, CAST(k AS INTEGER) AS weeks_later
         FROM sizes, generate_series(0, 520) AS g(k) WHERE cohort_week + CAST(7 * k AS INTEGER) <= (SELECT max(week) FROM weeks)),
back AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS n
         FROM weeks JOIN born USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, weeks_later, users, coalesce(n, 0) AS active_users, coalesce(n, 0) / users AS share
FROM grid LEFT JOIN back USING (cohort_week, weeks_later)""")

RISING_PRODUCTS_SQL = with_events(_ONCE + """,
held AS (SELECT DISTINCT topic, "partition", "offset", event_index, json_extract_string(p, '$.id') AS product_id,
                CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
         FROM once, unnest(products) AS u(p) WHERE json_extract_string(p, '$.id') IS NOT NULL),
daily AS (SELECT day, product_id, count(*) AS carts FROM held GROUP BY 1, 2),
days AS (SELECT a.day, a.product_id, a.carts, CAST(coalesce(sum(b.carts), 0) AS BIGINT) AS carts_before
         FROM daily a LEFT JOIN daily b ON a.product_id = b.product_id AND b.day BETWEEN a.day - 7 AND a.day - 1
         GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * carts - carts_before DESC, carts DESC, product_id)
                          AS INTEGER) AS rank
           FROM days WHERE 7 * carts > carts_before AND day >= (SELECT min(day) + 7 FROM daily))
SELECT day, rank, product_id, carts, carts_before, carts - carts_before / 7 AS rise FROM ranked WHERE rank <= 10""")

RECOVER_NULL_USERS_SQL = with_events(_ONCE + """,
votes AS (SELECT session_id, user_id, count(*) AS n FROM once WHERE user_id IS NOT NULL AND session_id <> '' GROUP BY 1, 2),
named AS (SELECT DISTINCT ON (session_id) session_id, user_id AS by_session FROM votes ORDER BY session_id, n DESC, user_id),
keys AS (SELECT rec_id, nullif(decode(key), '') AS by_key FROM recs)
SELECT topic, "partition", "offset", CAST(event_index + 1 AS INTEGER) AS place, session_id,
       coalesce(by_key, by_session) AS user_id,
       CASE WHEN by_key IS NOT NULL THEN 'key' WHEN by_session IS NOT NULL THEN 'session' ELSE 'none' END AS found_by
FROM once JOIN keys USING (rec_id) LEFT JOIN named USING (session_id) WHERE user_id IS NULL""")

DAILY_CART_ARCHIVE_SQL = with_events(_ONCE + """,
per AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
               len(evs) AS n FROM msgs)
SELECT day, topic, count(*) AS records, CAST(sum(n) AS BIGINT) AS events, count(*) FILTER (n = 0) AS quarantined
FROM per GROUP BY 1, 2""")

LEFT_CARTS_SQL = with_events(_ONCE + """,
held AS (SELECT *, lead("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", topic, "partition", "offset", event_index)
                   AS returned_at,
                len(list_distinct(list_transform(products, lambda p: json_extract_string(p, '$.id')))) AS n
         FROM once WHERE user_id IS NOT NULL)
SELECT user_id, "timestamp" AS left_at, session_id, CAST(n AS BIGINT) AS products,
       """ + NUMBER.format(t="cart_amount_text") + """ AS cart_amount, returned_at
FROM held WHERE n > 0 AND coalesce(returned_at, (SELECT max("timestamp") FROM cart_messages)) >= "timestamp" + INTERVAL 1 HOUR""")
