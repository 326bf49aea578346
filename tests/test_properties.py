"""Properties that tie the jobs together, at sf0.01."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cartflow.operators import affinity as aff
from cartflow.operators import lines as ln
from cartflow.operators import windows
from cartflow.plans import affinity, batches, offsets, words
from cartflow.plans.inputs import cart_events, cart_lines, cart_records
from tests.conftest import assert_same_rows, duck_for


def test_product_affinity_rolls_up_to_purchase_affinity(spark, sf001):
    lines = cart_lines(spark, sf001)
    direct = aff.purchase_affinity(lines)
    rolled = aff.purchase_from_product(aff.product_affinity(lines, with_lines=True))
    assert_same_rows(rolled.collect(), direct.collect())


def test_lines_equal_summed_category_sizes(spark, sf001):
    events = ln.kept_events(cart_events(spark, sf001, keep=["offset"]))
    sizes = (ln.product_rows(events)
             .select(F.when(F.col("product.category").isNotNull(), F.size("product.category"))
                     .otherwise(0).alias("n"))
             .agg(F.sum("n")).first()[0])
    assert cart_lines(spark, sf001).count() == sizes


def test_sliding_counts_total_records_times_windows(spark, sf001):
    records = cart_records(spark, sf001, ["timestamp"])
    total = windows.sliding_counts(records, 10, 2).agg(F.sum("messages")).first()[0]
    assert total == records.count() * 5


def test_count_once_never_exceeds_per_line_sums(spark, sf001):
    events = cart_events(spark, sf001, keep=["offset"])
    once = {(r.user_id, r.session_id): r for r in aff.purchase_affinity_count_once(events).collect()}
    per_line = {(r.user_id, r.session_id): r
                for r in aff.purchase_affinity(ln.sale_lines(events)).collect()}
    assert set(once) == set(per_line)
    for key, r in once.items():
        a, b = r.product_price, per_line[key].product_price
        if a is not None and b is not None and not (math.isnan(a) or math.isnan(b)) and a >= 0:
            assert a <= b + 1e-6


def test_hour_long_sliding_window_matches_reference(spark, sf0001):
    got = batches.sliding_message_count(spark, sf0001, job_name="message-window-hour").collect()
    sql = batches.SLIDING_MESSAGE_COUNT_SQL.replace("'message-window'", "'message-window-hour'")
    expected = duck_for(sf0001).sql(sql).fetchall()
    assert len(expected) > 100_000
    assert_same_rows(got, expected)


def test_last_published_count_is_the_running_total(spark, sf0001):
    changes = words.word_count_changes(spark, sf0001)
    last = (changes.withColumn("word", F.decode("key", "UTF-8"))
            .groupBy("word").agg(F.max_by("value", "batch_start").alias("value")))
    published = {r.word: int.from_bytes(bytes(r.value), "big", signed=True) for r in last.collect()}
    final = {r.word: r["count"] for r in words.running_word_count(spark, sf0001).collect()}
    assert published == final


def test_batch_counts_agree_across_jobs(spark, sf001):
    per_topic = (batches.topic_batch_counts(spark, sf001).groupBy("batch_start")
                 .agg(F.sum("messages").alias("messages")))
    tumbling = batches.batch_message_count(spark, sf001).select(
        F.col("window_start").alias("batch_start"), "messages")
    assert_same_rows(per_topic.collect(), tumbling.collect())


def test_split_sessions_are_sessions_in_several_batches(spark, sf001):
    per_batch = (affinity.purchase_affinity_per_batch(spark, sf001)
                 .where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
                 .groupBy("user_id", "session_id").count().where("count >= 2"))
    split = batches.split_sessions(spark, sf001).select("user_id", "session_id", F.col("batches"))
    assert_same_rows(split.collect(), per_batch.collect())


def test_stored_offsets_agree_across_jobs(spark, sf001):
    key = ["group_id", "topic", "partition"]
    positions = offsets.committed_positions(spark, sf001).select(*key, "committed_offset")
    resume = offsets.resume_from_checkpoint(spark, sf001).select(
        *key, F.col("resume_offset").alias("committed_offset"))
    lag = offsets.consumer_lag(spark, sf001).select(*key, "committed_offset")
    assert_same_rows(resume.collect(), positions.collect())
    assert_same_rows(lag.collect(), positions.collect())
