"""Shapes of the physical plans: no Python in the hot path, pruned scans,
no pairwise joins."""

from __future__ import annotations

import pytest

from cartflow.plans import affinity, approx, joins, offsets, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(affinity.purchase_affinity(spark, sf001))
    read = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("key:" not in line and "timestampType" not in line for line in read)


def test_grand_totals_are_not_joined(spark, sf001):
    text = plan_text(joins.cross_join_totals(spark, sf001))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_offsets_join_is_broadcast(spark, sf001):
    text = plan_text(offsets.resume_from_checkpoint(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_keyed_reduction_has_one_exchange(spark, sf001):
    log = spark.read.parquet(f"{sf001}/purchase_affinity_log.parquet")
    assert plan_text(tables.purchase_table_state(log)).count("Exchange hashpartitioning") == 1
