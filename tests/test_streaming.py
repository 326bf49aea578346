"""The streaming affinity job: restart from the checkpoint and replays."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartflow.operators.affinity import purchase_from_product
from cartflow.operators.stages import product_affinity_of, stage_groups
from cartflow.plans import streams
from cartflow.schemas import ENVELOPE
from cartflow.sources.envelope import envelope_stream, with_batch_start
from cartflow.sources.events import parse_events
from cartflow.streaming import affinity_job
from cartflow.streaming.affinity_job import CartAffinityJob
from cartflow.streaming.jobs import OffsetAuditSink, ReplaceFolderEachBatch
from cartflow.streaming.runner import run_until_done
from tests.conftest import assert_same_rows
from tests.helpers import T0, envelope_rows, write_cart_folder


def _split_source(sf_dir: str, folder: str, parts: int = 3) -> list[str]:
    """Write the cart records as ``parts`` files ordered by time; return the
    paths in order.  Modification times increase with the part number."""
    table = pq.read_table(os.path.join(sf_dir, "cart_messages.parquet")).sort_by("timestamp")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def _run(spark, source: str, out: str) -> CartAffinityJob:
    job = CartAffinityJob(f"{out}/tables")
    run_until_done(envelope_stream(spark, source, max_files_per_trigger=1), job, f"{out}/checkpoint")
    return job


def test_restart_gives_the_clean_run_table(spark, sf0001, tmp_path):
    all_parts = tmp_path / "all"
    all_parts.mkdir()
    _split_source(sf0001, str(all_parts))
    clean = _run(spark, str(all_parts), str(tmp_path / "clean"))

    partial = tmp_path / "partial"
    partial.mkdir()
    paths = _split_source(sf0001, str(partial))
    last = paths[-1]
    held = str(tmp_path / "held.parquet")
    os.rename(last, held)
    _run(spark, str(partial), str(tmp_path / "restarted"))
    os.rename(held, last)
    restarted = _run(spark, str(partial), str(tmp_path / "restarted"))

    for name in ("purchase", "product"):
        assert_same_rows(getattr(restarted, name).current(spark).collect(),
                         getattr(clean, name).current(spark).collect())


def test_results_do_not_depend_on_micro_batches(spark, sf0001, tmp_path):
    """Records in order of arrival, late ones among them, cut into 1 and 5 files."""
    table = pq.read_table(os.path.join(sf0001, "cart_messages.parquet")).sort_by("offset")
    results = []
    for parts in (1, 5):
        source, size = tmp_path / f"cut-{parts}", -(-table.num_rows // parts)
        source.mkdir()
        for i in range(parts):
            path = str(source / f"part-{i}.parquet")
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        out = str(tmp_path / f"out-{parts}")
        job = _run(spark, str(source), out)
        audit, latest = OffsetAuditSink(f"{out}/audit"), ReplaceFolderEachBatch(f"{out}/latest")
        for name, sink in (("audit", audit), ("latest", latest)):
            run_until_done(envelope_stream(spark, str(source), max_files_per_trigger=1), sink, f"{out}/{name}-state")
        shown = spark.read.schema("user_id string, cart_amount string").json(f"{out}/latest")
        results.append([df.collect() for df in (job.purchase.current(spark), job.product.current(spark),
                                                audit.read(spark), shown)])
    for whole, cut in zip(*results):
        assert whole
        assert_same_rows(cut, whole)


def test_replaying_a_batch_changes_nothing(spark, sf0001, tmp_path):
    records = spark.read.parquet(os.path.join(sf0001, "cart_messages.parquet"))
    job = CartAffinityJob(str(tmp_path / "tables"))
    job(records, 0)
    first = job.purchase.current(spark).collect()
    written = spark.read.parquet(job.purchase.batch_path(0)).count()
    job(records, 0)
    assert_same_rows(job.purchase.current(spark).collect(), first)
    assert spark.read.parquet(job.purchase.batch_path(0)).count() == written


def test_a_micro_batch_writes_one_row_for_each_key(spark, sf0001, tmp_path):
    job = CartAffinityJob(str(tmp_path / "tables"))
    job(spark.read.parquet(os.path.join(sf0001, "cart_messages.parquet")), 0)
    for table in (job.purchase, job.product):
        written = spark.read.parquet(table.batch_path(0))
        assert written.count() == written.select("user_id", "month").distinct().count() > 0


def test_affinity_rows_shuffle_events_once(spark):
    records = with_batch_start(spark.createDataFrame(envelope_rows(["{}"]), ENVELOPE))
    groups = stage_groups(parse_events(records, keep=["batch_start"], core=True))
    rows = purchase_from_product(product_affinity_of(groups), keys=["batch_start"])
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_messages_are_searched_for_users_where_they_are(spark, tmp_path, monkeypatch):
    searched, search = [], affinity_job.user_field_presence
    monkeypatch.setattr(affinity_job, "user_field_presence", lambda records: searched.append(records) or search(records))
    message = '{"session_id":"a","cart_amount":"1","products":[{"id":"p","price":"1","category":["x"]}]}'
    CartAffinityJob(str(tmp_path / "tables"))(spark.createDataFrame(envelope_rows([message]), ENVELOPE), 0)
    assert len(searched) == 1 and "Join" not in searched[0]._jdf.queryExecution().optimizedPlan().toString()


def test_set_aside_rows_only_for_batches_naming_a_user(spark, tmp_path):
    # Made up for the test: one batch whose events name no user field at
    # all, and a later batch with a differently cased User_Id field.
    no_field = ['{"session_id":"a","cart_amount":"1","products":[{"id":"p","price":"1","category":["x"]}]}']
    variant = ['{"User_Id":"U","session_id":"b","cart_amount":"2","products":[{"id":"q","price":"2","category":["y"]}]}']
    rows = envelope_rows(no_field) + envelope_rows(variant, start=T0 + dt.timedelta(seconds=4), first_offset=1)
    job = CartAffinityJob(str(tmp_path / "tables"))
    job(spark.createDataFrame(rows, ENVELOPE), 0)
    set_aside = spark.read.parquet(str(tmp_path / "tables" / "null_user_rows" / "batch_id=0")).collect()
    assert [r.session_id for r in set_aside] == ["b"]
    counts = {r.batch_start.replace(tzinfo=None): r.lines for r in
              spark.read.parquet(str(tmp_path / "tables" / "stage_counts" / "batch_id=0")).collect()}
    assert sorted(counts.values()) == [1, 1]


def test_failure_between_writes_then_restart(spark, sf0001, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    _split_source(sf0001, str(source))
    clean = _run(spark, str(source), str(tmp_path / "clean"))

    out = str(tmp_path / "failing")
    job = CartAffinityJob(f"{out}/tables")
    write_purchase = job.purchase.write_batch

    def write_then_fail(rows, batch_id):
        write_purchase(rows, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped between the two affinity writes")

    job.purchase.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException):
        run_until_done(envelope_stream(spark, str(source), max_files_per_trigger=1), job,
                       f"{out}/checkpoint")
    restarted = _run(spark, str(source), out)
    for name in ("purchase", "product"):
        assert_same_rows(getattr(restarted, name).current(spark).collect(),
                         getattr(clean, name).current(spark).collect())


def test_compaction_keeps_the_table(spark, sf0001, tmp_path):
    records = spark.read.parquet(os.path.join(sf0001, "cart_messages.parquet"))
    job = CartAffinityJob(str(tmp_path / "tables"))
    job(records.where("offset % 2 = 0"), 0)
    job(records.where("offset % 2 = 1"), 1)
    compacted = job.purchase.compact(spark, str(tmp_path / "compacted"))
    assert_same_rows(compacted.current(spark).collect(), job.purchase.current(spark).collect())
    with pytest.raises(ValueError):
        job.purchase.compact(spark, job.purchase.path)


def test_streams_over_an_empty_table_give_no_rows(spark, tmp_path):
    folder = write_cart_folder(spark, str(tmp_path), [])
    for job in (streams.cart_affinity_stream, streams.product_affinity_stream, streams.sink_json_overwrite,
                streams.sql_carts_with_products):
        assert job(spark, folder).collect() == []
