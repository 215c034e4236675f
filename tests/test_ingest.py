"""Streaming ingest: typed output against reference SQL, routing totals,
restarts on a checkpoint, the missing-checkpoint guard, fail mode and the
bounded backfill."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from menulytics import jobs, schemas
from menulytics.streaming import ingest
from menulytics.streaming.__main__ import start
from menulytics.streaming.backfill import BACKFILL_INGEST_SQL, backfill
from menulytics.streaming.ingest import BOUNDED_TRIGGER, IngestLayout
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_orders_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.ingest_orders(spark, root), root, ingest.INGEST_ORDERS_SQL,
                [f.name for f in schemas.APP_ORDERS.fields])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_events_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.ingest_events(spark, root), root, ingest.INGEST_EVENTS_SQL,
                [f.name for f in schemas.APP_EVENTS.fields])


@pytest.mark.parametrize("job", [jobs.ingest_all, jobs.resume_ingest])
def test_fan_out_counts(spark, odd, job):
    assert_same(job(spark, odd), odd, ingest.INGEST_ALL_SQL, ["target", "cnt"])


# Made-up records for these tests: routable events and orders plus every
# kind of unroutable value.
def _payload(i: int) -> bytes | None:
    kind = i % 10
    if kind == 0:
        return None
    if kind == 1:
        return b"[1]"
    if kind == 2:
        return b'{"event_type": "login", "uid": "A0'
    if kind == 3:
        return json.dumps({"uid": f"A{i:05d}"}).encode()
    event = {"event_type": "order_food" if kind in (4, 5) else "login", "uid": f"A{i:05d}",
             "event_timestamp": "2024-05-3 19:5:7", "description": "Pizza",
             "User-Agent": "test/1.0"}
    if kind in (4, 5):
        event.update(price=12, coupon="Yes")
    return json.dumps(event).encode()


def _write_topic_chunk(spark, folder: str, start: int, stop: int, name: str) -> None:
    base = dt.datetime(2024, 5, 3, 19, 5, 7)
    rows = [(schemas.TOPIC, 0, i, base + dt.timedelta(seconds=i), 0, None, _payload(i))
            for i in range(start, stop)]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    df.coalesce(1).write.parquet(os.path.join(folder, f"_tmp_{name}"))
    part = [f for f in os.listdir(os.path.join(folder, f"_tmp_{name}")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"_tmp_{name}", part), os.path.join(folder, f"{name}.parquet"))


def _counts(spark, layout: IngestLayout) -> dict[str, int]:
    return {r.target: r.cnt for r in jobs._target_counts(spark, layout).collect()}


def _expected(n: int) -> dict[str, int]:
    kinds = [i % 10 for i in range(n)]
    return {
        "rejected": sum(k in (0, 1, 2, 3) for k in kinds),
        "orders": sum(k in (4, 5) for k in kinds),
        "events": sum(k >= 6 for k in kinds),
    }


def test_restart_lands_only_new_records(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    layout = IngestLayout(os.path.join(scratch_dir, "landed"))

    def run():
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
        ingest.await_all(ingest.ingest_all(stream, layout.root, BOUNDED_TRIGGER))

    _write_topic_chunk(spark, source, 0, 40, "part-000")
    _write_topic_chunk(spark, source, 40, 75, "part-001")
    run()
    assert _counts(spark, layout) == _expected(75)
    run()
    assert _counts(spark, layout) == _expected(75)
    _write_topic_chunk(spark, source, 75, 130, "part-002")
    run()
    assert _counts(spark, layout) == _expected(130)


def test_missing_checkpoint_is_refused(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    _write_topic_chunk(spark, source, 0, 20, "part-000")
    layout = IngestLayout(os.path.join(scratch_dir, "landed"))
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(source)
    ingest.await_all(ingest.ingest_all(stream, layout.root, BOUNDED_TRIGGER))
    with pytest.raises(RuntimeError, match="checkpoint"):
        ingest.write_parquet_stream(stream.select("value"), layout.orders,
                                    os.path.join(scratch_dir, "new-checkpoint"), BOUNDED_TRIGGER)


def test_fail_mode_stops_on_unroutable_record(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    _write_topic_chunk(spark, source, 0, 12, "part-000")
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(source)
    queries = ingest.ingest_orders(stream, os.path.join(scratch_dir, "orders"),
                                   os.path.join(scratch_dir, "ckpt"), BOUNDED_TRIGGER, on_bad="fail")
    with pytest.raises(Exception, match="unroutable record"):
        ingest.await_all(queries)


def test_backfill_appends_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    _write_topic_chunk(spark, source, 0, 50, "part-000")
    events = os.path.join(scratch_dir, "app_events")
    orders = os.path.join(scratch_dir, "app_orders")
    quarantine = os.path.join(scratch_dir, "quarantine")
    # Rows already landed by an earlier run.
    spark.createDataFrame([("{}", None, None, None, None, None, None, "login", "A00001")] * 3,
                          schemas.APP_EVENTS).write.parquet(events)
    spark.createDataFrame([], schemas.APP_ORDERS).write.parquet(orders)
    checkpoint = os.path.join(scratch_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(source)
        q = backfill(stream, events, orders, quarantine, checkpoint)
        ingest.await_all([q])
        return (spark.read.schema(schemas.APP_EVENTS).parquet(events).count(),
                spark.read.schema(schemas.APP_ORDERS).parquet(orders).count(),
                spark.read.schema(schemas.QUARANTINE).parquet(quarantine).count())

    want = _expected(50)
    first = run()
    assert first == (3 + want["events"], want["orders"], want["rejected"])
    assert run() == first
    _write_topic_chunk(spark, source, 50, 60, "part-001")
    more = _expected(60)
    assert run() == (3 + more["events"], more["orders"], more["rejected"])


def test_event_time_parsing_rules(spark):
    from menulytics.functions import parse_event_time

    texts = ["2024-05-3 19:5:7", "2024-06-31 19:5:7", "2024-05-03T21:05:07+02:00",
             "2024-05-03T19:05:07Z", "yesterday evening", None, "2024-2-29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_event_time(F.col("t")))).collect()]
    utc = dt.timezone.utc
    want = [dt.datetime(2024, 5, 3, 19, 5, 7, tzinfo=utc), None, dt.datetime(2024, 5, 3, 19, 5, 7, tzinfo=utc),
            dt.datetime(2024, 5, 3, 19, 5, 7, tzinfo=utc), None, None, dt.datetime(2024, 2, 29, tzinfo=utc)]
    assert got == [int(w.timestamp()) if w else None for w in want]


@pytest.mark.parametrize("which", ["odd"])
def test_single_pass_ingest_equals_three_sinks(spark, request, which, scratch_dir):
    root = request.getfixturevalue(which)
    ingest.await_all([ingest.ingest_all_single_pass(jobs.topic_stream(spark, root), scratch_dir, BOUNDED_TRIGGER)])
    from menulytics.operators.routing import quarantine_records, route_events, route_orders
    from tests.oracle import spark_rows

    records = jobs._records(spark, root)
    assert spark_rows(ingest.read_single_pass(spark, scratch_dir, "orders")) == spark_rows(route_orders(records))
    assert spark_rows(ingest.read_single_pass(spark, scratch_dir, "events")) == spark_rows(route_events(records))
    assert spark_rows(ingest.read_single_pass(spark, scratch_dir, "rejected")) == spark_rows(quarantine_records(records))
    plan = ingest.read_single_pass(spark, scratch_dir, "orders")._jdf.queryExecution().executedPlan().toString()
    assert "target=orders" in plan or "PartitionFilters: [isnotnull(target" in plan


def test_single_pass_ingest_restarts_without_duplicates(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    root = os.path.join(scratch_dir, "landed")

    def run():
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
        ingest.await_all([ingest.ingest_all_single_pass(stream, root, BOUNDED_TRIGGER)])
        return {t: ingest.read_single_pass(spark, root, t).count() for t in ("orders", "events", "rejected")}

    _write_topic_chunk(spark, source, 0, 40, "part-000")
    assert run() == _expected(40)
    assert run() == _expected(40)
    _write_topic_chunk(spark, source, 40, 90, "part-001")
    assert run() == _expected(90)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_adds_to_the_landed_tables(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.backfill_ingest(spark, root), root, BACKFILL_INGEST_SQL, ["table_name", "cnt"])


def test_stopped_ingest_goes_on_where_it_was(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    for i in range(3):
        _write_topic_chunk(spark, source, 100 * i, 100 * i + 100, f"p{i}")
    layout = IngestLayout(os.path.join(scratch_dir, "landed"))

    def stream(**options):
        return spark.readStream.schema(schemas.TOPIC_RECORDS).options(**options).parquet(source)

    ingest.stop_after_commit(ingest.ingest_all(stream(maxFilesPerTrigger=1), layout, {"processingTime": "1 hour"}))
    assert sum(_counts(spark, layout).values()) == 100
    ingest.await_all(ingest.ingest_all(stream(), layout, BOUNDED_TRIGGER))
    assert sum(_counts(spark, layout).values()) == 300


def test_continuous_ingest_lands_new_files(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    _write_topic_chunk(spark, source, 0, 100, "p0")
    orders = os.path.join(scratch_dir, "own_orders")
    layout = IngestLayout(os.path.join(scratch_dir, "state"), orders_path=orders)
    queries = start(spark, [source, layout.root, "--orders", orders, "--trigger", "1 second"])
    try:
        for q in queries:
            q.processAllAvailable()
        assert spark.read.schema(schemas.APP_ORDERS).parquet(orders).count() == 20
        _write_topic_chunk(spark, source, 100, 200, "p1")
        for q in queries:
            q.processAllAvailable()
    finally:
        ingest.stop_all(queries)
    assert spark.read.schema(schemas.APP_ORDERS).parquet(orders).count() == 40
    assert sum(_counts(spark, layout).values()) == 200
