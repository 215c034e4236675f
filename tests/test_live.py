"""Running metrics on the stream: final results against reference SQL,
restarts that continue without double counting, replayed batches, late
records and retries."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from menulytics import jobs, schemas
from menulytics.streaming import ingest, live
from menulytics.streaming.commit import VersionedTable
from menulytics.streaming.ingest import BOUNDED_TRIGGER
from tests.oracle import assert_same

CASES = [
    (jobs.stream_counts_by_type, live.STREAM_COUNTS_BY_TYPE_SQL, ["event_type", "cnt"]),
    (jobs.stream_conversion_by_menu, live.STREAM_CONVERSION_BY_MENU_SQL,
     ["menu_search", "count_searches", "count_orders", "order_ratio"]),
    (jobs.daily_metrics_upsert, live.DAILY_METRICS_UPSERT_SQL, ["event_date", "event_type", "cnt"]),
    (jobs.stream_dedupe_retries, live.STREAM_DEDUPE_RETRIES_SQL, ["target", "cnt"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_running_metrics_match_sql(spark, request, which, job, sql, columns):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, columns)


def _write_records(spark, folder: str, name: str, rows: list[tuple]) -> None:
    """rows: (offset, record time, payload dict or None)."""
    data = [(schemas.TOPIC, 0, off, ts, 0, None, json.dumps(p).encode() if p is not None else None)
            for off, ts, p in rows]
    tmp = os.path.join(folder, f"_tmp_{name}")
    spark.createDataFrame(data, schemas.TOPIC_RECORDS).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(tmp, part), target)
    # The file source reads files in modification-time order; space them out.
    stamp = 1_700_000_000 + 10 * len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    os.utime(target, (stamp, stamp))


def _event(kind: str, day: int, hour: int, uid: str = "A00001", menu: str = "Pizza") -> dict:
    # Made-up events for these tests.
    return {"event_type": kind, "uid": uid, "event_timestamp": f"2024-05-{day} {hour}:0:0", "description": menu}


BASE = dt.datetime(2024, 5, 1, 0, 0, 0)
SENT = dt.datetime(2024, 5, 10, 0, 0, 0)  # after all events


def test_daily_upsert_continues_and_skips_replayed_batch(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    path, ckpt = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
        ingest.await_all([live.daily_metrics_upsert(stream, path, ckpt, BOUNDED_TRIGGER)])
        return {(r.event_date, r.event_type): r.cnt for r in VersionedTable(path).read(spark, live.DAILY_METRICS).collect()}

    _write_records(spark, source, "p0", [(0, BASE, _event("login", 3, 10)), (1, BASE, _event("login", 3, 11)), (2, BASE, None)])
    _write_records(spark, source, "p1", [(3, BASE, _event("menu_search", 4, 9))])
    first = run()
    assert first == {(dt.date(2024, 5, 3), "login"): 2, (dt.date(2024, 5, 4), "menu_search"): 1}
    # A late event for an old day, delivered in a later batch.
    _write_records(spark, source, "p2", [(4, BASE, _event("login", 3, 23)), (5, BASE, {"event_type": "login", "uid": "A2"})])
    second = run()
    assert second == {(dt.date(2024, 5, 3), "login"): 3, (dt.date(2024, 5, 4), "menu_search"): 1, (None, "login"): 1}
    # Forget that the last batch committed: the restart runs it again.
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    assert run() == second


def test_running_counts_restart_without_double_counting(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    path, ckpt = os.path.join(scratch_dir, "result"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
        ingest.await_all([live.write_result_versions(live.running_counts_by_type(stream), path, ckpt, BOUNDED_TRIGGER)])
        return {r.event_type: r.cnt for r in VersionedTable(path).read(spark, live.COUNTS_BY_TYPE).collect()}

    _write_records(spark, source, "p0", [(i, BASE, _event("login", 3, 10)) for i in range(5)])
    assert run() == {"login": 5}
    _write_records(spark, source, "p1", [(5, BASE, _event("order_food", 3, 10)), (6, BASE, None)])
    assert run() == {"login": 5, "order_food": 1}
    assert run() == {"login": 5, "order_food": 1}


def test_hourly_windows_drop_records_behind_the_watermark(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    _write_records(spark, source, "p0", [(0, SENT, _event("login", 3, 10)), (1, SENT, _event("login", 3, 18))])
    _write_records(spark, source, "p1", [(2, SENT, _event("login", 3, 17))])
    # 18:00 minus a 2-hour delay puts the watermark at 16:00; Spark drops a
    # record older than the watermark of the batch before, so from the third
    # batch on the 09:00 record is too late.
    _write_records(spark, source, "p2", [(3, SENT, _event("login", 3, 9))])
    _write_records(spark, source, "p3", [(4, SENT, _event("login", 3, 23))])
    out = os.path.join(scratch_dir, "windows")
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
    result = live.hourly_windows(stream)
    ingest.await_all([ingest.write_parquet_stream(result, out, os.path.join(scratch_dir, "ckpt"), BOUNDED_TRIGGER)])
    got = {r.window_start.hour: r.cnt for r in spark.read.schema(result.schema).parquet(out).collect()}
    assert 9 not in got
    assert got[10] == 1 and got[17] == 1 and got[18] == 1


def test_stream_dedupe_drops_copies_within_the_bound(spark, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    e = _event("login", 3, 10)
    t = BASE
    rows = [(0, t, e), (1, t + dt.timedelta(seconds=3), e), (0, t, e),
            (2, t + dt.timedelta(seconds=60), _event("login", 3, 11)), (3, t + dt.timedelta(seconds=61), None),
            (4, t + dt.timedelta(seconds=62), None)]
    _write_records(spark, source, "p0", rows)
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(source)
    out = os.path.join(scratch_dir, "deduped")
    deduped = live.dedupe_retries(stream)
    ingest.await_all([ingest.write_parquet_stream(deduped.select("offset"), out, os.path.join(scratch_dir, "ckpt"), BOUNDED_TRIGGER)])
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [0, 2, 3, 4]


def test_stream_sessions_equal_batch_sessions(spark, scratch_dir):
    """With nothing late, the streamed sessions equal the batch ones,
    including a gap of exactly 30 minutes, which keeps a session going."""
    from menulytics.operators.routing import route_events, route_orders
    from menulytics.plans.users import user_sessions

    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    rows = []
    minutes = [0, 30, 61, 62, 200, 230, 231, 600]
    for i, m in enumerate(minutes):
        kind = "order_food" if i % 3 == 0 else "menu_search"
        uid = "A00001" if m < 100 else "A00002"
        rows.append((i, SENT, _event(kind, 3, 10, uid=uid) | {
            "event_timestamp": (dt.datetime(2024, 5, 3, 10) + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S")}))
    # A last record far later moves the watermark past every session above.
    rows.append((100, SENT, _event("login", 9, 10, uid="A00003")))
    _write_records(spark, source, "p0", rows)
    out = os.path.join(scratch_dir, "sessions")
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).parquet(source)
    result = live.session_windows(stream)
    ingest.await_all([ingest.write_parquet_stream(result, out, os.path.join(scratch_dir, "ckpt"), BOUNDED_TRIGGER)])
    streamed = spark.read.schema(result.schema).parquet(out).where(F.col("uid") != "A00003")
    records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(source)
    batch = user_sessions(route_events(records), route_orders(records)).where(F.col("uid") != "A00003")
    from tests.oracle import spark_rows

    assert spark_rows(streamed) == spark_rows(batch)
    # A00001: [0, 30] (an exact 30-minute gap) and [61, 62];
    # A00002: [200, 230, 231] and [600].
    assert streamed.count() == 4
    assert sorted(r.events for r in streamed.collect()) == [1, 2, 2, 3]


def test_retries_are_removed_across_batches(spark, scratch_dir):
    """The original of a retry may sit in an earlier micro-batch; a
    re-delivered record is dropped in any later batch; a batch run again
    after a crash adds nothing."""
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    e1, e2 = _event("login", 3, 10, uid="A1"), _event("login", 3, 11, uid="A2")
    t = BASE
    _write_records(spark, source, "p0", [(0, t, e1), (1, t + dt.timedelta(seconds=1), e2), (2, t, None)])
    _write_records(spark, source, "p1", [
        (3, t + dt.timedelta(seconds=8), e1),      # retry of offset 0, previous batch
        (4, t + dt.timedelta(seconds=30), e2),     # same payload, too late to be a retry
        (1, t + dt.timedelta(seconds=1), e2),      # re-delivery of offset 1
        (5, t + dt.timedelta(seconds=31), None),   # empty payloads are never retries
    ])
    root, ckpt = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "ckpt")
    layout = ingest.IngestLayout(root)

    def run():
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
        ingest.await_all([live.land_without_retries(stream, root, ckpt, trigger=BOUNDED_TRIGGER)])
        return {r.target: r.cnt for r in jobs._target_counts(spark, layout).collect()}

    assert run() == {"events": 3, "orders": 0, "rejected": 2}
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    assert run() == {"events": 3, "orders": 0, "rejected": 2}


@pytest.mark.parametrize("build", [live.hourly_windows, live.session_windows])
def test_event_from_the_future_costs_no_other_record(spark, scratch_dir, build):
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    future = _event("login", 3, 10) | {"event_timestamp": "2099-05-3 10:0:0"}
    _write_records(spark, source, "p0", [(0, dt.datetime(2024, 5, 3, 10), future)])
    for i, hour in enumerate((10, 12, 23), start=1):
        _write_records(spark, source, f"p{i}", [(i, dt.datetime(2024, 5, 3, hour), _event("login", 3, hour))])
    stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
    out = os.path.join(scratch_dir, "out")
    ingest.await_all([ingest.write_parquet_stream(build(stream), out, os.path.join(scratch_dir, "c"), BOUNDED_TRIGGER)])
    assert spark.read.parquet(out).count() == 2  # the last window is still open
    ahead = live.events_ahead(spark.read.schema(schemas.TOPIC_RECORDS).parquet(source))
    assert [r.event_time.year for r in ahead.collect()] == [2099]


def test_old_versions_are_removed(spark, scratch_dir):
    table = VersionedTable(os.path.join(scratch_dir, "t"))
    for version in range(8):
        table.write(spark.range(version), version)
    assert len(os.listdir(os.path.join(scratch_dir, "t", "_versions"))) == VersionedTable.KEPT
    assert table.read(spark, "id long").count() == 7
    assert table.latest(spark, before=7) == 6
