"""Search alerts and order sources on the stream against SQL and a plain loop, in any cut and after restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from menulytics import jobs, schemas
from menulytics.streaming import follow_up, ingest, live
from menulytics.streaming.ingest import BOUNDED_TRIGGER
from tests.oracle import assert_same, spark_rows

BASE = dt.datetime(2024, 5, 3, 10)
KINDS = {
    "alerts": (follow_up.search_alerts, follow_up.PENDING_SEARCHES, follow_up.ALERTS),
    "sources": (follow_up.order_sources, follow_up.STEPS, follow_up.SOURCES),
}


@pytest.mark.parametrize("which", ["odd"])
def test_results_equal_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.stream_search_alerts(spark, root), root, live.STREAM_SEARCH_ALERTS_SQL)
    assert_same(jobs.stream_order_sources(spark, root), root, live.STREAM_ORDER_SOURCES_SQL)


def _records() -> list[tuple]:
    """Made-up searches and orders of a few users over five hours, by time."""
    rng = random.Random(11)
    minutes = sorted(rng.uniform(0, 300) for _ in range(240))
    out = []
    for i, m in enumerate(minutes):
        kind = rng.choice(["menu_search", "menu_search", "menu_search", "order_food", "login"])
        event = {"event_type": kind, "uid": rng.choice(["A1", "A2", "A3", "na", None]), "description": f"m{i}"}
        value = json.dumps(event).encode()
        out.append((schemas.TOPIC, i % 3, i // 3, BASE + dt.timedelta(minutes=m), 0, None, value))
    return out


def _plain(records: list[tuple]) -> dict[str, set[tuple]]:
    alerts, sources, count, latest = set(), set(), {}, {}
    for _, part, offset, t, _, _, value in sorted(records, key=lambda r: (r[3], r[1], r[2])):
        e = json.loads(value)
        uid, menu = e["uid"], e["description"]
        known = uid not in (None, "na")
        if e["event_type"] == "order_food":
            count[uid] = 0
            source = latest.get(uid) if known else None
            near = source is not None and t - source[0] <= dt.timedelta(minutes=30)
            sources.add((part, offset, uid, menu, *(source[1:] if near else (None, None, None))))
        elif e["event_type"] == "menu_search" and known:
            latest[uid] = (t, part, offset, menu)
            count[uid] = count.get(uid, 0) + 1
            if count[uid] % 3 == 0:
                alerts.add((part, offset, uid, t, menu))
    return {"alerts": alerts, "sources": sources}


@pytest.mark.parametrize("kind", KINDS)
def test_any_cut_and_restart_gives_each_result_once(spark, scratch_dir, kind):
    """Records arrive in four files with neighbours swapped over their edges, and the stream is ended,
    replayed and started again in between."""
    step, remembered, schema = KINDS[kind]
    records = _records()
    shuffled = sorted(records, key=lambda r: r[3] + dt.timedelta(minutes=random.Random(r[2]).uniform(0, 8)))
    source, work = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "work")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def run(upto: int) -> set[tuple]:
        stream = spark.readStream.schema(schemas.TOPIC_RECORDS).option("maxFilesPerTrigger", "1").parquet(source)
        follower = follow_up.FollowUp(work, step, remembered)
        ingest.await_all([follower.start(stream, checkpoint, BOUNDED_TRIGGER)])
        follower.finish(spark)
        rows = spark_rows(spark.read.schema(schema).parquet(follower.results).drop("batch_id"))
        assert set(rows) == _plain(shuffled[:upto])[kind] and max(rows.values()) == 1

    for i in range(4):
        part = spark.createDataFrame(shuffled[60 * i : 60 * i + 60], schemas.TOPIC_RECORDS)
        part.coalesce(1).write.mode("append").parquet(source)
        if i != 1:
            run(60 * i + 60)
    last = max(int(n) for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the last batch had failed at its very end
        if os.path.exists(os.path.join(checkpoint, "commits", name)):
            os.remove(os.path.join(checkpoint, "commits", name))
    run(240)


def test_searches_are_forgotten_after_half_an_hour(spark):
    rows = [(0, i, BASE + dt.timedelta(minutes=10 * i), "A1", False, "m") for i in range(12)]
    none = spark.createDataFrame([], follow_up.STEPS)
    until = int((BASE + dt.timedelta(minutes=110)).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    _, kept = follow_up.order_sources(spark.createDataFrame(rows, follow_up.STEPS), none, until)
    assert sorted(r["offset"] for r in kept.collect()) == [8, 9, 10, 11]
