"""Properties checked against plain-Python references on generated inputs:
ratios, user ids, form decoding, event-time parsing and record routing;
batch routing equals the streaming ingest; results do not depend on the
number of partitions."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import re
import urllib.parse
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from menulytics import jobs, schemas
from menulytics.functions import form_decode, format_uid, parse_event_time, rounded_ratio
from menulytics.operators.routing import classify_records
from menulytics.streaming import ingest
from menulytics.streaming.ingest import BOUNDED_TRIGGER, IngestLayout
from tests.oracle import spark_rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=50))
def test_ratio_matches_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    want = [None if d == 0 else float((Decimal(n) / Decimal(d)).quantize(Decimal("0.001"), ROUND_HALF_UP))
            for n, d in pairs]
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 10**12)), min_size=1, max_size=50))
def test_uid_format_matches_printf(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    got = [r[0] for r in df.select(format_uid(F.col("n"))).collect()]
    assert got == [None if n is None else "A%05d" % n for n in numbers]


def _python_form_decode(text: str):
    """Form decoding with strict escapes: None when a '%' is not followed by
    two hex digits."""
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return None
    return urllib.parse.unquote_plus(text, errors="replace")


# Made-up form-encoded texts: plain characters, '+', valid UTF-8 escapes and
# broken escapes.
_piece = st.one_of(
    st.text(alphabet="abcXYZ019 -_.~!*'()", min_size=1, max_size=4),
    st.just("+"),
    st.sampled_from(["%20", "%2B", "%C3%A9", "%E1%BB%9F", "%F0%9F%98%8B", "%41", "%zz", "%4", "%"]),
)


@SETTINGS
@given(st.lists(st.lists(_piece, max_size=6).map("".join), min_size=1, max_size=40))
def test_form_decode_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(form_decode(F.col("t"))).collect()]
    assert got == [_python_form_decode(t) for t in texts]


def _python_event_time(text):
    """Zoneless y-M-d H:m:s read as UTC, or ISO with an offset; None if not
    a real time."""
    if text is None:
        return None
    try:
        if "T" in text:
            return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
        date, time = text.split(" ")
        y, m, d = (int(x) for x in date.split("-"))
        hh, mm, ss = (int(x) for x in time.split(":"))
        return dt.datetime(y, m, d, hh, mm, ss, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


_times = st.builds(
    lambda y, m, d, hh, mm, ss, pad, zone: (
        f"{y}-{m:02d}-{d:02d}T{hh:02d}:{mm:02d}:{ss:02d}{zone}" if zone
        else (f"{y}-{m:02d}-{d:02d} {hh:02d}:{mm:02d}:{ss:02d}" if pad else f"{y}-{m}-{d} {hh}:{mm}:{ss}")
    ),
    st.integers(2019, 2025), st.integers(1, 12), st.integers(1, 31), st.integers(0, 23),
    st.integers(0, 59), st.integers(0, 59), st.booleans(),
    st.sampled_from(["", "", "+02:00", "-05:00", "+00:00"]),
)


@SETTINGS
@given(st.lists(_times, min_size=1, max_size=60))
def test_event_time_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_event_time(F.col("t")))).collect()]
    want = []
    for t in texts:
        p = _python_event_time(t)
        want.append(None if p is None else calendar.timegm(p.utctimetuple()) * 1_000_000)
    assert got == want


def _python_reason(value: bytes | None):
    if value is None or len(value) == 0:
        return "empty"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    return None if "event_type" in obj else "no_event_type"


# Made-up payloads: events, odd types, non-objects and cut-off JSON.
_objects = st.fixed_dictionaries(
    {"uid": st.sampled_from(["A00001", "na", None])},
    optional={"event_type": st.sampled_from(["order_food", "login", "ORDER_FOOD", "order_food ", None]),
              "price": st.one_of(st.integers(-5, 99999), st.text(max_size=3), st.floats(0, 50))},
)
_payloads = st.one_of(
    _objects.map(lambda o: json.dumps(o).encode()),
    st.sampled_from([b"", b"[1]", b"null", b'"ping"', b"12", b"{", b'{"event_type": "login", "uid": "A0']),
    st.none(),
)


@SETTINGS
@given(st.lists(_payloads, min_size=1, max_size=60))
def test_routing_matches_python(spark, values):
    rows = [(schemas.TOPIC, 0, i, dt.datetime(2024, 5, 1), 0, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = {r.offset: (r.reason, r.target) for r in classify_records(df).select("offset", "reason", "target").collect()}
    for i, v in enumerate(values):
        reason = _python_reason(v)
        target = "rejected" if reason else ("orders" if json.loads(v)["event_type"] == "order_food" else "events")
        assert got[i] == (reason, target), v


def test_batch_routing_equals_streaming_ingest(spark, odd, scratch_dir):
    layout = IngestLayout(os.path.join(scratch_dir, "landed"))
    ingest.await_all(ingest.ingest_all(jobs.topic_stream(spark, odd), layout.root, BOUNDED_TRIGGER))
    from menulytics.operators.routing import route_events, route_orders

    records = jobs._records(spark, odd)
    assert spark_rows(spark.read.schema(schemas.APP_ORDERS).parquet(layout.orders)) == spark_rows(route_orders(records))
    assert spark_rows(spark.read.schema(schemas.APP_EVENTS).parquet(layout.events)) == spark_rows(route_events(records))


def test_results_do_not_depend_on_partition_count(spark, odd):
    names = ["conversion_by_menu", "user_sessions", "time_to_first_order", "assign_user_ids", "retry_duplicates",
             "menu_popularity", "weekly_retention_cohorts", "distinct_user_conversion", "search_to_order_funnel"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append({name: spark_rows(getattr(jobs, name)(spark, odd)) for name in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
