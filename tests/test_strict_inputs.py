"""Inputs that look right at first sight: folders as topics, text after JSON, broken escapes."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from menulytics import jobs, schemas
from menulytics.functions.payload import marked_payload, parse_marked, reject_reason
from menulytics.functions.text import form_decode
from menulytics.functions.timefn import parse_event_time
from menulytics.operators.routing import route_events
from menulytics.plans.approximate import approx_distinct_buyers_by_menu
from tests.oracle import spark_rows


@pytest.mark.parametrize("job", [jobs.ingest_all, jobs.stream_counts_by_type])
def test_topic_as_folder_gives_the_same_result(spark, tiny, scratch_dir, job):
    folder = os.path.join(scratch_dir, "topic_records.parquet")
    jobs._records(spark, tiny).repartition(4).write.parquet(folder)
    assert spark_rows(job(spark, scratch_dir)) == spark_rows(job(spark, tiny))


def test_only_whole_json_texts_are_payloads(spark):
    # Deliberately broken payloads, made up for this test.
    expected = {
        '{"event_type":"login"}': None,
        ' {"event_type":null} ': None,
        '{"event_type":"login"} garbage': "not_json",
        '{"event_type":"login"}{"event_type":"login"}': "not_json",
        '{"event_type":"login"},{"event_type":"login"}': "not_json",
        '{"event_type":"lo': "not_json",
        '{"event_type":"login"},"end of payload"': "not_json",
        "[1]": "not_object",
        "{}": "no_event_type",
        "": "empty",
    }
    df = spark.createDataFrame([(k,) for k in expected], "value string")
    payload = marked_payload(F.col("value"), parse_marked(F.col("value")))
    rows = df.select("value", reject_reason(F.col("value"), payload).alias("reason")).collect()
    assert {r["value"]: r["reason"] for r in rows} == expected


def test_values_land_as_written(spark):
    # Made-up payloads with numbers where texts are expected.
    expected = {
        '{"event_type":"x","uid":7.00}': ("x", "7.00"),
        '{"event_type":"x","uid": -0 }': ("x", "-0"),
        '{"uid":{"uid":1.0},"event_type":1E+2,"uid":12345678901234567890.10}': ("1E+2", "12345678901234567890.10"),
        r'{"a\\":"\"uid\":5","event_type":"x","n":{"uid":3.0},"uid":3.00}': ("x", "3.00"),
        '{"event_type":"x","event_type":"y","uid":null}': ("y", None),
        '{"event_type":true,"uid":"007"}': ("true", "007"),
    }
    now = dt.datetime(2024, 5, 1)
    rows = [("t", 0, i, now, 0, None, v.encode()) for i, v in enumerate(expected)]
    landed = route_events(spark.createDataFrame(rows, schemas.TOPIC_RECORDS)).collect()
    assert {r["raw_event"]: (r["event_type"], r["uid"]) for r in landed} == expected


def test_form_decoding_rejects_broken_escapes(spark):
    expected = {"100%+fresh": None, "a%2": None, "a%zz": None, "a+b%26c": "a b&c", "": ""}
    df = spark.createDataFrame([(k,) for k in expected], "x string").select("x", form_decode(F.col("x")).alias("y"))
    assert {r["x"]: r["y"] for r in df.collect()} == expected


def test_distinct_estimates_hold_for_every_group(spark):
    small = spark.range(19 * 5_000).select((F.col("id") % 5_000).cast("string").alias("description"), "id")
    large = spark.range(300_000).select(F.lit("all").alias("description"), "id")
    orders = small.unionByName(large).select("description", F.format_string("A%08d", "id").alias("uid"))
    exact = F.when(F.col("description") == "all", 300_000).otherwise(19)
    off = approx_distinct_buyers_by_menu(orders).where(F.abs(F.col("approx_buyers") - exact) > 0.05 * exact)
    assert off.count() == 0


def test_coupon_question_runs_without_ratings(spark, odd):
    rows = jobs.adhoc_sql_views(spark, odd).collect()
    assert {r["used_coupon"] for r in rows} <= {True, False} and all(1 <= r["average_stars"] <= 5 for r in rows)


def test_landed_fields_keep_the_written_text(spark, scratch_dir):
    # Made-up payloads with values of unusual types.
    payloads = [
        '{"event_type":"login","uid":7.0,"description":1e2,"Host":5,"Accept":"a"}',
        '{"event_type":"login","uid":12,"description":true,"Host":"h","Accept":null}',
        '{"event_type":"login","uid":null,"description":"1e2","User-Agent":["x"]}',
        '{"event_type":7.0}',
    ]
    rows = [(schemas.TOPIC, 0, i, None, 0, None, p.encode()) for i, p in enumerate(payloads)]
    landed = route_events(spark.createDataFrame(rows, schemas.TOPIC_RECORDS))
    got = landed.select("event_type", "uid", "description", "host", "accept", "user_agent").collect()
    assert [tuple(r) for r in got] == [
        ("login", "7.0", "1e2", None, "a", None),
        ("login", "12", "true", "h", None, None),
        ("login", None, "1e2", None, None, None),
        ("7.0", None, None, None, None, None),
    ]


def test_iso_times_with_an_offset(spark):
    expected = {
        "2024-05-03T21:05:07+02:00": "2024-05-03 19:05:07",
        "2024-05-03T21:05:07+0200": "2024-05-03 19:05:07",
        "2024-05-03T21:05:07-02": "2024-05-03 23:05:07",
        "2024-05-03T21:05Z": "2024-05-03 21:05:00",
        "2024-05-03T21:05+0530": "2024-05-03 15:35:00",
        "2024-05-03T21:05:07.123456789Z": "2024-05-03 21:05:07.123456",
        "2024-05-03T21:05:07.5+02:00": "2024-05-03 19:05:07.5",
        "2024-05-03T21:05:07": None,
        "2024-06-31T21:05:07Z": None,
        "2024-05-03T21Z": None,
    }
    df = spark.createDataFrame([(k,) for k in expected], "t string")
    got = df.select("t", parse_event_time(F.col("t")).cast("string").alias("at")).collect()
    assert {r["t"]: r["at"] for r in got} == expected


def test_headers_are_read_once(spark, tiny):
    plan = jobs.merge_headers(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"ReadSchema: struct<[^\n]*headers", plan)) == 1
