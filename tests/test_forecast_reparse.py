"""The order forecast against the week before, and landed rows typed again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from menulytics import jobs
from menulytics.operators.reparse import reparse
from menulytics.plans.forecast import order_demand_forecast
from tests.conftest import table_dir
from tests.oracle import spark_rows

START = dt.date(2024, 4, 24)


def test_forecast_beats_the_week_before(spark):
    root = table_dir("sf0.1")
    rows = jobs.order_demand_forecast(spark, root).orderBy("hour_start").collect()
    before = jobs.order_demand_forecast(spark, root, START - dt.timedelta(7)).orderBy("hour_start").collect()
    assert len(rows) == 168 and sum(r.orders for r in rows) >= 500
    error = sum((r.expected_orders - r.orders) ** 2 for r in rows)
    naive = sum((b.orders - r.orders) ** 2 for b, r in zip(before, rows))
    assert error <= 0.8 * naive, error / naive


def test_forecast_learns_only_from_earlier_orders(spark, sf001):
    orders = jobs._orders(spark, sf001)
    columns = ["hour_start", "expected_orders"]
    earlier = order_demand_forecast(orders.where("event_timestamp < '2024-04-24'"), START)
    assert spark_rows(earlier.select(columns)) == spark_rows(order_demand_forecast(orders, START).select(columns))
    assert order_demand_forecast(orders.limit(0), START).agg(F.sum("expected_orders")).first()[0] == 0


def test_headers_are_recovered_in_any_case(spark):
    # Made-up payloads for this test.
    rows = [
        '{"event_type":"login","host":"a","X-REQUEST-ID":"r","user-agent":"low","User-Agent":"exact","price":3}',
        '{"event_type":"order_food","Host":5,"host":"b","price":3,"coupon":"Yes"}',
        '{"uid":"A00001","Host":"c"}',
        "not json",
    ]
    landed = spark.createDataFrame([(r, None) for r in rows], "raw_event string, kafka_timestamp timestamp")
    got = reparse(landed).select("table_name", "host", "x_request_id", "user_agent", "price", "coupon", "uid").collect()
    assert [tuple(r) for r in got] == [
        ("app_events", "a", "r", "exact", None, None, None),
        ("app_orders", None, None, None, 3, "Yes", None),
        ("rejected", None, None, None, None, None, None),
        ("rejected", None, None, None, None, None, None),
    ]


def test_reparsing_keeps_every_row(spark, odd):
    columns = ["kafka_timestamp", "event_type", "uid", "description", "event_timestamp"]
    rebuilt = jobs.reparse_landed_tables(spark, odd).where("table_name = 'app_orders'").select(columns)
    assert jobs.reparse_landed_tables(spark, odd).count() == jobs._events(spark, odd).count() + jobs._orders(spark, odd).count()
    assert rebuilt.count() > 0
