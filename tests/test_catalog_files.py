"""Catalog registration, CSV round trips, compaction and date partitioning."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from menulytics import jobs, schemas
from menulytics.operators import maintenance
from menulytics.sources import catalog, export
from tests.oracle import assert_same, spark_rows


def test_registered_tables_read_the_stored_columns(spark, odd):
    got = {r.table_name: (r.row_count, r.user_agent_filled) for r in jobs.register_landed_tables(spark, odd).collect()}
    for name in ("app_events", "app_orders"):
        direct = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        assert got[name] == (direct.count(), direct.where("user_agent IS NOT NULL").count())
        assert got[name][1] > 0


def test_list_and_describe(spark, odd):
    assert sorted(r.table_name for r in jobs.list_tables(spark, odd).collect()) == ["app_events", "app_orders"]
    rows = jobs.describe_landed_tables(spark, odd).collect()
    want = [(n, i + 1, f.name, f.dataType.simpleString())
            for n, s in (("app_events", schemas.APP_EVENTS), ("app_orders", schemas.APP_ORDERS))
            for i, f in enumerate(s.fields)]
    assert sorted(tuple(r) for r in rows) == sorted(want)


def test_registration_leaves_callers_database_alone(spark, odd):
    before = spark.catalog.currentDatabase()
    jobs.list_tables(spark, odd)
    assert spark.catalog.currentDatabase() == before


def test_appended_files_are_seen_after_registration(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "events")
    rows = [("{}", None, None, None, "ua", None, None, "login", "A00001")]
    spark.createDataFrame(rows, schemas.APP_EVENTS).write.parquet(folder)
    session = spark.newSession()
    catalog.use_database(session, "append_check", os.path.join(scratch_dir, "db"))
    catalog.register_landed_tables(session, {"app_events": folder})
    assert catalog.read_table(session, "app_events").count() == 1
    spark.createDataFrame(rows * 2, schemas.APP_EVENTS).write.mode("append").parquet(folder)
    assert catalog.read_table(session, "app_events").count() == 3
    catalog.drop_table(session, "app_events")
    assert spark.read.parquet(folder).count() == 3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_export_round_trip(spark, request, which):
    root = request.getfixturevalue(which)
    assert spark_rows(jobs.export_orders_csv(spark, root)) == spark_rows(jobs._orders(spark, root))


def test_csv_keeps_awkward_text(spark, scratch_dir):
    # Made-up rows with quotes, commas, newlines, spaces, empty strings and nulls.
    ts = dt.datetime(2024, 5, 3, 19, 5, 7, 123456)
    rows = [
        ('{"a": "x, \\"y\\""}', ts, "", None, " ua ", "Yes", "line one\nline two", ts, "order_food", 12, "A00001"),
        ("plain", None, None, "h", "", None, ' "quoted" ', None, None, None, None),
        ('\\"back\\slash', ts, "a,b", "c\r\nd", "e", "", "", ts, "", -1, ""),
    ]
    df = spark.createDataFrame(rows, schemas.APP_ORDERS)
    path = os.path.join(scratch_dir, "csv")
    export.export_csv(df, path)
    back = export.read_csv_export(spark, path, schemas.APP_ORDERS)
    assert spark_rows(back) == spark_rows(df)
    with open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().startswith("raw_event,kafka_timestamp,")


def test_compaction_reduces_small_files(spark, scratch_dir, sf001):
    source = os.path.join(scratch_dir, "many")
    jobs._events(spark, sf001).repartition(40).write.parquet(source)
    target = os.path.join(scratch_dir, "few")
    files = maintenance.compact(spark, source, target, schemas.APP_EVENTS)
    assert files["files_before"] == 40 and files["files_after"] < files["files_before"]
    assert spark_rows(spark.read.parquet(target)) == spark_rows(spark.read.parquet(source))


def test_compact_job_keeps_rows(spark, odd):
    assert_same(jobs.compact_landed_tables(spark, odd), odd, maintenance.COMPACT_LANDED_TABLES_SQL,
                ["table_name", "rows_before", "rows_after"])


def test_register_job_matches_stored_counts(spark, sf001):
    assert_same(jobs.register_landed_tables(spark, sf001), sf001, catalog.REGISTER_LANDED_TABLES_SQL,
                ["table_name", "row_count", "user_agent_filled"])





@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_partition_by_date_counts(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(jobs.partition_landed_by_date(spark, root), root, maintenance.PARTITION_LANDED_BY_DATE_SQL, ["table_name", "event_date", "cnt"])


def test_adhoc_views_do_not_leak(spark, odd):
    out = jobs.adhoc_sql_views(spark, odd).collect()
    assert out and not any(t.name in ("app_events", "app_orders") for t in spark.catalog.listTables())
