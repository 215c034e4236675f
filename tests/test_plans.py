"""Physical plans: no Python evaluation, filters and column pruning reach the
Parquet scan, and aggregation is partial before every shuffle."""

from __future__ import annotations

import re

import pytest

from menulytics import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_QUERIES = [
    "row_counts", "events_by_type", "search_review_rating_counts", "coupon_usage", "orders_by_menu_hour",
    "logins_by_hour", "signups_by_month", "rating_distribution", "searches_by_menu", "conversion_by_menu",
    "overall_conversion", "top_raters", "menu_popularity", "top_menus_per_hour", "coupon_rate",
    "revenue_by_menu", "average_rating", "peak_hour", "peak_window_share", "login_order_correlation",
    "average_monthly_signups", "user_activity_summary", "daily_active_users", "user_sessions",
    "distinct_user_conversion", "searchers_without_orders", "idle_logins", "weekly_retention_cohorts",
    "time_to_first_order", "uid_quality", "events_by_client", "quarantine_bad_records", "late_arrival_report",
    "event_time_quality", "ingest_reconciliation", "retry_duplicates", "requests_to_events", "merge_headers",
    "approx_distinct_buyers_by_menu", "approx_daily_active_users", "signup_order_curve", "search_menu_matches",
    "payload_key_profile", "active_users_any_range", "menus_ordered_together", "menu_recommendations",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["conversion_by_menu", "top_raters", "logins_by_hour", "searches_by_menu",
                                  "user_activity_summary", "coupon_rate", "peak_hour"])
def test_metrics_do_not_read_raw_event(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    schemas_read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas_read and all("raw_event" not in s for s in schemas_read), schemas_read


def test_event_type_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.conversion_by_menu(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(event_type,menu_search\)", plan), plan


@pytest.mark.parametrize("name", ["conversion_by_menu", "user_activity_summary", "daily_active_users",
                                  "coupon_rate", "events_by_client"])
def test_aggregation_is_partial_before_the_shuffle(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_" in plan, plan


def test_payload_is_parsed_once_per_selected_row(spark, sf001):
    from menulytics.operators.routing import route_orders

    plan = route_orders(jobs._records(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1, plan


def test_routing_needs_no_shuffle(spark, sf001):
    from menulytics.operators.routing import route_events, route_orders

    for build in (route_orders, route_events):
        plan = build(jobs._records(spark, sf001))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan
