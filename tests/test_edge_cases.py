"""Edge cases on small tables built by the tests: empty tables, ties,
nulls, constant series, header clashes and odd prices. All rows here are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from menulytics import jobs, schemas
from menulytics.operators.routing import route_orders

T0 = dt.datetime(2024, 5, 3, 19, 5, 7)


def _event(event_type, uid, description, ts=T0, user_agent="ua"):
    return (json.dumps({"event_type": event_type}), ts, "*/*", "h", user_agent, description, ts, event_type, uid)


def _order(uid, description, coupon="No", price=20, ts=T0):
    return (json.dumps({"event_type": "order_food"}), ts, "*/*", "h", "ua", coupon, description, ts, "order_food", price, uid)


def _write_tables(spark, root, events=(), orders=()):
    spark.createDataFrame(list(events), schemas.APP_EVENTS).coalesce(1).write.parquet(os.path.join(root, "app_events.parquet"))
    spark.createDataFrame(list(orders), schemas.APP_ORDERS).coalesce(1).write.parquet(os.path.join(root, "app_orders.parquet"))
    return root


def test_menu_searched_only_without_uid_has_null_ratio(spark, scratch_dir):
    root = _write_tables(
        spark, scratch_dir,
        events=[_event("menu_search", None, "Thai"), _event("menu_search", None, "Thai"),
                _event("menu_search", "A00001", "Pizza"), _event("menu_search", "A00002", "BBQ")],
        orders=[_order("A00003", "Thai"), _order("A00001", "Pizza"), _order("A00001", "Pizza"), _order("A00004", "American")],
    )
    got = {r.menu_search: (r.count_searches, r.count_orders, r.order_ratio) for r in jobs.conversion_by_menu(spark, root).collect()}
    assert got == {"Thai": (0, 1, None), "Pizza": (1, 2, 2.0)}
    overall = jobs.overall_conversion(spark, root).first()
    assert (overall.count_searches, overall.count_orders, overall.order_ratio) == (2, 4, 2.0)
    assert {r.description: r.cnt for r in jobs.searches_by_menu(spark, root).collect()} == {"Thai": 0, "Pizza": 1, "BBQ": 1}


def test_constant_hourly_counts_have_null_correlation(spark, scratch_dir):
    events = [_event("login", "A1", "d", T0.replace(hour=h)) for h in (10, 11, 12)]
    orders = [_order("A1", "Pizza", ts=T0.replace(hour=h)) for h in (10, 11, 12)] + [_order("A1", "Pizza", ts=T0.replace(hour=12))]
    root = _write_tables(spark, scratch_dir, events, orders)
    assert jobs.login_order_correlation(spark, root).first().correlation is None


def test_correlation_of_a_perfect_line_is_one(spark, scratch_dir):
    events = [_event("login", "A1", "d", T0.replace(hour=h)) for h in (10, 11, 11, 12, 12, 12)]
    orders = [_order("A1", "Pizza", ts=T0.replace(hour=h)) for h in (10, 10, 11, 11, 11, 12, 12, 12, 12)]
    root = _write_tables(spark, scratch_dir, events, orders)
    assert jobs.login_order_correlation(spark, root).first().correlation == pytest.approx(1.0)


def test_top_raters_break_ties_by_uid_and_keep_null_last(spark, scratch_dir):
    events = [_event("post_rating", u, "5") for u in ["A00006", "A00005", "A00004", "A00003", "A00002", "A00001"]]
    events += [_event("post_rating", None, "5"), _event("post_review", "A00009", "meh"), _event("post_review", "A00009", "meh")]
    root = _write_tables(spark, scratch_dir, events)
    got = [(r.uid, r.cnt) for r in jobs.top_raters(spark, root).collect()]
    assert got == [("A00001", 1), ("A00002", 1), ("A00003", 1), ("A00004", 1), ("A00005", 1)]


def test_menu_ranks_share_ties_and_skip(spark, scratch_dir):
    orders = [_order("A1", m) for m in ["Pizza"] * 3 + ["Thai"] * 3 + ["BBQ"] * 2 + ["Sushi"]] + [_order("A1", None)]
    root = _write_tables(spark, scratch_dir, orders=orders)
    got = {r.description: (r.cnt, r.rank) for r in jobs.menu_popularity(spark, root).collect()}
    assert got == {"Pizza": (3, 1), "Thai": (3, 1), "BBQ": (2, 3), "Sushi": (1, 4)}


def test_empty_tables(spark, scratch_dir):
    root = _write_tables(spark, scratch_dir)
    assert sorted(tuple(r) for r in jobs.row_counts(spark, root).collect()) == [("app_events", 0), ("app_orders", 0)]
    for name in ["events_by_type", "coupon_usage", "conversion_by_menu", "top_raters", "user_sessions",
                 "daily_active_users", "weekly_retention_cohorts", "peak_hour", "menu_popularity"]:
        assert getattr(jobs, name)(spark, root).count() == 0, name
    rate = jobs.coupon_rate(spark, root).collect()
    assert [(r.is_total, r.count_orders, r.coupon_rate) for r in rate] == [(True, 0, None)]
    signups = jobs.average_monthly_signups(spark, root).first()
    assert (signups.months, signups.avg_signups) == (0, None)
    assert jobs.login_order_correlation(spark, root).first().correlation is None


def test_header_named_like_a_field_wins(spark, scratch_dir):
    headers = [("Host", "h1"), ("uid", "A99999"), ("description", "from header"), ("X-Id", "1"), ("X-Id", "2"), ("x-id", "3")]
    requests = [(1, T0, "GET", "/menu_search?menu=Pizza&menu=Thai", [{"name": n, "value": v} for n, v in headers],
                 "A00001", None, None, None, T0),
                (2, T0, "GET", "/order_food?menu=Caf%C3%A9+Bleu", None, "A00002", None, 12, "Yes", None),
                (3, T0, "GET", "/new_user", [], None, "newbie", None, None, T0),
                (3, T0, "GET", "/new_user", [], None, "newbie", None, None, T0)]
    root = scratch_dir
    spark.createDataFrame(requests, schemas.HTTP_REQUESTS).write.parquet(os.path.join(root, "http_requests.parquet"))
    spark.createDataFrame(schemas.DEFAULT_ROUTES, schemas.ROUTE_MAP).write.parquet(os.path.join(root, "route_map.parquet"))
    rows = jobs.merge_headers(spark, root).collect()
    payload = {}
    for r in rows:
        payload.setdefault(r.request_id, {})[r.name] = r.value
    assert payload[1] == {"event_type": "menu_search", "uid": "A99999", "event_timestamp": "2024-05-3 19:5:7",
                          "description": "from header", "Host": "h1", "X-Id": "2", "x-id": "3"}
    assert payload[2] == {"event_type": "order_food", "uid": "A00002", "description": "Café Bleu", "price": "12", "coupon": "Yes"}
    assert payload[3] == {"event_type": "new_user", "uid": "A00000", "event_timestamp": "2024-05-3 19:5:7", "description": "newbie"}
    published = {r.request_id: json.loads(r.value) for r in jobs.publish_requests(spark, root).collect()}
    assert published[2]["price"] == 12 and published[1]["uid"] == "A99999"


def test_non_integer_prices_become_null_and_keep_the_row(spark):
    prices = ['"12"', "12.5", "3000000000", "null", "99999", "-3", "true"]
    rows = [(schemas.TOPIC, 0, i, T0, 0, None,
             ('{"event_type": "order_food", "uid": "A1", "description": "Pizza", "price": %s}' % p).encode())
            for i, p in enumerate(prices)]
    rows.append((schemas.TOPIC, 0, 99, T0, 0, None, b'{"event_type": "order_food", "uid": "A1"}'))
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    got = Counter(r.price for r in route_orders(df).collect() if r.description)
    assert got == Counter({None: 5, 99999: 1, -3: 1})
    assert route_orders(df).count() == len(rows)


def test_hours_are_utc_in_any_session_zone(spark, scratch_dir):
    root = _write_tables(spark, scratch_dir, orders=[_order("A1", "Pizza", ts=dt.datetime(2024, 5, 3, 19, 0, 0))])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hours = [r.hour for r in jobs.orders_by_hour(spark, root).collect()]
        local = [r.hour for r in jobs.orders_by_local_hour(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [19] and local == [12]


def test_idle_logins_count_null_types_as_other(spark, scratch_dir):
    events = [_event("login", "A1", "d"), _event("login", "A1", "d"), _event("login", "A2", "d"),
              _event(None, "A2", "d"), _event("login", "A3", "d"), _event("login", "na", "d")]
    root = _write_tables(spark, scratch_dir, events, orders=[_order("A3", "Pizza")])
    assert [(r.uid, r.logins) for r in jobs.idle_logins(spark, root).collect()] == [("A1", 2)]


def test_sessions_keep_equal_times_together(spark, scratch_dir):
    t = dt.datetime(2024, 5, 3, 23, 50)
    events = [_event("menu_search", "A1", "Pizza", t), _event("menu_search", "A1", "Pizza", t),
              _event("login", "A1", "d", t + dt.timedelta(minutes=30)),
              _event("login", "A1", "d", t + dt.timedelta(minutes=61))]
    root = _write_tables(spark, scratch_dir, events, orders=[_order("A1", "Pizza", ts=t + dt.timedelta(minutes=40))])
    got = sorted((r.session_start, r.session_end, r.events, r.searches, r.orders) for r in jobs.user_sessions(spark, root).collect())
    assert got == [(t, t + dt.timedelta(minutes=61), 5, 2, 1)]


def test_first_order_before_signup_is_ignored(spark, scratch_dir):
    t = dt.datetime(2024, 5, 3, 12, 0)
    events = [_event("new_user", "A1", "u", t), _event("new_user", "A1", "u", t + dt.timedelta(days=1)),
              _event("new_user", "A2", "u", t)]
    orders = [_order("A1", "Pizza", ts=t - dt.timedelta(hours=1)), _order("A1", "Pizza", ts=t + dt.timedelta(hours=2, seconds=30)),
              _order("A1", "Pizza", ts=t + dt.timedelta(days=3))]
    root = _write_tables(spark, scratch_dir, events, orders)
    got = {r.uid: (r.first_order_at, r.seconds_to_order) for r in jobs.time_to_first_order(spark, root).collect()}
    assert got == {"A1": (t + dt.timedelta(hours=2, seconds=30), 7230), "A2": (None, None)}


def test_order_rows_with_login_type_do_not_count_as_logins(spark, scratch_dir):
    events = [_event("login", "A1", "d")]
    odd_order = list(_order("A1", "Pizza"))
    odd_order[8] = "login"
    root = _write_tables(spark, scratch_dir, events, orders=[tuple(odd_order)])
    shares = {(r.event_type, r.in_window): r.cnt for r in jobs.peak_window_share(spark, root).collect()}
    assert shares == {("login", True): 2}
    assert jobs.idle_logins(spark, root).count() == 1
