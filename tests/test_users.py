"""Per-user analytics against reference SQL; approximations against exact
answers within their stated error."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from menulytics import jobs
from menulytics.operators import maintenance
from menulytics.operators.sessions import sessionize
from menulytics.plans import users
from tests.oracle import assert_same, duck

CASES = [
    (jobs.user_activity_summary, users.USER_ACTIVITY_SUMMARY_SQL,
     ["uid", "events", "logins", "searches", "orders", "ratings", "reviews", "first_seen", "last_seen"]),
    (jobs.daily_active_users, users.DAILY_ACTIVE_USERS_SQL, ["event_date", "active_users", "events"]),
    (jobs.user_sessions, users.USER_SESSIONS_SQL, ["uid", "session_start", "session_end", "events", "searches", "orders"]),
    (jobs.distinct_user_conversion, users.DISTINCT_USER_CONVERSION_SQL,
     ["description", "searchers", "buyers", "buyers_who_searched", "user_ratio"]),
    (jobs.searchers_without_orders, users.SEARCHERS_WITHOUT_ORDERS_SQL, ["uid", "searches", "last_search"]),
    (jobs.idle_logins, users.IDLE_LOGINS_SQL, ["uid", "logins"]),
    (jobs.weekly_retention_cohorts, users.WEEKLY_RETENTION_COHORTS_SQL, ["cohort_week", "weeks_since", "active_users", "cohort_size"]),
    (jobs.time_to_first_order, users.TIME_TO_FIRST_ORDER_SQL, ["uid", "registered_at", "first_order_at", "seconds_to_order"]),
    (jobs.search_to_order_funnel, users.SEARCH_TO_ORDER_FUNNEL_SQL, ["description", "searches", "converted", "conversion"]),
    (jobs.repeat_buyers, users.REPEAT_BUYERS_SQL, ["description", "buyers", "repeat_buyers", "repeat_rate"]),
    (jobs.coupon_return_rate, users.COUPON_RETURN_RATE_SQL,
     ["first_with_coupon", "buyers", "returned", "later_orders", "return_rate"]),
    (jobs.ratings_by_last_order, users.RATINGS_BY_LAST_ORDER_SQL, ["menu", "ratings", "one_star", "five_star", "avg_stars"]),
    (jobs.review_terms_by_stars, users.REVIEW_TERMS_BY_STARS_SQL, ["term", "stars", "reviews"]),
    (jobs.session_next_steps, users.SESSION_NEXT_STEPS_SQL,
     ["event_type", "next_event_type", "ends_session", "steps", "users"]),
    (jobs.erase_user_data, maintenance.ERASE_USER_DATA_SQL, ["table_name", "rows_before", "rows_erased", "rows_after"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_users_match_sql(spark, request, which, job, sql, columns):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, columns)


def test_sessions_cross_chunk_boundaries(spark):
    """Small chunks force sessions across chunk edges; the result must equal
    a direct single pass."""
    # Made-up activity times for the test.
    base = dt.datetime(2024, 5, 1, 23, 40)
    minutes = [0, 10, 25, 50, 51, 120, 125, 125, 300, 329, 359, 390, 1500]
    rows = [("u1", base + dt.timedelta(minutes=m)) for m in minutes] + [("u2", base), ("u2", base)]
    df = spark.createDataFrame(rows, "uid string, ts timestamp")
    got = sorted((r.uid, r.session_start, r.session_end, r.events)
                 for r in sessionize(df, "uid", "ts", gap_seconds=1800, chunk_seconds=600).collect())
    # Reference: one ordered pass per user.
    want = []
    for u in ("u1", "u2"):
        times = sorted(t for k, t in rows if k == u)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=30):
                want.append((u, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want.append((u, start, prev, n))
    assert got == sorted(want)


def _exact(root: str, sql: str) -> dict:
    con = duck(root)
    try:
        return {r[0]: r[1:] for r in con.execute(sql).fetchall()}
    finally:
        con.close()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_buyers_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _exact(root, """SELECT description, count(*), count(DISTINCT CASE WHEN uid <> 'na' THEN uid END)
                            FROM app_orders WHERE description IS NOT NULL GROUP BY 1""")
    got = jobs.approx_distinct_buyers_by_menu(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        orders, buyers = exact[r.description]
        assert r.orders == orders
        assert abs(r.approx_buyers - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_daily_users_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _exact(root, users.DAILY_ACTIVE_USERS_SQL.replace(
        "SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, count(DISTINCT uid) AS active_users, count(*) AS events",
        "SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT uid)"))
    got = jobs.approx_daily_active_users(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        events, active = exact[r.event_date]
        assert r.events == events
        assert abs(r.approx_users - active) <= 0.05 * active


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    prices: dict[str, list[int]] = {}
    for d, p in con.execute("SELECT description, price FROM app_orders WHERE description IS NOT NULL AND price IS NOT NULL").fetchall():
        prices.setdefault(d, []).append(p)
    con.close()
    got = jobs.approx_price_quantiles(spark, root).collect()
    assert len(got) == len(prices)
    for r in got:
        values = sorted(prices[r.description])
        n = len(values)
        assert r.priced_orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.description, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.description, q, v, target)


def test_funnel_pairs_across_hour_boundaries(spark):
    """Searches near the end of an hour match orders early in the next one;
    an order exactly 30 minutes later counts, one a second later does not.
    The rows are made up for the test."""
    import datetime as dt

    from menulytics import schemas

    t = dt.datetime(2024, 5, 3, 10, 50)
    def ev(uid, menu, ts):
        return ("{}", ts, None, None, None, menu, ts, "menu_search", uid)
    def od(uid, menu, ts):
        return ("{}", ts, None, None, None, "No", menu, ts, "order_food", 20, uid)
    events = spark.createDataFrame([ev("A1", "Pizza", t), ev("A1", "Pizza", t), ev("A2", "Pizza", t),
                                    ev("A3", "Thai", t), ev("A4", "Thai", t)], schemas.APP_EVENTS)
    orders = spark.createDataFrame([od("A1", "Pizza", t + dt.timedelta(minutes=30)),
                                    od("A2", "Pizza", t + dt.timedelta(minutes=30, seconds=1)),
                                    od("A3", "Thai", t - dt.timedelta(seconds=1)),
                                    od("A4", "Sushi", t + dt.timedelta(minutes=5))], schemas.APP_ORDERS)
    got = {r.description: (r.searches, r.converted) for r in users.search_to_order_funnel(events, orders).collect()}
    assert got == {"Pizza": (3, 2), "Thai": (2, 0)}
