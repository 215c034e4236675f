"""Report metrics against their reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from menulytics import jobs
from menulytics.plans import report
from tests.oracle import assert_same, spark_rows

CASES = [
    (jobs.row_counts, report.ROW_COUNTS_SQL, ["table_name", "cnt"]),
    (jobs.events_by_type, report.EVENTS_BY_TYPE_SQL, ["event_type", "cnt"]),
    (jobs.orders_by_type, report.ORDERS_BY_TYPE_SQL, ["event_type", "cnt"]),
    (jobs.search_review_rating_counts, report.SEARCH_REVIEW_RATING_COUNTS_SQL, ["event_type", "description", "cnt"]),
    (jobs.distinct_type_descriptions, report.DISTINCT_TYPE_DESCRIPTIONS_SQL, ["table_name", "event_type", "description"]),
    (jobs.coupon_usage, report.COUPON_USAGE_SQL, ["description", "coupon", "cnt"]),
    (jobs.orders_by_menu_hour, report.ORDERS_BY_MENU_HOUR_SQL, ["description", "hour", "cnt"]),
    (jobs.logins_by_hour, report.LOGINS_BY_HOUR_SQL, ["event_type", "hour", "cnt"]),
    (jobs.orders_by_hour, report.ORDERS_BY_HOUR_SQL, ["event_type", "hour", "cnt"]),
    (jobs.signups_by_month, report.SIGNUPS_BY_MONTH_SQL, ["event_type", "month", "cnt"]),
    (jobs.rating_distribution, report.RATING_DISTRIBUTION_SQL, ["description", "cnt"]),
    (jobs.searches_by_menu, report.SEARCHES_BY_MENU_SQL, ["description", "cnt"]),
    (jobs.conversion_by_menu, report.CONVERSION_BY_MENU_SQL, ["menu_search", "count_searches", "count_orders", "order_ratio"]),
    (jobs.overall_conversion, report.OVERALL_CONVERSION_SQL, ["count_searches", "count_orders", "order_ratio"]),
    (jobs.top_raters, report.TOP_RATERS_SQL, ["uid", "cnt"]),
    (jobs.menu_popularity, report.MENU_POPULARITY_SQL, ["description", "cnt", "rank"]),
    (jobs.top_menus_per_hour, report.TOP_MENUS_PER_HOUR_SQL, ["hour", "rank", "description", "cnt"]),
    (jobs.coupon_rate, report.COUPON_RATE_SQL, ["description", "is_total", "count_orders", "count_coupons", "coupon_rate"]),
    (jobs.revenue_by_menu, report.REVENUE_BY_MENU_SQL, ["description", "orders", "priced_orders", "revenue", "avg_price", "min_price", "max_price", "coupon_orders"]),
    (jobs.orders_for_menu, report.ORDERS_FOR_MENU_SQL, ["event_type", "event_timestamp", "description", "coupon", "price"]),
    (jobs.average_rating, report.AVERAGE_RATING_SQL, ["ratings", "valid_ratings", "invalid_ratings", "avg_stars"]),
    (jobs.orders_by_local_hour, report.ORDERS_BY_LOCAL_HOUR_SQL, ["description", "hour", "cnt"]),
    (jobs.orders_by_weekday_hour, report.ORDERS_BY_WEEKDAY_HOUR_SQL, ["day_of_week", "hour", "cnt"]),
    (jobs.peak_hour, report.PEAK_HOUR_SQL, ["event_type", "hour", "cnt"]),
    (jobs.peak_window_share, report.PEAK_WINDOW_SHARE_SQL, ["event_type", "in_window", "cnt", "share"]),
    (jobs.login_order_correlation, report.LOGIN_ORDER_CORRELATION_SQL, ["correlation"]),
    (jobs.average_monthly_signups, report.AVERAGE_MONTHLY_SIGNUPS_SQL, ["months", "avg_signups"]),
    (jobs.normalized_searches, report.NORMALIZED_SEARCHES_SQL, ["menu_term", "searches", "spellings"]),
    (jobs.hourly_conversion, report.HOURLY_CONVERSION_SQL, ["hour", "count_searches", "count_orders", "order_ratio"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql, columns):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, columns)


def test_hours_ignore_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(jobs.orders_by_menu_hour(spark, sf001), sf001, report.ORDERS_BY_MENU_HOUR_SQL)
        assert_same(jobs.orders_by_local_hour(spark, sf001), sf001, report.ORDERS_BY_LOCAL_HOUR_SQL)
        assert_same(jobs.signups_by_month(spark, sf001), sf001, report.SIGNUPS_BY_MONTH_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_preview_is_five_rows_of_the_table(spark, sf001):
    got = spark_rows(jobs.preview_events(spark, sf001))
    table = spark_rows(jobs._events(spark, sf001))
    assert sum(got.values()) == 5
    assert all(table[row] >= n for row, n in got.items())


def test_ratio_rounds_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from menulytics.functions import rounded_ratio

    df = spark.createDataFrame([(1001, 2000), (1, 3), (2, 3), (5, 0), (0, 7), (7, 2)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.501, 0.333, 0.667, None, 0.0, 3.5]


def test_uid_classes(spark):
    from menulytics.functions import uid_class

    # Made-up user ids, including lookalikes of valid ones.
    ids = ["A00317", "A123456", "na", None, "a00317", " A01168 ", "A0031", "A00317\n", "A\u0663\u0663\u0663\u0663\u0663", "NA"]
    df = spark.createDataFrame([(u,) for u in ids], "uid string")
    got = [r[0] for r in df.select(uid_class(F.col("uid"))).collect()]
    assert got == ["valid", "valid", "na", "null", "malformed", "malformed", "malformed", "malformed", "malformed", "malformed"]


def test_sort_rows_mixed_directions_nulls_last(spark):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", None), ("a", 3), ("b", 2)], "k string, v int")
    got = [tuple(r) for r in report.sort_rows(df, "k", "-v").collect()]
    assert got == [("a", 3), ("a", None), ("b", 2), ("b", 1), (None, 2)]


def test_coupon_usage_order(spark, odd):
    rows = [(r.description, r.coupon) for r in jobs.coupon_usage(spark, odd).collect()]
    key = [((d is None, d or ""), (c is None, "".join(chr(0x10FFFF - ord(ch)) for ch in (c or "")))) for d, c in rows]
    assert key == sorted(key)
