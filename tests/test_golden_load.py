"""End to end on a volume load: a request log of 42,452 requests of 19
kinds with fixed repeat counts goes through the route table, the JSON
topic and the streaming ingest, and the report over the landed tables must
give the figures that follow from the request counts alone.

The request log is built by the test (made-up users, times and headers);
only the routes, arguments and repeat counts matter.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from menulytics import schemas
from menulytics.operators.requests import encode_events
from menulytics.plans import report
from menulytics.sources import topic
from menulytics.streaming import ingest
from menulytics.streaming.ingest import BOUNDED_TRIGGER, IngestLayout

# (url, repeat count) of the volume load.
LOAD = [
    ("/new_user", 1000),
    ("/login", 5827),
    ("/login0", 8291),
    ("/create_profile", 367),
    ("/menu_search?menu=Mexican", 2125),
    ("/menu_search?menu=Lebanese", 3457),
    ("/menu_search?menu=Thai", 286),
    ("/menu_search?menu=Pizza", 5249),
    ("/order_food?menu=Mexican", 104),
    ("/order_food?menu=Lebanese", 29),
    ("/order_food?menu=Thai", 282),
    ("/order_food?menu=Pizza", 4311),
    ("/post_review?review=The+food+was+amazing!", 1098),
    ("/post_review?review=Yuck-o-rama!!!", 1326),
    ("/post_rating?stars=5", 98),
    ("/post_rating?stars=4", 6243),
    ("/post_rating?stars=3", 1021),
    ("/post_rating?stars=2", 12),
    ("/post_rating?stars=1", 1326),
]


def _request_log(spark):
    kinds = spark.createDataFrame([(i, u, n) for i, (u, n) in enumerate(LOAD)], "kind int, url string, n int")
    rows = kinds.select("kind", "url", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))
    received = F.timestamp_seconds(F.lit(1_546_300_800) + F.col("kind") * 100_000 + F.col("k"))
    is_order = F.col("url").startswith("/order_food")
    headers = F.array(
        F.struct(F.lit("Host").alias("name"), F.lit("localhost:5000").alias("value")),
        F.struct(F.lit("User-Agent").alias("name"), F.lit("ApacheBench/2.3").alias("value")),
        F.struct(F.lit("Accept").alias("name"), F.lit("*/*").alias("value")),
    )
    return rows.select(
        (F.col("kind") * 100_000 + F.col("k")).cast("bigint").alias("request_id"),
        received.alias("received_at"),
        F.lit("GET").alias("method"),
        "url",
        headers.alias("headers"),
        F.when(F.col("url") != "/new_user", F.format_string("A%05d", F.col("k") % 1000)).alias("uid"),
        F.when(~F.col("url").contains("?"), F.lit("detail")).alias("detail"),
        F.when(is_order, F.lit(20)).alias("price"),
        F.when(is_order, F.lit("No")).alias("coupon"),
        received.alias("event_timestamp"),
    )


def test_volume_load_through_the_whole_pipeline(spark, scratch_dir):
    requests = _request_log(spark)
    assert requests.count() == 42_452
    routes = spark.createDataFrame(schemas.DEFAULT_ROUTES, schemas.ROUTE_MAP)
    topic_path = os.path.join(scratch_dir, "topic")
    topic.publish(topic.as_envelope(encode_events(requests, routes)), topic_path)
    layout = IngestLayout(os.path.join(scratch_dir, "landed"))
    ingest.await_all(ingest.ingest_all(topic.read_topic_stream(spark, topic_path), layout.root, BOUNDED_TRIGGER))
    events = spark.read.schema(schemas.APP_EVENTS).parquet(layout.events)
    orders = spark.read.schema(schemas.APP_ORDERS).parquet(layout.orders)
    assert spark.read.schema(schemas.QUARANTINE).parquet(layout.quarantine).count() == 0

    assert {r.event_type: r.cnt for r in report.count_by_type(events).collect()} == {
        "new_user": 1000, "login": 14_118, "create_profile": 367, "menu_search": 11_117,
        "post_review": 2424, "post_rating": 8700,
    }
    assert {r.event_type: r.cnt for r in report.count_by_type(orders).collect()} == {"order_food": 4726}
    assert {(r.event_type, r.description): r.cnt for r in report.search_review_rating_counts(events).collect()} == {
        ("menu_search", "Mexican"): 2125, ("menu_search", "Lebanese"): 3457, ("menu_search", "Thai"): 286,
        ("menu_search", "Pizza"): 5249, ("post_review", "The food was amazing!"): 1098,
        ("post_review", "Yuck-o-rama!!!"): 1326, ("post_rating", "5"): 98, ("post_rating", "4"): 6243,
        ("post_rating", "3"): 1021, ("post_rating", "2"): 12, ("post_rating", "1"): 1326,
    }
    assert {r.description: r.cnt for r in report.rating_distribution(events).collect()} == {
        "5": 98, "4": 6243, "3": 1021, "2": 12, "1": 1326,
    }
    conversion = {r.menu_search: (r.count_searches, r.count_orders, r.order_ratio)
                  for r in report.conversion_by_menu(events, orders).collect()}
    assert conversion == {
        "Lebanese": (3457, 29, 0.008), "Mexican": (2125, 104, 0.049),
        "Pizza": (5249, 4311, 0.821), "Thai": (286, 282, 0.986),
    }
    overall = report.overall_conversion(events, orders).first()
    assert (overall.count_searches, overall.count_orders, overall.order_ratio) == (11_117, 4726, 0.425)
    assert [r.menu for r in report.menu_popularity(orders).orderBy("rank").select(F.col("description").alias("menu")).collect()] == [
        "Pizza", "Thai", "Mexican", "Lebanese"]
    # Registrations were numbered from A00000 in arrival order.
    signups = events.where(F.col("event_type") == "new_user").agg(F.min("uid"), F.max("uid"), F.count_distinct("uid")).first()
    assert tuple(signups) == ("A00000", "A00999", 1000)
    assert events.agg(F.count("user_agent")).first()[0] == events.count()


# Hours 10 to 21: orders per menu and logins per hour of the volume load.
HOURS = list(range(10, 22))
ORDER_HOURS = {
    "Lebanese": [2, 0, 0, 3, 2, 0, 0, 5, 6, 7, 4, 0],
    "Mexican": [5, 4, 4, 4, 2, 4, 2, 19, 16, 29, 9, 6],
    "Pizza": [127, 144, 136, 137, 119, 135, 122, 647, 678, 1311, 627, 128],
    "Thai": [10, 12, 7, 8, 9, 6, 11, 46, 30, 81, 55, 7],
}
LOGIN_HOURS = [423, 433, 476, 391, 437, 455, 428, 2057, 2138, 4343, 2105, 432]
# Orders with a coupon per menu, and profiles created in months 1 to 6.
COUPONS = {"Lebanese": 5, "Mexican": 24, "Pizza": 1054, "Thai": 80}
PROFILE_MONTHS = [69, 76, 59, 52, 46, 64]


def _timed_request_log(spark):
    """The volume load with hours, coupons and months assigned by row
    position so that the hourly, coupon and monthly counts are known."""
    import datetime as dt

    rows = []
    rid = 0

    def add(url, ts, uid="A00001", detail=None, price=None, coupon=None):
        nonlocal rid
        rid += 1
        rows.append((rid, ts, "GET", url, [{"name": "User-Agent", "value": "ApacheBench/2.3"}],
                     uid, detail, price, coupon, ts))

    day = dt.datetime(2019, 1, 4)
    for menu, per_hour in ORDER_HOURS.items():
        i = 0
        for hour, n in zip(HOURS, per_hour):
            for _ in range(n):
                add(f"/order_food?menu={menu}", day.replace(hour=hour, minute=5, second=7), price=20,
                    coupon="Yes" if i < COUPONS[menu] else "No")
                i += 1
    logins = iter(["/login"] * 5827 + ["/login0"] * 8291)
    for hour, n in zip(HOURS, LOGIN_HOURS):
        for _ in range(n):
            add(next(logins), day.replace(hour=hour), detail="device")
    for month, n in enumerate(PROFILE_MONTHS, start=1):
        for _ in range(n):
            add("/create_profile", dt.datetime(2019, month, 4, 12), detail="Thai")
    add("/create_profile", dt.datetime(2019, 6, 30, 19, 5, 7), detail="Thai")  # re-dated to June 31 below
    for url, n in LOAD:
        if url.startswith(("/menu_search", "/post_review", "/post_rating", "/new_user")):
            for _ in range(n):
                add(url, day.replace(hour=12), uid=None if url == "/new_user" else "A00001", detail="name")
    return spark.createDataFrame(rows, schemas.HTTP_REQUESTS), rid


def test_volume_load_hours_coupons_and_months(spark, scratch_dir):
    requests, last_id = _timed_request_log(spark)
    assert requests.count() == 42_452
    routes = spark.createDataFrame(schemas.DEFAULT_ROUTES, schemas.ROUTE_MAP)
    records = encode_events(requests, routes)
    # One profile is sent dated June 31, a day that does not exist.
    profiles_end = 4726 + 14_118 + sum(PROFILE_MONTHS) + 1
    june31 = F.col("request_id") == F.lit(profiles_end)
    assert last_id == 42_452
    records = records.withColumn(
        "value", F.when(june31, F.regexp_replace("value", "2019-06-30 19:5:7", "2019-06-31 19:5:7")).otherwise(F.col("value")))
    topic_path = os.path.join(scratch_dir, "topic")
    topic.publish(topic.as_envelope(records), topic_path)
    layout = IngestLayout(os.path.join(scratch_dir, "landed"))
    ingest.await_all(ingest.ingest_all(topic.read_topic_stream(spark, topic_path), layout.root, BOUNDED_TRIGGER))
    events = spark.read.schema(schemas.APP_EVENTS).parquet(layout.events)
    orders = spark.read.schema(schemas.APP_ORDERS).parquet(layout.orders)

    by_menu_hour = {(r.description, r.hour): r.cnt for r in report.orders_by_menu_hour(orders).collect()}
    assert len(by_menu_hour) == 43
    assert by_menu_hour == {(m, h): n for m, per in ORDER_HOURS.items() for h, n in zip(HOURS, per) if n}
    assert [r.cnt for r in report.logins_by_hour(events).collect()] == LOGIN_HOURS
    assert [r.cnt for r in report.orders_by_hour(orders).collect()] == [144, 160, 147, 152, 132, 145, 135, 717, 730, 1428, 695, 141]
    assert {(r.description, r.coupon): r.cnt for r in report.coupon_usage(orders).collect()} == {
        (m, c): n for m in ORDER_HOURS for c, n in (("Yes", COUPONS[m]), ("No", sum(ORDER_HOURS[m]) - COUPONS[m]))}
    rates = {r.description: r.coupon_rate for r in report.coupon_rate(orders).collect()}
    assert rates == {"Lebanese": 0.172, "Mexican": 0.231, "Pizza": 0.244, "Thai": 0.284, None: 0.246}
    assert {r.event_type: (r.hour, r.cnt) for r in report.peak_hour(events, orders).collect()
            if r.event_type in ("login", "order_food")} == {"login": (19, 4343), "order_food": (19, 1428)}
    shares = {(r.event_type, r.in_window): (r.cnt, r.share) for r in report.peak_window_share(events, orders).collect()}
    assert shares[("order_food", True)] == (2853, 0.604) and shares[("login", True)] == (8586, 0.608)
    assert round(report.login_order_correlation(events, orders).first().correlation, 3) == 0.999
    months = {r.month: r.cnt for r in report.signups_by_month(events).collect()}
    assert months == {1: 69, 2: 76, 3: 59, 4: 52, 5: 46, 6: 64, None: 1}
    avg = report.average_monthly_signups(events).first()
    assert (avg.months, avg.avg_signups) == (6, 61.0)


def test_smoke_load_one_request_of_each_kind(spark):
    """The 19 request kinds once each give 4 orders and 15 events."""
    from menulytics.operators.requests import requests_to_events

    rows = [(i, None, "GET", url, None, "A00001", "d", 20, "No", None) for i, (url, _) in enumerate(LOAD)]
    requests = spark.createDataFrame(rows, schemas.HTTP_REQUESTS)
    routes = spark.createDataFrame(schemas.DEFAULT_ROUTES, schemas.ROUTE_MAP)
    events = requests_to_events(requests, routes)
    assert events.where(F.col("event_type") == "order_food").count() == 4
    assert events.where(F.col("event_type") != "order_food").count() == 15
