"""Jobs: each reads the tables stored under ``root`` and returns the result
DataFrame of one analysis. Tables are ``<root>/<table>.parquet``.

These are the entry points a scheduler or notebook calls; the transforms
they bind live in :mod:`menulytics.plans`, :mod:`menulytics.operators` and
:mod:`menulytics.streaming`.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from menulytics import schemas
from menulytics.operators import maintenance, pseudonyms, records, reparse, requests
from menulytics.plans import active_ranges, approximate, forecast, menus, paths, propensity, quality, report, trends, users
from menulytics.session import is_folder, run_dir
from menulytics.sources import catalog, export, tables, topic
from menulytics.streaming import follow_up, ingest, live
from menulytics.streaming.backfill import backfill
from menulytics.streaming.commit import VersionedTable
from menulytics.streaming.ingest import BOUNDED_TRIGGER, IngestLayout


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.app_events(spark, root)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return tables.app_orders(spark, root)


# ---------------------------------------------------------------- report


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each landed table."""
    return report.row_counts(_events(spark, root), _orders(spark, root))


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Landed non-order events per exact event type."""
    return report.count_by_type(_events(spark, root))


def orders_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders per exact event type."""
    return report.count_by_type(_orders(spark, root))


def search_review_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of searches, reviews and ratings."""
    return report.search_review_rating_counts(_events(spark, root))


def distinct_type_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event type and description pairs in each landed table."""
    return report.distinct_type_descriptions(_events(spark, root), _orders(spark, root))


def coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    """Orders per menu and coupon flag, menu ascending and 'Yes' first."""
    return report.coupon_usage(_orders(spark, root))


def orders_by_menu_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders per menu and UTC hour of day."""
    return report.orders_by_menu_hour(_orders(spark, root))


def logins_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Logins per UTC hour of day."""
    return report.logins_by_hour(_events(spark, root))


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders per event type and UTC hour of day."""
    return report.orders_by_hour(_orders(spark, root))


def signups_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Profile creations per UTC month number."""
    return report.signups_by_month(_events(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per star value, kept as text."""
    return report.rating_distribution(_events(spark, root))


def searches_by_menu(spark: SparkSession, root: str) -> DataFrame:
    """Searches with a user id per menu."""
    return report.searches_by_menu(_events(spark, root))


def hourly_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Searches, orders and orders per search for each UTC hour of day."""
    return report.hourly_conversion(_events(spark, root), _orders(spark, root))


def normalized_searches(spark: SparkSession, root: str) -> DataFrame:
    """Searches per menu term after white-space and case normalization."""
    return report.normalized_searches(_events(spark, root))


def conversion_by_menu(spark: SparkSession, root: str) -> DataFrame:
    """Searches, orders and orders per search for menus both searched and ordered."""
    return report.conversion_by_menu(_events(spark, root), _orders(spark, root))


def overall_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Orders per search over all menus."""
    return report.overall_conversion(_events(spark, root), _orders(spark, root))


def top_raters(spark: SparkSession, root: str) -> DataFrame:
    """The five users who posted the most ratings."""
    return report.top_raters(_events(spark, root))


def menu_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Menus ranked by number of orders (ties share a rank)."""
    return report.menu_popularity(_orders(spark, root))


def top_menus_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The three most ordered menus in each UTC hour of day."""
    return report.top_menus_per_hour(_orders(spark, root))


def coupon_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders that used a coupon, per menu and overall."""
    return report.coupon_rate(_orders(spark, root))


def revenue_by_menu(spark: SparkSession, root: str) -> DataFrame:
    """Orders, priced orders, revenue, price range and coupon orders per menu."""
    return report.revenue_by_menu(_orders(spark, root))


def orders_for_menu(spark: SparkSession, root: str, menu: str = "Lebanese") -> DataFrame:
    """The orders of one menu with time, coupon and price."""
    return report.orders_for_menu(_orders(spark, root), menu)


def preview_events(spark: SparkSession, root: str) -> DataFrame:
    """Any five rows of the landed events table."""
    return report.preview(_events(spark, root), 5)


def average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean star rating over valid ratings, and how many ratings are invalid."""
    return report.average_rating(_events(spark, root))


def orders_by_local_hour(
    spark: SparkSession, root: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Orders per menu and local hour of day in a chosen time zone."""
    return report.orders_by_local_hour(_orders(spark, root), zone)


def orders_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Orders per ISO day of week and UTC hour."""
    return report.orders_by_weekday_hour(_orders(spark, root))


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """The busiest UTC hour of day per event type."""
    return report.peak_hour(_events(spark, root), _orders(spark, root))


def peak_window_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of logins and of orders in the evening window of UTC hours 18 to 20."""
    return report.peak_window_share(_events(spark, root), _orders(spark, root))


def login_order_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of logins and orders over the UTC hours of day."""
    return report.login_order_correlation(_events(spark, root), _orders(spark, root))


def average_monthly_signups(spark: SparkSession, root: str) -> DataFrame:
    """Mean profile creations per UTC calendar month that has any."""
    return report.average_monthly_signups(_events(spark, root))


# ---------------------------------------------------------------- topic audits


def _records(spark: SparkSession, root: str) -> DataFrame:
    return tables.topic_records(spark, root)


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that cannot be routed, with the reason."""
    return quality.quarantine(_records(spark, root))


def dedupe_replayed_records(spark: SparkSession, root: str) -> DataFrame:
    """Topic records with broker re-deliveries removed (one per partition and offset)."""
    return records.dedupe_replayed_records(_records(spark, root))


def retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries: records repeating a payload sent at most 10 seconds before."""
    return records.find_retries(_records(spark, root))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records in, and how many go to orders, events and rejects."""
    return quality.ingest_reconciliation(_records(spark, root))


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which keys and value types the topic's payloads hold, per target."""
    return quality.payload_key_profile(_records(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Routable records per event type and lateness of record time behind event time."""
    return quality.late_arrival_report(_records(spark, root))


def event_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per event type: records with missing, invalid, offset and plain event times."""
    return quality.event_time_quality(_records(spark, root))


def uid_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed table and user-id class (valid, na, null, malformed)."""
    return quality.uid_quality(_events(spark, root), _orders(spark, root))


def events_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct users per serving host and client user agent."""
    return quality.events_by_client(_events(spark, root), _orders(spark, root))


# ---------------------------------------------------------------- ingest


BATCH_BYTES = 1 << 40
"""Topic bytes in one micro-batch; a longer backlog is worked off in several."""


def topic_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    """The stored topic records under ``root`` as a streaming source: all
    part files of a folder, or the one file that holds them."""
    if "max_files_per_trigger" not in options:
        options = {"maxBytesPerTrigger": str(BATCH_BYTES), **options}
    path = tables.table_path(root, "topic_records")
    if is_folder(spark, path):
        return topic.read_topic_stream(spark, path, **options)
    return topic.read_topic_stream(spark, root, file_glob=path.rpartition("/")[2], **options)


def _read_landed(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _target_counts(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    parts = [
        _read_landed(spark, layout.orders, schemas.APP_ORDERS).select(F.lit("orders").alias("target")),
        _read_landed(spark, layout.events, schemas.APP_EVENTS).select(F.lit("events").alias("target")),
        _read_landed(spark, layout.quarantine, schemas.QUARANTINE).select(F.lit("rejected").alias("target")),
    ]
    targets = spark.createDataFrame([("orders",), ("events",), ("rejected",)], "target string")
    landed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = landed.groupBy("target").agg(F.count(F.lit(1)).alias("cnt"))
    return targets.join(counts, "target", "left").select(
        "target", F.coalesce(F.col("cnt"), F.lit(0)).alias("cnt")
    )


def ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into a new orders table (rejects quarantined) and
    return the landed rows."""
    layout = IngestLayout(run_dir(spark, "ingest_orders"))
    queries = ingest.ingest_orders(
        topic_stream(spark, root),
        layout.orders,
        layout.checkpoint("orders"),
        BOUNDED_TRIGGER,
        on_bad="quarantine",
        quarantine_path=layout.quarantine,
        quarantine_checkpoint=layout.checkpoint("quarantine"),
    )
    ingest.await_all(queries)
    return _read_landed(spark, layout.orders, schemas.APP_ORDERS)


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into a new events table (rejects quarantined) and
    return the landed rows."""
    layout = IngestLayout(run_dir(spark, "ingest_events"))
    queries = ingest.ingest_events(
        topic_stream(spark, root),
        layout.events,
        layout.checkpoint("events"),
        BOUNDED_TRIGGER,
        on_bad="quarantine",
        quarantine_path=layout.quarantine,
        quarantine_checkpoint=layout.checkpoint("quarantine"),
    )
    ingest.await_all(queries)
    return _read_landed(spark, layout.events, schemas.APP_EVENTS)


def ingest_all(spark: SparkSession, root: str) -> DataFrame:
    """Fan the topic out to orders, events and quarantine; rows per target."""
    layout = IngestLayout(run_dir(spark, "ingest_all"))
    ingest.await_all(ingest.ingest_all(topic_stream(spark, root), layout.root, BOUNDED_TRIGGER))
    return _target_counts(spark, layout)


def resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Start the fan-out ingest file by file, stop it after its first
    batches, and restart it on the same checkpoints, where it goes on with the
    records not yet landed. A second restart finds nothing left to add."""
    layout = IngestLayout(run_dir(spark, "resume_ingest"))
    ingest.stop_after_commit(ingest.ingest_all(topic_stream(spark, root, max_files_per_trigger=1), layout.root))
    for _ in range(2):
        ingest.await_all(ingest.ingest_all(topic_stream(spark, root), layout.root, BOUNDED_TRIGGER))
    return _target_counts(spark, layout)


def backfill_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all available topic records next to the landed tables: rows per
    table over the landed folders, which stay as they are, and the new ones."""
    layout = IngestLayout(run_dir(spark, "backfill_ingest"))
    query = backfill(
        topic_stream(spark, root), layout.events, layout.orders, layout.quarantine, layout.checkpoint("backfill")
    )
    ingest.await_all([query])
    added = {"app_events": layout.events, "app_orders": layout.orders}
    parts = [
        tables.read_table(spark, root, name)
        .unionByName(_read_landed(spark, added[name], schema))
        .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("cnt"))
        for name, schema in catalog.LANDED_TABLES.items()
    ]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- request log


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.http_requests(spark, root)


def _routes(spark: SparkSession, root: str) -> DataFrame:
    return tables.route_map(spark, root)


def parse_query_arguments(spark: SparkSession, root: str) -> DataFrame:
    """The decoded query arguments of each logged request."""
    return requests.parse_query_arguments(_requests(spark, root))


def requests_to_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per routable logged request, as the app's route table defines it."""
    return requests.requests_to_events(_requests(spark, root), _routes(spark, root))


def unroutable_requests(spark: SparkSession, root: str) -> DataFrame:
    """Logged requests that yield no event, with the reason."""
    return requests.unroutable_requests(_requests(spark, root), _routes(spark, root))


def assign_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free sequential user numbers and ids for registrations, in arrival order."""
    return requests.assign_user_ids(_requests(spark, root), _routes(spark, root))


def merge_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each event's payload as key/value rows: fields plus request headers, headers winning."""
    return requests.merge_headers(_requests(spark, root), _routes(spark, root))


def publish_requests(spark: SparkSession, root: str) -> DataFrame:
    """Publish each routable request's event to a file topic as one unkeyed
    JSON record, and return what the topic then holds."""
    path = f"{run_dir(spark, 'publish_requests')}/{schemas.TOPIC}"
    events = requests.encode_events(_requests(spark, root), _routes(spark, root))
    topic.publish(topic.as_envelope(events, keep=["request_id"]), path)
    published = spark.read.schema(StructType(schemas.TOPIC_RECORDS.fields + [StructField("request_id", LongType())])).parquet(path)
    return published.select("request_id", F.col("value").cast("string").alias("value"), "timestamp")


def requests_to_landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Request log -> JSON records on a file topic -> fan-out ingest into
    the events and orders tables (and quarantine); rows per target."""
    work = run_dir(spark, "requests_to_landed_tables")
    topic_path = f"{work}/topic"
    records = topic.as_envelope(requests.encode_events(_requests(spark, root), _routes(spark, root)))
    topic.publish(records, topic_path)
    layout = IngestLayout(f"{work}/landed")
    stream = topic.read_topic_stream(spark, topic_path)
    ingest.await_all(ingest.ingest_all(stream, layout.root, BOUNDED_TRIGGER))
    return _target_counts(spark, layout)


# ---------------------------------------------------------------- users


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile per user: rows of each kind, first and last seen."""
    return users.user_activity_summary(_events(spark, root), _orders(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users and rows per UTC day."""
    return users.daily_active_users(_events(spark, root), _orders(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """User sessions separated by more than 30 minutes of inactivity."""
    return users.user_sessions(_events(spark, root), _orders(spark, root))


def distinct_user_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per menu: distinct searchers, distinct buyers and buyers who also searched."""
    return users.distinct_user_conversion(_events(spark, root), _orders(spark, root))


def searchers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Users who search but never order, with their searches and latest search."""
    return users.searchers_without_orders(_events(spark, root), _orders(spark, root))


def idle_logins(spark: SparkSession, root: str) -> DataFrame:
    """Users who log in and do nothing else, with their logins."""
    return users.idle_logins(_events(spark, root), _orders(spark, root))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users of each first-seen week active in each later week."""
    return users.weekly_retention_cohorts(_events(spark, root), _orders(spark, root))


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Per menu: distinct buyers, buyers who ordered it at least twice, and the repeat rate."""
    return users.repeat_buyers(_orders(spark, root))


def coupon_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Buyers who order again after a first order with and without a coupon."""
    return users.coupon_return_rate(_orders(spark, root))


def ratings_by_last_order(spark: SparkSession, root: str) -> DataFrame:
    """Star ratings per menu that their user had ordered last."""
    return users.ratings_by_last_order(_events(spark, root), _orders(spark, root))


def review_terms_by_stars(spark: SparkSession, root: str) -> DataFrame:
    """Terms of reviews by the stars that their author gave last."""
    return users.review_terms_by_stars(_events(spark, root))


def session_next_steps(spark: SparkSession, root: str) -> DataFrame:
    """What users do next within a session, or that it ends."""
    return users.session_next_steps(_events(spark, root), _orders(spark, root))


def order_demand_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 4, 24)) -> DataFrame:
    """Expected and actual orders for each hour of the week from ``start``."""
    return forecast.order_demand_forecast(_orders(spark, root), start)


def search_to_order_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per menu: searches, and those followed by the same user's order of that menu within 30 minutes."""
    return users.search_to_order_funnel(_events(spark, root), _orders(spark, root))


def time_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Per signed-up user: sign-up time, first order after it, and seconds between."""
    return users.time_to_first_order(_events(spark, root), _orders(spark, root))


def signup_order_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of new users that has ordered within n days of signing up."""
    return trends.signup_order_curve(_events(spark, root), _orders(spark, root))


def order_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which orders kept one level apart from the weekly rhythm."""
    return trends.order_level_shifts(_orders(spark, root))


def order_path_chances(spark: SparkSession, root: str) -> DataFrame:
    """How much each kind of step in a session adds to the chance of an order."""
    return paths.order_path_chances(_events(spark, root), _orders(spark, root))


def menus_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Menus that the buyers of other menus order too, with confidence and lift."""
    return menus.menus_ordered_together(_orders(spark, root))


def menu_recommendations(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Three new menus for each buyer, learned from the orders before ``start``."""
    return menus.menu_recommendations(_orders(spark, root), start)


def search_menu_matches(spark: SparkSession, root: str) -> DataFrame:
    """The menu that each search term means, misspellings included."""
    return menus.search_menu_matches(_events(spark, root), _orders(spark, root))


# ---------------------------------------------------------------- approximate


def active_users_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users of the last 7 and 28 days for every date, from stored daily summaries."""
    path = f"{run_dir(spark, 'active_users_any_range')}/daily_users"
    active_ranges.add_rows(spark, path, _events(spark, root), _orders(spark, root))
    return active_ranges.trailing_users(active_ranges.read_summaries(spark, path))


def approx_distinct_buyers_by_menu(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per menu (HyperLogLog++, within 5%), with exact order counts."""
    return approximate.approx_distinct_buyers_by_menu(_orders(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 order price per menu, rank error at most 1% of n."""
    return approximate.approx_price_quantiles(_orders(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++, within 5%), with exact row counts."""
    return approximate.approx_daily_active_users(_events(spark, root), _orders(spark, root))


# ---------------------------------------------------------------- catalog and files


def _landed_locations(root: str) -> dict[str, str]:
    return {name: tables.table_path(root, name) for name in catalog.LANDED_TABLES}


def _registered_session(spark: SparkSession, root: str, declared: bool = True) -> SparkSession:
    """A new session (own current database and temporary views) whose
    current database is new and holds the landed tables, with their declared
    columns or else with those that the files have."""
    session = spark.newSession()
    name = f"menu_app_{uuid.uuid4().hex[:12]}"
    catalog.use_database(session, name, f"{run_dir(spark, 'catalog')}/{name}.db")
    catalog.register_landed_tables(session, _landed_locations(root), declared)
    return session


def register_landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register both landed tables; rows and filled user agents read back
    through the catalog."""
    session = _registered_session(spark, root)
    parts = [
        catalog.read_table(session, name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count("user_agent").alias("user_agent_filled"),
        )
        for name in catalog.LANDED_TABLES
    ]
    return parts[0].unionByName(parts[1])


def describe_landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of the landed tables, as the catalog finds them in the files."""
    session = _registered_session(spark, root, declared=False)
    parts = [catalog.describe_table(session, name) for name in catalog.LANDED_TABLES]
    return parts[0].unionByName(parts[1])


def list_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables registered for the app in a fresh current database."""
    return catalog.list_tables(_registered_session(spark, root))


ADHOC_SQL = """
WITH coupon_users AS (
  SELECT uid, max(lower(coupon) IN ('yes', 'y', 'true')) AS used_coupon
  FROM app_orders WHERE uid IS NOT NULL AND uid <> 'na' GROUP BY uid
), stars AS (
  SELECT uid, try_cast(description AS INT) AS stars FROM app_events WHERE event_type = 'post_rating'
)
SELECT coalesce(used_coupon, false) AS used_coupon, count(DISTINCT uid) AS raters,
       try_divide(sum(stars), count(stars)) AS average_stars
FROM coupon_users JOIN stars USING (uid)
WHERE stars BETWEEN 1 AND 5
GROUP BY 1
"""
"""Do buyers who use coupons rate the app better than those who never do?"""


def adhoc_sql_views(spark: SparkSession, root: str, sql: str = ADHOC_SQL) -> DataFrame:
    """Name the landed tables as views in a new session and run ``sql``."""
    session = spark.newSession()
    return catalog.query_views(
        session, sql, app_events=_events(session, root), app_orders=_orders(session, root)
    )


def export_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the orders table to CSV and read the export back."""
    path = f"{run_dir(spark, 'export_orders_csv')}/app_orders_csv"
    export.export_csv(_orders(spark, root), path)
    return export.read_csv_export(spark, path, schemas.APP_ORDERS)


def compact_landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both landed tables into fewer, larger files and switch the
    readers of the catalog tables to them; rows read before and after."""
    work = run_dir(spark, "compact_landed_tables")
    session = _registered_session(spark, root)
    parts = []
    for name, schema in catalog.LANDED_TABLES.items():
        target = f"{work}/{name}"
        before = catalog.read_table(session, name).agg(F.count(F.lit(1)).alias("rows_before"))
        maintenance.compact(session, tables.table_path(root, name), target, schema)
        maintenance.switch_location(session, name, target)
        after = catalog.read_table(session, name).agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(before.crossJoin(after).select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    return parts[0].unionByName(parts[1])


MONITORING_ACCOUNT = "A00317"


def erase_user_data(spark: SparkSession, root: str, uids: tuple[str, ...] = (MONITORING_ACCOUNT,)) -> DataFrame:
    """Rewrite both landed tables without the rows of some users and switch
    readers to them; rows read before, erased and read after. The old files
    are left for their owner to remove."""
    work = run_dir(spark, "erase_user_data")
    session = _registered_session(spark, root)
    parts = []
    for name in catalog.LANDED_TABLES:
        landed = catalog.read_table(session, name)
        before = landed.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(maintenance.belongs_to(F.col("uid"), list(uids))).alias("rows_erased"),
        )
        maintenance.erase_users(landed, list(uids), f"{work}/{name}")
        maintenance.switch_location(session, name, f"{work}/{name}")
        after = catalog.read_table(session, name).agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(before.crossJoin(after).select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def reparse_landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the landed tables from their stored payloads, with client
    headers that older typing rules missed; unroutable rows are kept apart."""
    path = f"{run_dir(spark, 'reparse_landed_tables')}/tables"
    stored = [df.select("raw_event", "kafka_timestamp") for df in (_events(spark, root), _orders(spark, root))]
    rebuilt = reparse.reparse(stored[0].unionByName(stored[1]))
    rebuilt.write.partitionBy("table_name").parquet(path)
    return spark.read.schema(rebuilt.schema).parquet(path).select(rebuilt.drop("raw_event").columns)


def share_pseudonymous_tables(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write both landed tables for outside analysts, with pseudonyms in place of user ids. Give the
    same ``secret`` again to get the same pseudonyms; without one, a new one is made up and forgotten."""
    secret = secret or secrets.token_hex(32)
    work = run_dir(spark, "share_pseudonymous_tables")
    parts = []
    for name in catalog.LANDED_TABLES:
        shared = pseudonyms.pseudonymous(tables.read_table(spark, root, name), secret)
        shared.write.parquet(f"{work}/{name}")
        parts.append(spark.read.schema(shared.schema).parquet(f"{work}/{name}").select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def partition_landed_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite both landed tables partitioned by UTC event date; rows per
    table and date read back from the partitioned folders."""
    work = run_dir(spark, "partition_landed_by_date")
    parts = []
    for name, schema in catalog.LANDED_TABLES.items():
        target = f"{work}/{name}"
        maintenance.partition_by_date(tables.read_table(spark, root, name), target)
        with_date = StructType(schema.fields + [StructField("event_date", DateType())])
        parts.append(
            spark.read.schema(with_date).parquet(target)
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.lit(name).alias("table_name"), "event_date", "cnt")
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- running metrics

CONVERSION_SCHEMA = "menu_search string, count_searches bigint, count_orders bigint, order_ratio double"


def _run_versions(spark: SparkSession, root: str, name: str, build, schema) -> DataFrame:
    work = run_dir(spark, name)
    query = live.write_result_versions(
        build(topic_stream(spark, root)), f"{work}/result", f"{work}/_checkpoint", BOUNDED_TRIGGER
    )
    ingest.await_all([query])
    return VersionedTable(f"{work}/result").read(spark, schema)


def stream_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Running count of routable records per event type, to the end of the topic."""
    return _run_versions(spark, root, "stream_counts_by_type", live.running_counts_by_type, live.COUNTS_BY_TYPE)


def stream_conversion_by_menu(spark: SparkSession, root: str) -> DataFrame:
    """Running search-to-order conversion per menu, to the end of the topic."""
    return _run_versions(
        spark, root, "stream_conversion_by_menu", live.running_conversion_by_menu, CONVERSION_SCHEMA
    )


def _run_append(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    work = run_dir(spark, name)
    result = build(topic_stream(spark, root))
    ahead = live.events_ahead(topic_stream(spark, root))
    queries = [
        ingest.write_parquet_stream(result, f"{work}/result", f"{work}/_checkpoints/result", BOUNDED_TRIGGER),
        ingest.write_parquet_stream(ahead, f"{work}/ahead", f"{work}/_checkpoints/ahead", BOUNDED_TRIGGER),
    ]
    ingest.await_all(queries)
    return spark.read.schema(result.schema).parquet(f"{work}/result")


def stream_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time windows per type, closed by the watermark; events
    dated ahead of their record land in a table of their own."""
    return _run_append(spark, root, "stream_hourly_windows", live.hourly_windows)


def stream_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """User sessions on the stream, emitted once the watermark passes them;
    events dated ahead of their record land in a table of their own."""
    before = spark.conf.get(live.MERGE_SESSIONS_EARLY)
    spark.conf.set(live.MERGE_SESSIONS_EARLY, "true")  # a query keeps the settings it started with
    try:
        return _run_append(spark, root, "stream_session_windows", live.session_windows)
    finally:
        spark.conf.set(live.MERGE_SESSIONS_EARLY, before)


def stream_dedupe_retries(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the topic with re-deliveries and producer retries (identical
    payloads within ten seconds) removed before landing; rows per target."""
    layout = IngestLayout(run_dir(spark, "stream_dedupe_retries"))
    query = live.land_without_retries(
        topic_stream(spark, root), layout.root, layout.checkpoint("deduped"), trigger=BOUNDED_TRIGGER
    )
    ingest.await_all([query])
    return _target_counts(spark, layout)


def _run_follow_up(spark: SparkSession, root: str, name: str, step, remembered: str, schema: str) -> DataFrame:
    work = run_dir(spark, name)
    follower = follow_up.FollowUp(work, step, remembered)
    ingest.await_all([follower.start(topic_stream(spark, root), f"{work}/_checkpoint", BOUNDED_TRIGGER)])
    follower.finish(spark)
    return spark.read.schema(schema).parquet(follower.results).drop("batch_id")


def stream_search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Users who searched menus three times without ordering, told at the third search."""
    return _run_follow_up(
        spark, root, "stream_search_alerts", follow_up.search_alerts, follow_up.PENDING_SEARCHES, follow_up.ALERTS
    )


def stream_order_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each order with what its user had searched for in the half hour before it."""
    return _run_follow_up(spark, root, "stream_order_sources", follow_up.order_sources, follow_up.STEPS, follow_up.SOURCES)


def daily_metrics_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per event type merged from the stream batch by batch."""
    work = run_dir(spark, "daily_metrics_upsert")
    query = live.daily_metrics_upsert(
        topic_stream(spark, root), f"{work}/daily", f"{work}/_checkpoint", BOUNDED_TRIGGER
    )
    ingest.await_all([query])
    return VersionedTable(f"{work}/daily").read(spark, live.DAILY_METRICS)


# ---------------------------------------------------------------- model


def order_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Searching users scored by their modelled likelihood to order."""
    return propensity.order_propensity(_events(spark, root), _orders(spark, root))
