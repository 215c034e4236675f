"""Schemas of the app's tables and records.

One StructType per table; parsers, DDL and tests all derive from these, so
the column names and types are declared once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC = "menu_app_events"
"""Name of the event topic the app publishes to."""

ORDER_EVENT_TYPE = "order_food"
"""The event type routed to the orders table; compared exactly."""

# Records as a stream source delivers them (the Kafka source schema).
TOPIC_RECORDS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Landed non-order events, in stored column order.
APP_EVENTS = StructType(
    [
        StructField("raw_event", StringType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("accept", StringType()),
        StructField("host", StringType()),
        StructField("user_agent", StringType()),
        StructField("description", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("event_type", StringType()),
        StructField("uid", StringType()),
    ]
)

# Landed orders: the event columns plus coupon (after user_agent) and price
# (after event_type).
APP_ORDERS = StructType(
    [
        StructField("raw_event", StringType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("accept", StringType()),
        StructField("host", StringType()),
        StructField("user_agent", StringType()),
        StructField("coupon", StringType()),
        StructField("description", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("event_type", StringType()),
        StructField("price", IntegerType()),
        StructField("uid", StringType()),
    ]
)

# Records that cannot be routed, with the reason.
QUARANTINE = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("raw_value", StringType()),
        StructField("reason", StringType()),
    ]
)

HEADER = StructType([StructField("name", StringType()), StructField("value", StringType())])

HTTP_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("method", StringType()),
        StructField("url", StringType()),
        StructField("headers", ArrayType(HEADER)),
        StructField("uid", StringType()),
        StructField("detail", StringType()),
        StructField("price", IntegerType()),
        StructField("coupon", StringType()),
        StructField("event_timestamp", TimestampType()),
    ]
)

ROUTE_MAP = StructType(
    [
        StructField("path", StringType()),
        StructField("event_type", StringType()),
        StructField("arg_name", StringType()),
        StructField("uid_rule", StringType()),
        StructField("order_fields", BooleanType()),
    ]
)

# The app's nine routes: path, event type, query argument copied into the
# description, user-id rule, and whether the event carries price and coupon.
DEFAULT_ROUTES = [
    ("/", "default", None, "none", False),
    ("/new_user", "new_user", None, "assigned", False),
    ("/login", "login", None, "request", False),
    ("/login0", "login", None, "request", False),
    ("/create_profile", "create_profile", None, "request", False),
    ("/menu_search", "menu_search", "menu", "request", False),
    ("/order_food", "order_food", "menu", "request", True),
    ("/post_review", "post_review", "review", "request", False),
    ("/post_rating", "post_rating", "stars", "request", False),
]

# Wire names of the JSON keys each landed column comes from. Header keys are
# matched case-sensitively; User-Agent is renamed so catalog tables and the
# stored files agree on the column name.
WIRE_KEYS = {
    "accept": "Accept",
    "host": "Host",
    "user_agent": "User-Agent",
    "coupon": "coupon",
    "description": "description",
    "event_timestamp": "event_timestamp",
    "event_type": "event_type",
    "price": "price",
    "uid": "uid",
}


def ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``raw_event STRING, ...``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
