"""Type landed rows again from their stored payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics import schemas
from menulytics.operators.routing import classify_records, landed_columns

HEADERS = {
    "accept": "accept",
    "host": "host",
    "user_agent": "user-agent",
    "x_request_id": "x-request-id",
    "x_forwarded_for": "x-forwarded-for",
}
"""Columns for client headers and the lower-case keys they come from."""

TABLES = {"orders": "app_orders", "events": "app_events", "rejected": "rejected"}


def _header(fields: Column, key: str) -> Column:
    """The string under the first of the keys that equal ``key`` in any case."""
    name = F.array_min(F.filter(F.map_keys(fields), lambda k: F.lower(k) == key))
    value = F.element_at(fields, name)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def reparse(landed: DataFrame) -> DataFrame:
    """One row per row of ``landed`` (raw_event, kafka_timestamp), routed and
    typed as the ingest does it today; table_name tells where it belongs.

    Client headers are found whatever the case of their keys. A payload that
    cannot be routed has only its text, its record time and table_name 'rejected'.
    """
    records = landed.select(
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("kafka_timestamp").alias("timestamp"),
        F.col("raw_event").cast("binary").alias("value"),
    )
    typed = {f.name: c for f, c in zip(schemas.APP_ORDERS.fields, landed_columns(schemas.APP_ORDERS))}
    routable = F.col("target") != "rejected"
    for name in ("coupon", "price"):
        typed[name] = F.when(F.col("target") == "orders", typed[name])
    fields = F.when(routable, F.try_variant_get("payload", F.lit("$"), "map<string,variant>"))
    names = F.create_map(*[F.lit(x) for pair in TABLES.items() for x in pair])
    classified = classify_records(records).withColumn("fields", fields)
    return classified.select(
        F.element_at(names, F.col("target")).alias("table_name"),
        "raw_event",
        typed["kafka_timestamp"],
        *[_header(F.col("fields"), key).alias(name) for name, key in HEADERS.items()],
        *[
            F.when(routable, typed[name]).alias(name)
            for name in ("coupon", "description", "event_timestamp", "event_type", "price", "uid")
        ],
    )
