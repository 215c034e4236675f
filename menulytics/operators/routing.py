"""Route topic records to the orders table, the events table or quarantine.

Every record lands in exactly one target:

* ``orders``: routable records whose ``event_type`` is exactly ``order_food``;
* ``events``: all other routable records, including other spellings of the
  type and an explicit JSON null;
* ``rejected``: null or empty values, text that is not JSON, JSON that is not
  an object, and objects without ``event_type``.

The functions are pure DataFrame transforms and work on batch and streaming
DataFrames alike. The payload is parsed once per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics import schemas
from menulytics.functions.payload import (
    allow_repeated_keys,
    event_time,
    json_int,
    json_string,
    json_text,
    marked_payload,
    parse_marked,
    reject_reason,
)

TARGETS = ("orders", "events", "rejected")


def decode_envelope(records: DataFrame) -> DataFrame:
    """Keep what the tables use of a record: the payload as text and the
    record time (``raw_event``, ``kafka_timestamp``), plus the record's
    position for checks."""
    return records.select(
        F.col("value").cast("string").alias("raw_event"),
        F.col("timestamp").cast("timestamp").alias("kafka_timestamp"),
        "partition",
        "offset",
        "value",
    )


def _target(reason: Column, event_type: Column) -> Column:
    return (
        F.when(reason.isNotNull(), F.lit("rejected"))
        .when(event_type.eqNullSafe(schemas.ORDER_EVENT_TYPE), F.lit("orders"))
        .otherwise(F.lit("events"))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Parse every record once and tag it with its target.

    Adds ``raw_event``, ``payload`` (VARIANT), ``reason`` (null for routable
    records), ``event_type`` (text) and ``target``. Keeps ``partition``,
    ``offset``, ``timestamp`` and ``value``. Of a key that a payload repeats,
    the last value counts.
    """
    allow_repeated_keys(records.sparkSession)
    raw = F.col("value").cast("string")
    parsed = records.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        raw.alias("raw_event"),
        parse_marked(raw).alias("parsed"),
    )
    # A step of its own, so that the parsed value is computed once.
    parsed = parsed.withColumn("payload", marked_payload(F.col("raw_event"), F.col("parsed"))).drop("parsed")
    reason = reject_reason(F.col("value"), F.col("payload"))
    typed = parsed.withColumn("reason", reason).withColumn(
        "event_type", F.when(F.col("reason").isNull(), json_text(F.col("payload"), "event_type", F.col("raw_event")))
    )
    return typed.withColumn("target", _target(F.col("reason"), F.col("event_type")))


def landed_columns(schema) -> list[Column]:
    """Typed columns of a landed table's schema, read from the parsed
    payload of classified records."""
    payload = F.col("payload")
    out = []
    for field in schema.fields:
        name = field.name
        if name == "raw_event":
            out.append(F.col("raw_event"))
        elif name == "kafka_timestamp":
            out.append(F.col("timestamp").cast("timestamp").alias(name))
        elif name == "event_timestamp":
            out.append(event_time(payload).alias(name))
        elif name == "event_type":
            out.append(F.col("event_type"))
        elif name == "price":
            out.append(json_int(payload, schemas.WIRE_KEYS[name]).alias(name))
        elif name in ("accept", "host", "user_agent"):
            out.append(json_string(payload, schemas.WIRE_KEYS[name]).alias(name))
        else:
            out.append(json_text(payload, schemas.WIRE_KEYS[name], F.col("raw_event")).alias(name))
    return out


def select_rows(classified: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """The classified rows meeting ``condition``, projected to ``columns``.

    The selection is a generator (``inline``) rather than a filter: Catalyst
    pushes a filter below the projection that parses the payload, which would
    parse each kept record's JSON a second time.
    """
    row = F.struct(*columns)
    keep = F.when(condition, F.array(row)).otherwise(F.array())
    return classified.select(F.inline(keep))


def _rows_for(classified: DataFrame, target: str, columns: list[Column]) -> DataFrame:
    return select_rows(classified, F.col("target") == target, columns)


def routable_fields(records: DataFrame) -> DataFrame:
    """Every routable record (orders and events alike) with the fields the
    running metrics use: target, event_type, uid, description, event time
    and record time."""
    c = classify_records(records)
    payload = F.col("payload")
    return select_rows(
        c,
        F.col("target") != "rejected",
        [
            F.col("target"),
            F.col("event_type"),
            json_text(payload, "uid", F.col("raw_event")).alias("uid"),
            json_text(payload, "description", F.col("raw_event")).alias("description"),
            event_time(payload).alias("event_time"),
            F.col("timestamp").alias("record_time"),
        ],
    )


def to_orders(classified: DataFrame) -> DataFrame:
    """Typed orders-table rows of the classified records routed to orders."""
    return _rows_for(classified, "orders", landed_columns(schemas.APP_ORDERS))


def to_events(classified: DataFrame) -> DataFrame:
    """Typed events-table rows of the classified records routed to events."""
    return _rows_for(classified, "events", landed_columns(schemas.APP_EVENTS))


def to_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected records with their position, text and reason."""
    columns = [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.col("raw_event").alias("raw_value"),
        F.col("reason"),
    ]
    return _rows_for(classified, "rejected", columns)


def route_orders(records: DataFrame) -> DataFrame:
    """Orders table rows from topic records (rejects and events dropped)."""
    return to_orders(classify_records(records))


def route_events(records: DataFrame) -> DataFrame:
    """Events table rows from topic records (rejects and orders dropped)."""
    return to_events(classify_records(records))


def quarantine_records(records: DataFrame) -> DataFrame:
    """Topic records that cannot be routed, with the reason."""
    return to_quarantine(classify_records(records))


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Stop the query with an error at the first unroutable record.

    The check is a ``raise_error`` inside the projection, so it runs in the
    executors as rows stream through; nothing is collected.
    """
    check = F.when(
        F.col("target") == "rejected",
        F.raise_error(
            F.concat(
                F.lit("unroutable record ("),
                F.col("reason"),
                F.lit(") at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
            )
        ),
    )
    return classified.where(F.coalesce(check.cast("boolean"), F.lit(True)))
