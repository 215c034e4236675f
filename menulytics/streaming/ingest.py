"""Streaming ingest: the event topic into the typed orders and events tables.

Each target table is written by its own Structured Streaming query with a
Parquet file sink and its own checkpoint. The file sink's commit log makes
each table exactly-once: a restart on the same checkpoint resumes from the
saved source offsets, and readers of the table folder see only committed
micro-batches. A fan-out run starts three such queries (orders, events,
quarantine) over the same topic in one application; the routing is
disjoint, so every record lands in exactly one of them.

Every query here is stateless (parse, route, project), so micro-batches
need no shuffle and scale with the number of topic partitions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from menulytics import schemas
from menulytics.operators.routing import (
    classify_records,
    fail_on_reject,
    landed_columns,
    to_events,
    to_orders,
    to_quarantine,
)
from menulytics.session import list_names

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
"""Micro-batch interval of a continuously running ingest."""

BOUNDED_TRIGGER = {"availableNow": True}
"""Process everything available now, in as many batches as needed, then stop."""


@dataclass(frozen=True)
class IngestLayout:
    """Where a fan-out ingest keeps its tables and checkpoints.

    By default tables and their checkpoints live under one root so they move
    together; each table may be given its own path. Each sink has its own
    checkpoint folder under the root.
    """

    root: str
    orders_path: str | None = None
    events_path: str | None = None
    quarantine_path: str | None = None

    @property
    def orders(self) -> str:
        return self.orders_path or f"{self.root}/app_orders"

    @property
    def events(self) -> str:
        return self.events_path or f"{self.root}/app_events"

    @property
    def quarantine(self) -> str:
        return self.quarantine_path or f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def tables(self) -> dict[str, str]:
        return {"orders": self.orders, "events": self.events, "rejected": self.quarantine}


def check_sink_checkpoint(df: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Refuse to start a file sink whose folder already has committed
    batches when its checkpoint is missing.

    A new checkpoint would restart batch numbering at 0, and the sink would
    skip those batch ids as already committed, silently losing records.
    """
    spark = df.sparkSession
    committed = [n for n in list_names(spark, f"{sink_path}/_spark_metadata") if not n.startswith(".")]
    if committed and not list_names(spark, f"{checkpoint}/commits"):
        raise RuntimeError(
            f"sink {sink_path} has committed batches but checkpoint {checkpoint} is missing; "
            "restore the checkpoint or land into a new folder"
        )


def write_parquet_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with an exactly-once file sink."""
    check_sink_checkpoint(df, path, checkpoint)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def _classified(records: DataFrame, on_bad: str) -> DataFrame:
    if on_bad not in ("fail", "quarantine"):
        raise ValueError("on_bad must be 'fail' or 'quarantine'")
    c = classify_records(records)
    return fail_on_reject(c) if on_bad == "fail" else c


def ingest_orders(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_bad: str = "fail",
    quarantine_path: str | None = None,
    quarantine_checkpoint: str | None = None,
) -> list[StreamingQuery]:
    """Stream order events into the orders table.

    ``on_bad="fail"`` stops the query at the first unroutable record;
    ``"quarantine"`` keeps running and lands such records in
    ``quarantine_path``. Records are never dropped silently.
    """
    c = _classified(records, on_bad)
    queries = [write_parquet_stream(to_orders(c), path, checkpoint, trigger)]
    if on_bad == "quarantine":
        queries.append(_quarantine_sink(c, quarantine_path, quarantine_checkpoint, trigger))
    return queries


def ingest_events(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_bad: str = "fail",
    quarantine_path: str | None = None,
    quarantine_checkpoint: str | None = None,
) -> list[StreamingQuery]:
    """Stream every routable non-order event into the events table (see
    ``ingest_orders`` for ``on_bad``)."""
    c = _classified(records, on_bad)
    queries = [write_parquet_stream(to_events(c), path, checkpoint, trigger)]
    if on_bad == "quarantine":
        queries.append(_quarantine_sink(c, quarantine_path, quarantine_checkpoint, trigger))
    return queries


def _quarantine_sink(c: DataFrame, path, checkpoint, trigger) -> StreamingQuery:
    if not path or not checkpoint:
        raise ValueError("quarantine needs a path and a checkpoint")
    return write_parquet_stream(to_quarantine(c), path, checkpoint, trigger)


def ingest_all(
    records: DataFrame, root: str | IngestLayout, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Fan the topic out to the orders table, the events table and the
    quarantine, each with its own file sink and checkpoint. ``root`` is the
    folder for all of them, or a layout that names each table's path.

    Starting again on the same ``root`` resumes from the saved offsets and
    appends only records not yet landed.
    """
    layout = root if isinstance(root, IngestLayout) else IngestLayout(root)
    c = classify_records(records)
    return [
        write_parquet_stream(to_orders(c), layout.orders, layout.checkpoint("orders"), trigger),
        write_parquet_stream(to_events(c), layout.events, layout.checkpoint("events"), trigger),
        write_parquet_stream(
            to_quarantine(c), layout.quarantine, layout.checkpoint("quarantine"), trigger
        ),
    ]


def unified_columns() -> list[Column]:
    """One row layout for all three targets: the orders columns (only
    orders carry coupon and price), the quarantine columns, and the target."""
    routable = F.col("target") != "rejected"
    is_order = F.col("target") == "orders"
    cols = [
        F.when(is_order if field.name in ("coupon", "price") else routable, col).alias(field.name)
        for field, col in zip(schemas.APP_ORDERS.fields, landed_columns(schemas.APP_ORDERS))
    ]
    return cols + [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.when(~routable, F.col("raw_event")).alias("raw_value"),
        F.col("reason"),
        F.col("target"),
    ]


def ingest_all_single_pass(records: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Fan the topic out in one query: each record is parsed once and
    written to one file sink partitioned by ``target`` (orders, events,
    rejected) under ``root/landed``.

    For very high volumes this reads and parses the topic once instead of
    once per table. Readers use ``read_single_pass``, which reads through the
    sink's commit log, so they see whole committed batches, and scans only
    the target's partition.
    """
    c = classify_records(records)
    return write_parquet_stream(
        c.select(*unified_columns()),
        f"{root}/landed",
        f"{root}/_checkpoints/landed",
        trigger,
        partition_by=["target"],
    )


TARGET_COLUMNS = {
    "orders": [f.name for f in schemas.APP_ORDERS.fields],
    "events": [f.name for f in schemas.APP_EVENTS.fields],
    "rejected": [f.name for f in schemas.QUARANTINE.fields],
}


def read_single_pass(spark: SparkSession, root: str, target: str) -> DataFrame:
    """One target of a single-pass ingest, with that table's columns."""
    landed = spark.read.parquet(f"{root}/landed")
    return landed.where(F.col("target") == target).select(*TARGET_COLUMNS[target])


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.1) -> None:
    """Wait for queries to finish. If one fails, stop the others and raise its error."""
    while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
        time.sleep(poll_seconds)
    stop_all(queries)
    for q in queries:
        q.awaitTermination()


def stop_all(queries: list[StreamingQuery]) -> None:
    """Stop running queries. A micro-batch that this interrupts is run again,
    with the same records, by the next start on the checkpoint."""
    for q in queries:
        q.stop()


def stop_after_commit(queries: list[StreamingQuery], poll_seconds: float = 0.1) -> None:
    """Wait until every query has finished a micro-batch, then stop them all."""
    while any(q.isActive and q.lastProgress is None for q in queries):
        time.sleep(poll_seconds)
    stop_all(queries)
    await_all(queries)


# DuckDB reference for the typed rows of the two tables, over topic_records.
_TYPED_CTE = """
WITH r AS (SELECT timestamp, value, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM topic_records),
c AS (SELECT * FROM r WHERE value IS NOT NULL AND octet_length(value) > 0 AND json_valid(txt)
      AND json_type(txt) = 'OBJECT' AND list_contains(json_keys(txt), 'event_type')),
t AS (SELECT *, json_type(txt, '$.event_timestamp') AS ts_type,
             json_extract_string(txt, '$.event_timestamp') AS ts_text FROM c),
p AS (SELECT *,
        coalesce(
          CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
               THEN timezone('UTC', try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) END,
          CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)')
               THEN try_strptime(replace(ts_text, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) END
        ) AS event_time FROM t)
"""

INGEST_ORDERS_SQL = _TYPED_CTE + """
SELECT txt AS raw_event, timestamp AS kafka_timestamp,
  json_extract_string(txt, '$.Accept') AS accept, json_extract_string(txt, '$.Host') AS host,
  json_extract_string(txt, '$."User-Agent"') AS user_agent, json_extract_string(txt, '$.coupon') AS coupon,
  json_extract_string(txt, '$.description') AS description, event_time AS event_timestamp,
  json_extract_string(txt, '$.event_type') AS event_type,
  CASE WHEN json_type(txt, '$.price') IN ('UBIGINT', 'BIGINT')
        AND TRY_CAST(json_extract_string(txt, '$.price') AS BIGINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(txt, '$.price') AS INTEGER) END AS price,
  json_extract_string(txt, '$.uid') AS uid
FROM p WHERE json_extract_string(txt, '$.event_type') = 'order_food'
"""

INGEST_EVENTS_SQL = _TYPED_CTE + """
SELECT txt AS raw_event, timestamp AS kafka_timestamp,
  json_extract_string(txt, '$.Accept') AS accept, json_extract_string(txt, '$.Host') AS host,
  json_extract_string(txt, '$."User-Agent"') AS user_agent,
  json_extract_string(txt, '$.description') AS description, event_time AS event_timestamp,
  json_extract_string(txt, '$.event_type') AS event_type, json_extract_string(txt, '$.uid') AS uid
FROM p WHERE json_extract_string(txt, '$.event_type') IS DISTINCT FROM 'order_food'
"""

INGEST_ALL_SQL = """
WITH r AS (SELECT value, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM topic_records),
c AS (SELECT CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'rejected'
        WHEN NOT json_valid(txt) THEN 'rejected'
        WHEN json_type(txt) <> 'OBJECT' THEN 'rejected'
        WHEN NOT list_contains(json_keys(txt), 'event_type') THEN 'rejected'
        WHEN json_extract_string(txt, '$.event_type') = 'order_food' THEN 'orders'
        ELSE 'events' END AS target FROM r),
t AS (SELECT * FROM (VALUES ('orders'), ('events'), ('rejected')) v(target))
SELECT t.target, count(c.target) AS cnt FROM t LEFT JOIN c ON t.target = c.target GROUP BY t.target
"""
