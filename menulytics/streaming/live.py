"""Running metrics over the event topic.

* ``running_counts_by_type`` and ``running_conversion_by_menu`` are
  streaming aggregations whose state lives in the checkpoint; the complete
  result after each micro-batch is small (one row per type or menu) and is
  stored as a new version of a result table.
* ``hourly_windows`` and ``session_windows`` aggregate by event time with a
  watermark: a window is emitted once, when the watermark passes its end,
  and records arriving later than the watermark allows are dropped.
* ``dedupe_retries`` drops producer retries (identical payloads) and broker
  re-deliveries (same partition and offset) within a time bound, keeping the
  dedupe state bounded by the watermark.
* ``daily_metrics_upsert`` merges each micro-batch's counts into a daily
  table keyed by (event_date, event_type); late events update their own
  day, and a replayed batch is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from menulytics.functions import rounded_ratio, utc_date
from menulytics.operators.records import dedupe_replayed_records, retries_among
from menulytics.operators.routing import classify_records, routable_fields, to_events, to_orders, to_quarantine
from menulytics.plans.quality import ROUTED_CTE
from menulytics.streaming.commit import VersionedTable, write_batch
from menulytics.streaming.ingest import DEFAULT_TRIGGER, IngestLayout

SEARCH = "menu_search"

COUNTS_BY_TYPE = StructType([StructField("event_type", StringType()), StructField("cnt", LongType())])

DAILY_METRICS = StructType(
    [
        StructField("event_date", DateType()),
        StructField("event_type", StringType()),
        StructField("cnt", LongType()),
    ]
)


def running_counts_by_type(records: DataFrame) -> DataFrame:
    """Routable records per exact event type (JSON null its own group)."""
    return routable_fields(records).groupBy("event_type").agg(F.count(F.lit(1)).alias("cnt"))


def running_conversion_by_menu(records: DataFrame) -> DataFrame:
    """Searches (events with type exactly menu_search) and orders per menu,
    counting rows with a user id, for menus present on both sides."""
    r = routable_fields(records)
    is_search = (F.col("target") == "events") & (F.col("event_type") == SEARCH)
    is_order = F.col("target") == "orders"
    has_uid = F.col("uid").isNotNull()
    per_menu = (
        r.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(
            F.count_if(is_search).alias("search_rows"),
            F.count_if(is_order).alias("order_rows"),
            F.count_if(is_search & has_uid).alias("count_searches"),
            F.count_if(is_order & has_uid).alias("count_orders"),
        )
    )
    return per_menu.where((F.col("search_rows") > 0) & (F.col("order_rows") > 0)).select(
        F.col("description").alias("menu_search"),
        "count_searches",
        "count_orders",
        rounded_ratio(F.col("count_orders"), F.col("count_searches")).alias("order_ratio"),
    )


def write_result_versions(
    result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Store the complete result of a streaming aggregation as one version
    per micro-batch (see ``VersionedTable``). Rewriting a version after a
    replay is idempotent."""
    table = VersionedTable(path)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
"""Merges a user's events into sessions before the shuffle, so that a very
active user sends a few sessions, not all events, to one task."""

AHEAD = "1 hour"
"""How far an event may be dated ahead of its record before its clock is not trusted."""


def _is_ahead(ahead: str) -> Column:
    return F.col("event_time") > F.col("record_time") + F.expr(f"INTERVAL {ahead}")


def events_ahead(records: DataFrame, ahead: str = AHEAD) -> DataFrame:
    """Routable records dated more than ``ahead`` after their record time.

    One such event would move the watermark into the future and make the
    stream drop everything after it, so windows leave these records out.
    """
    return routable_fields(records).where(_is_ahead(ahead))


def _trusted(records: DataFrame, ahead: str) -> DataFrame:
    return routable_fields(records).where(F.col("event_time").isNotNull() & ~_is_ahead(ahead))


def hourly_windows(
    records: DataFrame, watermark: str = "2 hours", window: str = "1 hour", ahead: str = AHEAD
) -> DataFrame:
    """Routable records per event type in tumbling event-time windows.

    Records without an event time and those of ``events_ahead`` are left
    out; a record whose event time
    is older than the watermark (latest event time seen minus ``watermark``)
    when it arrives is dropped.
    """
    r = _trusted(records, ahead)
    return (
        r.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", window).alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "cnt",
        )
    )


def session_windows(
    records: DataFrame, gap_minutes: int = 30, watermark: str = "2 hours", ahead: str = AHEAD
) -> DataFrame:
    """Per-user sessions by event time, emitted once the watermark passes
    their end, with the same definition as the batch ``user_sessions``: a
    gap of at most ``gap_minutes`` keeps a session going.

    Spark's session windows close a session at exactly last event + gap, so
    the window gap is one microsecond longer; the reported end is the last
    event time. The records of ``events_ahead`` are left out.
    """
    r = _trusted(records, ahead).where(F.col("uid").isNotNull() & (F.col("uid") != "na"))
    t = F.col("event_type")
    gap = f"{gap_minutes * 60 * 1_000_000 + 1} microseconds"
    return (
        r.withWatermark("event_time", watermark)
        .groupBy(F.session_window("event_time", gap).alias("s"), "uid")
        .agg(
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(t == SEARCH).alias("searches"),
            F.count_if(F.col("target") == "orders").alias("orders"),
        )
        .select(
            "uid",
            F.col("s.start").alias("session_start"),
            "session_end",
            "events",
            "searches",
            "orders",
        )
    )


def dedupe_retries(records: DataFrame, within: str = "10 seconds") -> DataFrame:
    """Drop broker re-deliveries (same topic, partition, offset) and
    producer retries (byte-identical payload) that arrive within ``within``
    of the first copy, by record time. Keys are kept in state only until the
    watermark passes them, and payloads are keyed by a SHA-256 digest.

    This is Spark's bounded-state deduplication: the bound decides how long
    a key is remembered, so copies further apart than ``within`` that reach
    the same micro-batch are dropped as well. ``find_retries`` gives the
    exact time-bounded definition over a stored topic."""
    keyed = records.withColumn("_digest", F.sha2(F.coalesce(F.col("value"), F.lit(b"")), 256))
    once = keyed.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(
        ["topic", "partition", "offset"]
    )
    # Records without a payload have nothing to repeat; keep each of them.
    empty = F.col("value").isNull() | (F.length("value") == 0)
    keyed_once = once.withColumn(
        "_key", F.when(empty, F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))).otherwise(F.col("_digest"))
    )
    return keyed_once.dropDuplicatesWithinWatermark(["_key"]).drop("_digest", "_key")


RECENT_RECORDS = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ts", LongType()),
        StructField("digest", StringType()),
        StructField("size", IntegerType()),
    ]
)


class RecentRecords:
    """Positions and payload digests of the latest records, by which later
    micro-batches recognize re-deliveries and retries.

    A record counts as a repeat when it has the position of a record sent at
    most ``within_seconds`` + ``lateness_seconds`` before the latest one, or
    when a byte-identical payload was sent at most ``within_seconds`` before
    it, exactly as ``find_retries`` defines it. So a record arriving up to
    ``lateness_seconds`` late is still compared with everything it could
    repeat.
    """

    def __init__(self, path: str, within_seconds: int = 10, lateness_seconds: int = 600):
        self._table = VersionedTable(path)
        self._within = within_seconds
        self._keep_us = (within_seconds + lateness_seconds) * 1_000_000

    def split(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The batch's records that repeat no other, and what is known of all
        recent records with this batch."""
        previous = self._table.read_before(batch.sparkSession, batch_id, RECENT_RECORDS)
        batch = dedupe_replayed_records(batch)
        current = batch.select(
            "partition",
            "offset",
            F.unix_micros("timestamp").alias("ts"),
            F.when(F.length("value") > 0, F.sha2(F.col("value"), 256)).alias("digest"),
            F.length("value").alias("size"),
        )
        position = ["partition", "offset"]
        seen = current.join(previous.select(*position), position, "left_anti").unionByName(previous)
        retries = retries_among(seen.where(F.col("digest").isNotNull()), self._within).select(*position)
        kept = batch.join(previous.select(*position), position, "left_anti").join(retries, position, "left_anti")
        return kept, seen

    def remember(self, seen: DataFrame, batch_id: int) -> int | None:
        """Store what later batches need; returns the latest record time in microseconds."""
        latest = seen.agg(F.max("ts")).first()[0]
        if not self._table.has_version(seen.sparkSession, batch_id):
            tail = seen if latest is None else seen.where(F.col("ts") >= latest - self._keep_us)
            self._table.write(tail, batch_id)
        return latest


def land_without_retries(
    records: DataFrame,
    root: str,
    checkpoint: str,
    within_seconds: int = 10,
    lateness_seconds: int = 600,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land the topic into the orders, events and quarantine tables under
    ``root`` with broker re-deliveries and producer retries removed (see
    ``RecentRecords``). Each micro-batch has its own folder in each table, so
    a replayed batch changes nothing.
    """
    layout = IngestLayout(root)
    recent = RecentRecords(f"{root}/_recent_records", within_seconds, lateness_seconds)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kept, seen = recent.split(batch, batch_id)
            # The three tables are written from one evaluation of the
            # surviving, classified records.
            classified = classify_records(kept).persist()
            try:
                write_batch(to_orders(classified), layout.orders, batch_id)
                write_batch(to_events(classified), layout.events, batch_id)
                write_batch(to_quarantine(classified), layout.quarantine, batch_id)
            finally:
                classified.unpersist()
            recent.remember(seen, batch_id)
        finally:
            batch.unpersist()

    return (
        records.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def daily_metrics_upsert(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge each micro-batch's routable-record counts per (UTC event date,
    event type) into the daily table at ``path``.

    Each batch writes a new version: the previous version's rows plus the
    batch's counts, summed per key (a full outer merge of two small tables).
    A batch whose version is already committed is skipped, so a replay after
    a restart does not count twice.
    """
    table = VersionedTable(path)
    fields = routable_fields(records).select(
        utc_date("event_time").alias("event_date"), "event_type"
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if table.has_version(spark, batch_id):
            return
        counts = batch.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("cnt"))
        previous = table.latest(spark, before=batch_id)
        if previous is not None:
            old = table.read_version(spark, previous, DAILY_METRICS)
            counts = (
                old.unionByName(counts)
                .groupBy("event_date", "event_type")
                .agg(F.sum("cnt").cast("bigint").alias("cnt"))
            )
        table.write(counts.coalesce(1), batch_id)

    return (
        fields.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _routed_sql(select: str) -> str:
    return "WITH " + ROUTED_CTE + select


# DuckDB references for the final results after the whole topic.
STREAM_COUNTS_BY_TYPE_SQL = _routed_sql(
    "SELECT event_type, count(*) AS cnt FROM routed WHERE reason IS NULL GROUP BY event_type"
)

STREAM_CONVERSION_BY_MENU_SQL = _routed_sql("""
, m AS (SELECT description,
          count(*) FILTER (WHERE target = 'events' AND event_type = 'menu_search') AS search_rows,
          count(*) FILTER (WHERE target = 'orders') AS order_rows,
          count(*) FILTER (WHERE target = 'events' AND event_type = 'menu_search' AND uid IS NOT NULL) AS count_searches,
          count(*) FILTER (WHERE target = 'orders' AND uid IS NOT NULL) AS count_orders
        FROM routed WHERE reason IS NULL AND description IS NOT NULL GROUP BY description)
SELECT description AS menu_search, count_searches, count_orders,
  CASE WHEN count_searches > 0
       THEN CAST((2000 * count_orders + count_searches) // (2 * count_searches) AS DOUBLE) / 1000 END AS order_ratio
FROM m WHERE search_rows > 0 AND order_rows > 0
""")

DAILY_METRICS_UPSERT_SQL = _routed_sql("""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, event_type, count(*) AS cnt
FROM routed WHERE reason IS NULL GROUP BY ALL
""")

_DEDUPED_CTE = """
, d AS (SELECT DISTINCT ON (partition, "offset") * FROM routed),
v AS (SELECT * FROM d WHERE value IS NOT NULL AND octet_length(value) > 0),
rt AS (SELECT DISTINCT a.partition, a."offset" FROM v a JOIN v b ON a.value = b.value
        AND b.timestamp >= a.timestamp - INTERVAL 10 SECOND AND b.timestamp <= a.timestamp
        AND (b.timestamp < a.timestamp OR (b.timestamp = a.timestamp AND
             (b.partition < a.partition OR (b.partition = a.partition AND b."offset" < a."offset"))))),
kept AS (SELECT d.* FROM d LEFT JOIN rt ON d.partition = rt.partition AND d."offset" = rt."offset"
         WHERE rt.partition IS NULL)
"""

STREAM_DEDUPE_RETRIES_SQL = _routed_sql(_DEDUPED_CTE + """,
tg AS (SELECT * FROM (VALUES ('orders'), ('events'), ('rejected')) x(target))
SELECT tg.target, count(kept.target) AS cnt FROM tg LEFT JOIN kept ON tg.target = kept.target GROUP BY tg.target
""")

# Alerts and sources in order of arrival.
_ARRIVAL = 'timestamp, partition, "offset"'

STREAM_SEARCH_ALERTS_SQL = _routed_sql(_DEDUPED_CTE + f""",
u AS (SELECT *, count(*) FILTER (WHERE target = 'orders') OVER (PARTITION BY uid ORDER BY {_ARRIVAL}) AS orders_before
      FROM kept WHERE uid IS NOT NULL AND uid <> 'na' AND (target = 'orders' OR event_type = 'menu_search')),
n AS (SELECT *, count(*) FILTER (WHERE target = 'events') OVER (PARTITION BY uid, orders_before ORDER BY {_ARRIVAL}) AS searches FROM u)
SELECT partition, "offset", uid, timestamp AS alert_time, description AS menu FROM n WHERE target = 'events' AND searches % 3 = 0
""")

STREAM_ORDER_SOURCES_SQL = _routed_sql(_DEDUPED_CTE + f""",
s AS (SELECT *, CASE WHEN target = 'events' AND event_type = 'menu_search' AND uid <> 'na'
        THEN struct_pack(t := timestamp, p := partition, o := "offset", d := description) END AS search FROM kept),
l AS (SELECT *, last_value(search IGNORE NULLS) OVER (PARTITION BY uid ORDER BY {_ARRIVAL}) AS source FROM s),
o AS (SELECT *, coalesce(uid IS NOT NULL AND source.t >= timestamp - INTERVAL 30 MINUTE, false) AS has_source FROM l WHERE target = 'orders')
SELECT partition, "offset", uid, description AS menu, CASE WHEN has_source THEN source.p END AS search_partition,
  CASE WHEN has_source THEN source.o END AS search_offset, CASE WHEN has_source THEN source.d END AS searched_for FROM o
""")
