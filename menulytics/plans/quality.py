"""Data-quality audits of the topic and the landed tables.

Quarantine of unroutable records, per-partition reconciliation of the
ingest, lateness of event time against record time, the quality of the
event-time field, user-id classes, and traffic per client. Each audit is
one pass over its input with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.functions import uid_class
from menulytics.functions.payload import event_time, event_time_kind
from menulytics.operators.routing import classify_records, quarantine_records, select_rows

# Lateness buckets of (record time - event time), upper bounds in seconds.
LAG_BUCKETS = [("under_1m", 60), ("under_1h", 3_600), ("under_1d", 86_400)]


def quarantine(records: DataFrame) -> DataFrame:
    """Topic records that cannot be routed, with the reason."""
    return quarantine_records(records)


# DuckDB reference for the routing of topic records, shared by the audits.
ROUTED_CTE = """
r AS (SELECT partition, "offset", timestamp, value,
             CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM topic_records),
c AS (SELECT *, CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN NOT json_valid(txt) THEN 'not_json'
        WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
        WHEN NOT list_contains(json_keys(txt), 'event_type') THEN 'no_event_type'
      END AS reason FROM r),
k AS (SELECT *, CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.event_type') END AS event_type,
             CASE WHEN reason IS NOT NULL THEN 'rejected'
                  WHEN json_extract_string(txt, '$.event_type') = 'order_food' THEN 'orders'
                  ELSE 'events' END AS target FROM c),
t AS (SELECT *,
        CASE WHEN reason IS NULL THEN json_type(txt, '$.event_timestamp') END AS ts_type,
        CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.event_timestamp') END AS ts_text FROM k),
p AS (SELECT *,
        CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
             THEN timezone('UTC', try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) END AS plain_ts,
        CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?([+-][0-9]{2}:[0-9]{2}|Z)')
             THEN try_strptime(replace(ts_text, 'Z', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z']) END AS offset_ts FROM t),
routed AS (SELECT *, coalesce(plain_ts, offset_ts) AS event_time,
        CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.uid') END AS uid,
        CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.description') END AS description FROM p)
"""


QUARANTINE_BAD_RECORDS_SQL = (
    "WITH "
    + ROUTED_CTE
    + """SELECT partition, "offset", timestamp, txt AS raw_value, reason FROM routed WHERE reason IS NOT NULL"""
)


def ingest_reconciliation(records: DataFrame) -> DataFrame:
    """Per stream partition: records in, and how many the routing sends to
    orders, events and rejects; the three always add up to the input."""
    c = classify_records(records)
    t = F.col("target")
    return c.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(t == "orders").alias("to_orders"),
        F.count_if(t == "events").alias("to_events"),
        F.count_if(t == "rejected").alias("rejected"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


INGEST_RECONCILIATION_SQL = (
    "WITH "
    + ROUTED_CTE
    + """SELECT partition, count(*) AS records,
  count(*) FILTER (WHERE target = 'orders') AS to_orders,
  count(*) FILTER (WHERE target = 'events') AS to_events,
  count(*) FILTER (WHERE target = 'rejected') AS rejected,
  min("offset") AS min_offset, max("offset") AS max_offset
FROM routed GROUP BY partition"""
)


def _routable(records: DataFrame, *columns: Column) -> DataFrame:
    """Routable records projected to ``columns`` (payload parsed once)."""
    c = classify_records(records)
    return select_rows(c, F.col("reason").isNull(), list(columns))


def lag_bucket(record_time: Column, ev_time: Column) -> Column:
    """Bucket of record time - event time: unknown, ahead, under_1m,
    under_1h, under_1d or over_1d."""
    lag_us = F.unix_micros(record_time) - F.unix_micros(ev_time)
    expr = F.when(ev_time.isNull(), F.lit("unknown")).when(lag_us < 0, F.lit("ahead"))
    for name, seconds in LAG_BUCKETS:
        expr = expr.when(lag_us < seconds * 1_000_000, F.lit(name))
    return expr.otherwise(F.lit("over_1d"))


def late_arrival_report(records: DataFrame) -> DataFrame:
    """Routable records per event type and lateness bucket."""
    r = _routable(
        records,
        F.col("event_type"),
        lag_bucket(F.col("timestamp"), event_time(F.col("payload"))).alias("bucket"),
    )
    return r.groupBy("event_type", "bucket").agg(F.count(F.lit(1)).alias("cnt"))


LATE_ARRIVAL_REPORT_SQL = (
    "WITH "
    + ROUTED_CTE
    + """, l AS (SELECT event_type,
   CASE WHEN event_time IS NULL THEN 'unknown'
        WHEN epoch_us(timestamp) - epoch_us(event_time) < 0 THEN 'ahead'
        WHEN epoch_us(timestamp) - epoch_us(event_time) < 60000000 THEN 'under_1m'
        WHEN epoch_us(timestamp) - epoch_us(event_time) < 3600000000 THEN 'under_1h'
        WHEN epoch_us(timestamp) - epoch_us(event_time) < 86400000000 THEN 'under_1d'
        ELSE 'over_1d' END AS bucket FROM routed WHERE reason IS NULL)
SELECT event_type, bucket, count(*) AS cnt FROM l GROUP BY ALL"""
)


def event_time_quality(records: DataFrame) -> DataFrame:
    """Routable records per event type by the state of their event-time
    field: missing, bad, with an offset, or plain."""
    r = _routable(records, F.col("event_type"), event_time_kind(F.col("payload")).alias("kind"))
    k = F.col("kind")
    return r.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(k == "missing").alias("missing_time"),
        F.count_if(k == "bad").alias("bad_time"),
        F.count_if(k == "offset").alias("offset_time"),
        F.count_if(k == "plain").alias("plain_time"),
    )


EVENT_TIME_QUALITY_SQL = (
    "WITH "
    + ROUTED_CTE
    + """SELECT event_type, count(*) AS records,
  count(*) FILTER (WHERE ts_type IS NULL OR ts_type = 'NULL') AS missing_time,
  count(*) FILTER (WHERE ts_type IS NOT NULL AND ts_type <> 'NULL' AND plain_ts IS NULL AND offset_ts IS NULL) AS bad_time,
  count(*) FILTER (WHERE plain_ts IS NULL AND offset_ts IS NOT NULL) AS offset_time,
  count(*) FILTER (WHERE plain_ts IS NOT NULL) AS plain_time
FROM routed WHERE reason IS NULL GROUP BY event_type"""
)


def _tagged(events: DataFrame, orders: DataFrame, *cols: str) -> DataFrame:
    e = events.select(F.lit("app_events").alias("table_name"), *cols)
    o = orders.select(F.lit("app_orders").alias("table_name"), *cols)
    return e.unionByName(o)


def uid_quality(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows per table and user-id class: valid, na, null or malformed."""
    return (
        _tagged(events, orders, "uid")
        .groupBy("table_name", uid_class(F.col("uid")).alias("uid_class"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


UID_QUALITY_SQL = """
WITH b AS (SELECT 'app_events' AS table_name, uid FROM app_events UNION ALL SELECT 'app_orders', uid FROM app_orders)
SELECT table_name,
  CASE WHEN uid IS NULL THEN 'null' WHEN uid = 'na' THEN 'na'
       WHEN regexp_full_match(uid, 'A[0-9]{5,}') THEN 'valid' ELSE 'malformed' END AS uid_class,
  count(*) AS cnt
FROM b GROUP BY ALL
"""


def events_by_client(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Traffic per (host, user agent) over both tables: rows and distinct
    real users (uid not null and not 'na')."""
    both = events.select("host", "user_agent", "uid").unionByName(
        orders.select("host", "user_agent", "uid")
    )
    user = F.when(F.col("uid") != "na", F.col("uid"))
    return both.groupBy("host", "user_agent").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct(user).alias("users")
    )


EVENTS_BY_CLIENT_SQL = """
WITH b AS (SELECT host, user_agent, uid FROM app_events UNION ALL SELECT host, user_agent, uid FROM app_orders)
SELECT host, user_agent, count(*) AS cnt, count(DISTINCT CASE WHEN uid <> 'na' THEN uid END) AS users
FROM b GROUP BY ALL
"""


DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, timestamp_type, key, value
FROM topic_records
"""

RETRY_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, value FROM topic_records
           WHERE value IS NOT NULL AND octet_length(value) > 0),
m AS (SELECT a.partition, a."offset", b.partition AS op, b."offset" AS oo,
             row_number() OVER (PARTITION BY a.partition, a."offset" ORDER BY b.timestamp, b.partition, b."offset") AS rn
      FROM d a JOIN d b ON a.value = b.value
       AND b.timestamp >= a.timestamp - INTERVAL 10 SECOND AND b.timestamp <= a.timestamp
       AND (b.timestamp < a.timestamp OR (b.timestamp = a.timestamp AND
            (b.partition < a.partition OR (b.partition = a.partition AND b."offset" < a."offset")))))
SELECT partition, "offset", op AS original_partition, oo AS original_offset FROM m WHERE rn = 1
"""


def payload_key_profile(records: DataFrame) -> DataFrame:
    """Which keys the payloads of each target hold, and with values of which JSON type: records, and
    when first and last seen. Keys inside nested values don't count."""
    keys = F.try_variant_get("payload", "$", "map<string, variant>")
    routable = select_rows(
        classify_records(records), F.col("reason").isNull(), [F.col("target"), F.col("timestamp"), keys.alias("keys")]
    )
    found = routable.select("target", "timestamp", F.explode("keys").alias("name", "value"))
    # The schema of a number is its SQL type; of nested values only the kind matters.
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    types = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    json_type = F.coalesce(*[F.when(kind == k, F.lit(t)) for k, t in types.items()], F.lit("number"))
    return found.groupBy("target", "name", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


PAYLOAD_KEY_PROFILE_SQL = (
    "WITH "
    + ROUTED_CTE
    + """, names AS (SELECT target, timestamp, txt, unnest(json_keys(txt)) AS name FROM routed WHERE reason IS NULL),
kinds AS (SELECT target, timestamp, name, json_type(txt, '$."' || name || '"') AS kind FROM names)
SELECT target, name, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM kinds GROUP BY ALL"""
)
