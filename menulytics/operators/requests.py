"""From the app's request log to events, the way its handlers build them.

A request becomes an event when its path (the url before the first ``?``)
equals a route of the route table exactly. A route with an argument copies
the first occurrence of that query argument, form-decoded, into the
event's description; a request missing the argument, or whose argument has
invalid escapes, yields no event. Registrations get sequential user ids in
arrival order. Each event's payload is its fields plus every request
header, a header winning an exact name clash, and it is published to the
topic as one unkeyed JSON record.

The log writes some lines twice, so requests are first made distinct by
request id. Everything else is per-row expression work (arrays of query
arguments and headers are handled with higher-order functions, not
exploded) plus one join with the route table, which Spark broadcasts when
its size statistics are under the broadcast threshold and sort-merges
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulytics.functions import form_decode, format_uid, wire_time_text

# uid rules of the route table.
UID_NONE = "none"
UID_ASSIGNED = "assigned"
UID_REQUEST = "request"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; the log's repeated lines are exact copies."""
    return requests.dropDuplicates(["request_id"])


def url_path(url: Column) -> Column:
    """The url up to the first '?'."""
    return F.substring_index(url, "?", 1)


def url_query(url: Column) -> Column:
    """The url text after the first '?', or null when there is none."""
    return F.when(F.instr(url, "?") > 0, F.regexp_extract(url, r"(?s)^[^?]*\?(.*)$", 1))


def _pieces(query: Column) -> Column:
    return F.filter(F.split(query, "&"), lambda p: p != "")


def _raw_value(piece: Column) -> Column:
    return F.regexp_extract(piece, r"(?s)^[^=]*=(.*)$", 1)


def query_arguments(url: Column) -> Column:
    """The decoded query arguments of ``url`` as an array of
    struct<name, value, value_ok>, in order. ``value_ok`` is false when the
    value's escapes are invalid (its decoded value is then null)."""
    return F.transform(
        _pieces(url_query(url)),
        lambda p: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("name"),
            form_decode(_raw_value(p)).alias("value"),
            form_decode(_raw_value(p)).isNotNull().alias("value_ok"),
        ),
    )


def parse_query_arguments(requests: DataFrame) -> DataFrame:
    """One row per non-empty '&'-separated piece of each distinct request's
    query: 1-based position, decoded name and value (null when escapes are
    invalid; '' for a piece without '=')."""
    reqs = distinct_requests(requests).select("request_id", _pieces(url_query(F.col("url"))).alias("p"))
    return reqs.select("request_id", F.posexplode("p").alias("pos", "piece")).select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        form_decode(F.substring_index("piece", "=", 1)).alias("name"),
        form_decode(_raw_value(F.col("piece"))).alias("value"),
    )


def _shaped(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct requests joined with their route, with the first matching
    argument and the reason a request yields no event (null if it does)."""
    reqs = distinct_requests(requests).withColumn("path", url_path(F.col("url")))
    r = routes.select(
        F.col("path").alias("route_path"),
        F.col("event_type").alias("route_event_type"),
        "arg_name",
        "uid_rule",
        "order_fields",
    )
    joined = reqs.join(r, reqs["path"] == r["route_path"], "left")
    # Only names are decoded per piece; the chosen piece's value once.
    matches = F.filter(
        _pieces(url_query(F.col("url"))),
        lambda p: form_decode(F.substring_index(p, "=", 1)) == F.col("arg_name"),
    )
    first = F.get(matches, 0)
    joined = joined.withColumn("_arg", F.when(F.col("arg_name").isNotNull(), first))
    arg_value = form_decode(_raw_value(F.col("_arg")))
    joined = joined.withColumn("_arg_value", arg_value)
    reason = (
        F.when(F.col("route_path").isNull(), F.lit("unknown_path"))
        .when(F.col("arg_name").isNull(), F.lit(None).cast("string"))
        .when(F.col("_arg").isNull(), F.lit("missing_argument"))
        .when(F.col("_arg_value").isNull(), F.lit("bad_encoding"))
    )
    description = (
        F.when(F.col("arg_name").isNotNull(), F.col("_arg_value"))
        .when(F.col("uid_rule") == UID_NONE, F.lit("default"))
        .otherwise(F.col("detail"))
    )
    uid = (
        F.when(F.col("uid_rule") == UID_NONE, F.lit("na"))
        .when(F.col("uid_rule") == UID_ASSIGNED, F.lit(None).cast("string"))
        .otherwise(F.col("uid"))
    )
    order = F.coalesce(F.col("order_fields"), F.lit(False))
    return joined.select(
        "request_id",
        "path",
        "received_at",
        "headers",
        "uid_rule",
        order.alias("order_fields"),
        reason.alias("reason"),
        F.col("route_event_type").alias("event_type"),
        uid.alias("uid"),
        F.col("event_timestamp"),
        description.alias("description"),
        F.when(order, F.col("price")).alias("price"),
        F.when(order, F.col("coupon")).alias("coupon"),
    )


EVENT_COLUMNS = ["request_id", "event_type", "uid", "event_timestamp", "description", "price", "coupon"]


def requests_to_events(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """One event per routable distinct request (see the module docstring).
    Registrations carry a null uid here; ``assign_user_ids`` numbers them."""
    return _shaped(requests, routes).where(F.col("reason").isNull()).select(EVENT_COLUMNS)


def unroutable_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct requests that yield no event, with the reason:
    unknown_path, missing_argument or bad_encoding."""
    return _shaped(requests, routes).where(F.col("reason").isNotNull()).select("request_id", "path", "reason")


def registrations(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct requests to the route whose uid rule is 'assigned'."""
    assigned = routes.where(F.col("uid_rule") == UID_ASSIGNED).select(F.col("path").alias("route_path"))
    reqs = distinct_requests(requests).select("request_id", url_path(F.col("url")).alias("path"))
    return reqs.join(assigned, reqs["path"] == assigned["route_path"], "left_semi").select("request_id")


RANGE_WIDTH = 1_000_000
"""Ids to a range when numbering; as ids are unique, no range holds more rows."""


def number_in_order(df: DataFrame, order_col: str, start: int = 0, width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``user_number``: start, start+1, ... in ascending ``order_col``
    (unique whole numbers), with no gaps, without sorting everything in one task.

    Each range of ``width`` ids is numbered by a window and starts after the
    rows of all earlier ranges. Only the ranges' row counts go through one task.
    """
    keyed = df.withColumn("_range", F.floor(F.col(order_col) / width))
    sizes = keyed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    w = Window.partitionBy("_range").orderBy(order_col)
    return (
        keyed.join(offsets, "_range")
        .withColumn("user_number", F.lit(start) + F.col("_offset") + F.row_number().over(w) - 1)
        .drop("_range", "_offset")
    )


def assign_user_ids(requests: DataFrame, routes: DataFrame, start: int = 0) -> DataFrame:
    """Registrations numbered from ``start`` in arrival (request id) order,
    with the formatted user id ('A' + at least five digits)."""
    numbered = number_in_order(registrations(requests, routes), "request_id", start)
    return numbered.select(
        "request_id", F.col("user_number").cast("bigint"), format_uid(F.col("user_number")).alias("uid")
    )


def _events_with_ids(requests: DataFrame, routes: DataFrame, start: int = 0) -> DataFrame:
    """Routable requests with the user ids of registrations filled in.

    The numbering reads only request ids and urls, so whole log lines, with
    their headers, are read and made distinct once.
    """
    ids = assign_user_ids(requests, routes, start).select("request_id", F.col("uid").alias("assigned_uid"))
    shaped = _shaped(requests, routes).where(F.col("reason").isNull())
    return (
        shaped.join(ids, "request_id", "left")
        .withColumn("uid", F.coalesce("assigned_uid", "uid"))
        .drop("assigned_uid")
    )


def _entry(name: str, value: Column, is_price: bool = False) -> Column:
    return F.struct(
        F.lit(name).alias("name"), value.cast("string").alias("value"), F.lit(is_price).alias("is_price")
    )


def payload_entries(events: DataFrame) -> Column:
    """The key/value entries of each event's payload: non-null fields, then
    the request headers in order; for a repeated name the last entry wins,
    so a header replaces a field of the same exact name."""
    order = F.col("order_fields")
    fields = F.array(
        _entry("event_type", F.col("event_type")),
        _entry("uid", F.col("uid")),
        _entry("event_timestamp", wire_time_text(F.col("event_timestamp"))),
        _entry("description", F.col("description")),
        F.when(order, _entry("price", F.col("price"), True)),
        F.when(order, _entry("coupon", F.col("coupon"))),
    )
    present = F.filter(fields, lambda e: e.isNotNull() & e["value"].isNotNull())
    logged = F.coalesce(F.col("headers"), F.array().cast("array<struct<name:string,value:string>>"))
    # A header without a name cannot be a payload key; it is skipped.
    headers = F.transform(
        F.filter(logged, lambda h: h["name"].isNotNull()),
        lambda h: F.struct(h["name"].alias("name"), h["value"].alias("value"), F.lit(False).alias("is_price")),
    )
    entries = F.concat(present, headers)
    names = F.transform(entries, lambda e: e["name"])
    # Most payloads repeat no name; only those that do pay for the
    # pairwise last-wins filter.
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["name"] == e["name"]),
    )
    return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last_wins)


def merge_headers(requests: DataFrame, routes: DataFrame, start: int = 0) -> DataFrame:
    """One row per key of each event's payload: (request_id, name, value)."""
    events = _events_with_ids(requests, routes, start)
    return events.select("request_id", F.explode(payload_entries(events)).alias("e")).select(
        "request_id", F.col("e.name").alias("name"), F.col("e.value").alias("value")
    )


def encode_events(requests: DataFrame, routes: DataFrame, start: int = 0) -> DataFrame:
    """Each event's payload as JSON text: (request_id, value, timestamp).
    Values are JSON strings except the price field, a JSON integer; the
    record time is the request's receive time."""
    events = _events_with_ids(requests, routes, start)
    entries = payload_entries(events)
    typed = F.transform(
        entries,
        lambda e: F.struct(
            e["name"].alias("key"),
            F.when(e["is_price"], e["value"].cast("bigint").cast("variant"))
            .otherwise(e["value"].cast("variant"))
            .alias("value"),
        ),
    )
    return events.select(
        "request_id",
        F.to_json(F.map_from_entries(typed)).alias("value"),
        F.col("received_at").alias("timestamp"),
    )


# DuckDB reference: distinct requests, their path and decoded query pieces.
_REQUESTS_CTE = """
q AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
s AS (SELECT q.*, split_part(url, '?', 1) AS path,
        CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) END AS query FROM q),
pc AS (SELECT request_id, list_filter(string_split(query, '&'), lambda x: x <> '') AS pieces FROM s WHERE query IS NOT NULL),
a AS (SELECT request_id, unnest(generate_series(1, len(pieces))) AS pos, unnest(pieces) AS piece FROM pc),
d AS (SELECT request_id, pos, split_part(piece, '=', 1) AS raw_name,
        CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) ELSE '' END AS raw FROM a),
v AS (SELECT request_id, pos,
        CASE WHEN regexp_full_match(raw_name, '([^%]|%[0-9A-Fa-f]{2})*') THEN TRY(url_decode(replace(raw_name, '+', ' '))) END AS name,
        CASE WHEN regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*') THEN TRY(url_decode(replace(raw, '+', ' '))) END AS value FROM d),
j AS (SELECT s.*, r.path AS r_path, r.event_type AS r_type, r.arg_name, r.uid_rule, coalesce(r.order_fields, false) AS order_fields
      FROM s LEFT JOIN route_map r ON s.path = r.path),
fp AS (SELECT v.request_id, min(v.pos) AS pos FROM v JOIN j ON v.request_id = j.request_id AND v.name = j.arg_name GROUP BY v.request_id),
fv AS (SELECT v.request_id, v.value FROM v JOIN fp ON v.request_id = fp.request_id AND v.pos = fp.pos),
x AS (SELECT j.*, fp.pos IS NOT NULL AS has_arg, fv.value AS arg_value,
        CASE WHEN j.r_path IS NULL THEN 'unknown_path'
             WHEN j.arg_name IS NULL THEN NULL
             WHEN fp.pos IS NULL THEN 'missing_argument'
             WHEN fv.value IS NULL THEN 'bad_encoding' END AS reason
      FROM j LEFT JOIN fp ON j.request_id = fp.request_id LEFT JOIN fv ON j.request_id = fv.request_id),
ev AS (SELECT request_id, r_type AS event_type,
        CASE WHEN uid_rule = 'none' THEN 'na' WHEN uid_rule = 'assigned' THEN NULL ELSE uid END AS uid,
        event_timestamp,
        CASE WHEN arg_name IS NOT NULL THEN arg_value WHEN uid_rule = 'none' THEN 'default' ELSE detail END AS description,
        CASE WHEN order_fields THEN price END AS price, CASE WHEN order_fields THEN coupon END AS coupon,
        uid_rule, order_fields, headers, received_at
      FROM x WHERE reason IS NULL),
reg AS (SELECT request_id, CAST(row_number() OVER (ORDER BY request_id) - 1 AS BIGINT) AS user_number FROM ev WHERE uid_rule = 'assigned'),
ids AS (SELECT request_id, user_number, 'A' || lpad(CAST(user_number AS VARCHAR), CAST(greatest(5, length(CAST(user_number AS VARCHAR))) AS INTEGER), '0') AS uid FROM reg)
"""

PARSE_QUERY_ARGUMENTS_SQL = "WITH " + _REQUESTS_CTE + """
SELECT request_id, CAST(pos AS INTEGER) AS position, name, value FROM v
"""

REQUESTS_TO_EVENTS_SQL = "WITH " + _REQUESTS_CTE + """
SELECT request_id, event_type, uid, event_timestamp, description, price, coupon FROM ev
"""

UNROUTABLE_REQUESTS_SQL = "WITH " + _REQUESTS_CTE + """
SELECT request_id, path, reason FROM x WHERE reason IS NOT NULL
"""

ASSIGN_USER_IDS_SQL = "WITH " + _REQUESTS_CTE + """
SELECT request_id, user_number, uid FROM ids
"""

MERGE_HEADERS_SQL = "WITH " + _REQUESTS_CTE + """,
e AS (SELECT ev.request_id, ev.event_type, CASE WHEN ev.uid_rule = 'assigned' THEN ids.uid ELSE ev.uid END AS uid,
        strftime(ev.event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%-d %H:%-M:%-S') AS ts_text, ev.description,
        ev.price, ev.coupon, ev.order_fields, ev.headers FROM ev LEFT JOIN ids ON ev.request_id = ids.request_id),
f AS (SELECT request_id, 'event_type' AS name, event_type AS value, 0 AS ord FROM e
      UNION ALL SELECT request_id, 'uid', uid, 0 FROM e
      UNION ALL SELECT request_id, 'event_timestamp', ts_text, 0 FROM e
      UNION ALL SELECT request_id, 'description', description, 0 FROM e
      UNION ALL SELECT request_id, 'price', CAST(price AS VARCHAR), 0 FROM e WHERE order_fields
      UNION ALL SELECT request_id, 'coupon', coupon, 0 FROM e WHERE order_fields),
h AS (SELECT request_id, unnest(generate_series(1, len(headers))) AS ord, unnest(headers) AS hd FROM e WHERE headers IS NOT NULL),
kv AS (SELECT request_id, name, value, ord FROM f WHERE value IS NOT NULL
       UNION ALL SELECT request_id, hd.name, hd.value, ord FROM h),
w AS (SELECT *, row_number() OVER (PARTITION BY request_id, name ORDER BY ord DESC) AS rn FROM kv)
SELECT request_id, name, value FROM w WHERE rn = 1
"""
