"""Per-user analytics over both landed tables.

Profiles, daily actives, sessions, conversion by unique customer, users to
survey (searchers who never order, logins who do nothing else), weekly
retention cohorts and time from sign-up to first order.

User ids are compared exactly (no trimming or case folding); null and the
placeholder 'na' are not users. One monitoring account produces a large
share of all rows, so every plan here aggregates per (user, something)
before any shuffle on the user alone, or splits a user's rows by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulytics.functions import rounded_ratio, utc_date, utc_week
from menulytics.operators.sessions import sessionize

SEARCH = "menu_search"
ORDER = "order_food"
LOGIN = "login"
RATING = "post_rating"
REVIEW = "post_review"
SIGNUP = "new_user"

PLACEHOLDER_UID = "na"


def is_user(uid: Column) -> Column:
    """True for a real user id: not null and not the placeholder 'na'."""
    return uid.isNotNull() & (uid != PLACEHOLDER_UID)


def activity(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of both tables with the columns user analytics need, and the
    table each came from (``from_orders``)."""
    cols = ["uid", "event_type", "event_timestamp", "description"]
    return events.select(*cols, F.lit(False).alias("from_orders")).unionByName(
        orders.select(*cols, F.lit(True).alias("from_orders"))
    )


def user_activity_summary(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One profile row per user: rows of each kind, first and last seen."""
    a = activity(events, orders).where(is_user(F.col("uid")))
    t = F.col("event_type")
    return a.groupBy("uid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == LOGIN).alias("logins"),
        F.count_if(t == SEARCH).alias("searches"),
        F.count_if(t == ORDER).alias("orders"),
        F.count_if(t == RATING).alias("ratings"),
        F.count_if(t == REVIEW).alias("reviews"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


USER_ACTIVITY_SUMMARY_SQL = """
WITH a AS (SELECT uid, event_type, event_timestamp FROM app_events UNION ALL SELECT uid, event_type, event_timestamp FROM app_orders)
SELECT uid, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'login') AS logins,
  count(*) FILTER (WHERE event_type = 'menu_search') AS searches,
  count(*) FILTER (WHERE event_type = 'order_food') AS orders,
  count(*) FILTER (WHERE event_type = 'post_rating') AS ratings,
  count(*) FILTER (WHERE event_type = 'post_review') AS reviews,
  min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM a WHERE uid IS NOT NULL AND uid <> 'na' GROUP BY uid
"""


def _dated(events: DataFrame, orders: DataFrame) -> DataFrame:
    a = activity(events, orders)
    return a.where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull()).withColumn(
        "event_date", utc_date("event_timestamp")
    )


def daily_active_users(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct users and rows per UTC day.

    Counted in two steps, rows per (day, user) and then users per day, so a
    busy user is collapsed by the map-side partial aggregation before any
    shuffle.
    """
    per_user = _dated(events, orders).groupBy("event_date", "uid").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("bigint").alias("events")
    )


DAILY_ACTIVE_USERS_SQL = """
WITH a AS (SELECT uid, event_timestamp FROM app_events UNION ALL SELECT uid, event_timestamp FROM app_orders)
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, count(DISTINCT uid) AS active_users, count(*) AS events
FROM a WHERE uid IS NOT NULL AND uid <> 'na' AND event_timestamp IS NOT NULL GROUP BY ALL
"""


def user_sessions(
    events: DataFrame, orders: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3_600
) -> DataFrame:
    """Sessions per user with gaps of more than ``gap_seconds`` between them
    (see :func:`menulytics.operators.sessions.sessionize`)."""
    a = activity(events, orders).where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
    t = F.col("event_type")
    return sessionize(
        a,
        "uid",
        "event_timestamp",
        {"searches": t == SEARCH, "orders": t == ORDER},
        gap_seconds=gap_seconds,
        chunk_seconds=chunk_seconds,
    )


USER_SESSIONS_SQL = """
WITH a AS (SELECT uid, event_type, event_timestamp FROM app_events UNION ALL SELECT uid, event_type, event_timestamp FROM app_orders),
b AS (SELECT * FROM a WHERE uid IS NOT NULL AND uid <> 'na' AND event_timestamp IS NOT NULL),
l AS (SELECT *, lag(event_timestamp) OVER (PARTITION BY uid ORDER BY event_timestamp) AS prev FROM b),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY uid ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT uid, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'menu_search') AS searches,
  count(*) FILTER (WHERE event_type = 'order_food') AS orders
FROM n GROUP BY uid, sid
"""


def distinct_user_conversion(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per menu: distinct searchers, distinct buyers, and buyers who also
    searched that menu. Users are first reduced to one row per (menu, user),
    then counted per menu."""
    s = events.where((F.col("event_type") == SEARCH) & F.col("description").isNotNull() & is_user(F.col("uid")))
    o = orders.where(F.col("description").isNotNull() & is_user(F.col("uid")))
    pairs = (
        s.select("description", "uid", F.lit(1).alias("s"), F.lit(0).alias("b"))
        .unionByName(o.select("description", "uid", F.lit(0).alias("s"), F.lit(1).alias("b")))
        .groupBy("description", "uid")
        .agg(F.max("s").alias("s"), F.max("b").alias("b"))
    )
    counts = pairs.groupBy("description").agg(
        F.sum("s").cast("bigint").alias("searchers"),
        F.sum("b").cast("bigint").alias("buyers"),
        F.count_if((F.col("s") == 1) & (F.col("b") == 1)).alias("buyers_who_searched"),
    )
    return counts.withColumn("user_ratio", rounded_ratio(F.col("buyers_who_searched"), F.col("searchers")))


DISTINCT_USER_CONVERSION_SQL = """
WITH s AS (SELECT DISTINCT description, uid FROM app_events
           WHERE event_type = 'menu_search' AND description IS NOT NULL AND uid IS NOT NULL AND uid <> 'na'),
b AS (SELECT DISTINCT description, uid FROM app_orders WHERE description IS NOT NULL AND uid IS NOT NULL AND uid <> 'na'),
m AS (SELECT description FROM s UNION SELECT description FROM b),
c AS (SELECT m.description,
        (SELECT count(*) FROM s WHERE s.description = m.description) AS searchers,
        (SELECT count(*) FROM b WHERE b.description = m.description) AS buyers,
        (SELECT count(*) FROM s JOIN b ON s.uid = b.uid AND s.description = b.description WHERE s.description = m.description) AS buyers_who_searched
      FROM m)
SELECT description, searchers, buyers, buyers_who_searched,
  CASE WHEN searchers > 0 THEN CAST((2000 * buyers_who_searched + searchers) // (2 * searchers) AS DOUBLE) / 1000 END AS user_ratio
FROM c
"""


def searchers_without_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Users with at least one search and no order row under the same uid:
    their searches and latest search time. Both sides are reduced to one row
    per user before the anti-join."""
    s = (
        events.where((F.col("event_type") == SEARCH) & is_user(F.col("uid")))
        .groupBy("uid")
        .agg(F.count(F.lit(1)).alias("searches"), F.max("event_timestamp").alias("last_search"))
    )
    buyers = orders.where(F.col("uid").isNotNull()).select("uid").distinct()
    return s.join(buyers, "uid", "left_anti")


SEARCHERS_WITHOUT_ORDERS_SQL = """
SELECT uid, count(*) AS searches, max(event_timestamp) AS last_search FROM app_events
WHERE event_type = 'menu_search' AND uid IS NOT NULL AND uid <> 'na'
  AND uid NOT IN (SELECT uid FROM app_orders WHERE uid IS NOT NULL)
GROUP BY uid
"""


def idle_logins(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Users who log in and do nothing else: at least one login in the
    events table and no row of any other type (a null type counts as
    other) in either table."""
    a = activity(events, orders).where(is_user(F.col("uid")))
    t = F.col("event_type")
    per_user = a.groupBy("uid").agg(
        F.count_if(~F.col("from_orders") & (t == LOGIN)).alias("logins"),
        F.count_if(t.isNull() | (t != LOGIN)).alias("other"),
    )
    return per_user.where((F.col("logins") > 0) & (F.col("other") == 0)).select("uid", "logins")


IDLE_LOGINS_SQL = """
WITH a AS (SELECT uid, event_type, false AS from_orders FROM app_events
           UNION ALL SELECT uid, event_type, true FROM app_orders),
u AS (SELECT uid, count(*) FILTER (WHERE NOT from_orders AND event_type = 'login') AS logins,
             count(*) FILTER (WHERE event_type IS NULL OR event_type <> 'login') AS other
      FROM a WHERE uid IS NOT NULL AND uid <> 'na' GROUP BY uid)
SELECT uid, logins FROM u WHERE logins > 0 AND other = 0
"""


def weekly_retention_cohorts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Of the users first seen in a (Monday-based, UTC) week, how many are
    active in each later week.

    Rows are first reduced to distinct (user, week); the cohort week is the
    minimum over a user's weeks, so the window per user holds at most one
    row per active week.
    """
    weeks = (
        activity(events, orders)
        .where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
        .select("uid", utc_week("event_timestamp").alias("week"))
        .distinct()
    )
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("uid")))
    counts = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    return counts.withColumn("cohort_size", size)


WEEKLY_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT uid, event_timestamp FROM app_events UNION ALL SELECT uid, event_timestamp FROM app_orders),
w AS (SELECT DISTINCT uid, CAST(date_trunc('week', event_timestamp AT TIME ZONE 'UTC') AS DATE) AS week
      FROM a WHERE uid IS NOT NULL AND uid <> 'na' AND event_timestamp IS NOT NULL),
c AS (SELECT uid, min(week) AS cohort_week FROM w GROUP BY uid),
j AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since, w.uid FROM w JOIN c USING (uid)),
g AS (SELECT cohort_week, weeks_since, count(*) AS active_users FROM j GROUP BY ALL),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT g.cohort_week, g.weeks_since, g.active_users, s.cohort_size FROM g JOIN s USING (cohort_week)
"""


def _hour_index(ts: Column) -> Column:
    """Hours since the epoch of instant ``ts`` (its UTC hour, as a number)."""
    return F.floor(F.unix_micros(ts) / 3_600_000_000)


def time_to_first_order(events: DataFrame, orders: DataFrame) -> DataFrame:
    """For each signed-up user: first sign-up time, first order at or after
    it, and the whole seconds in between.

    A busy user can have very many orders, so orders are not joined to
    sign-ups by user alone: orders in hours after the sign-up hour are first
    reduced to one earliest time per (user, UTC hour), and orders in the
    sign-up hour itself are joined on (user, hour). Each join key carries at
    most one hour of one user's orders.
    """
    ts = F.col("event_timestamp")
    hour_of = _hour_index
    signups = (
        events.where((F.col("event_type") == SIGNUP) & is_user(F.col("uid")) & ts.isNotNull())
        .groupBy("uid")
        .agg(F.min(ts).alias("registered_at"))
        .withColumn("reg_hour", hour_of(F.col("registered_at")))
    )
    o = orders.where(F.col("uid").isNotNull() & ts.isNotNull()).select(
        "uid", ts.alias("order_at"), hour_of(ts).alias("hour")
    )
    hourly = o.groupBy("uid", "hour").agg(F.min("order_at").alias("order_at"))
    later = hourly.join(signups, "uid").where(F.col("hour") > F.col("reg_hour")).select("uid", "order_at")
    same_hour = (
        o.join(signups, (o["uid"] == signups["uid"]) & (o["hour"] == signups["reg_hour"]))
        .where(F.col("order_at") >= F.col("registered_at"))
        .select(o["uid"], "order_at")
    )
    first = later.unionByName(same_hour).groupBy("uid").agg(F.min("order_at").alias("first_order_at"))
    out = signups.join(first, "uid", "left")
    seconds = F.floor((F.unix_micros("first_order_at") - F.unix_micros("registered_at")) / 1_000_000)
    return out.select("uid", "registered_at", "first_order_at", seconds.cast("bigint").alias("seconds_to_order"))


TIME_TO_FIRST_ORDER_SQL = """
WITH s AS (SELECT uid, min(event_timestamp) AS registered_at FROM app_events
           WHERE event_type = 'new_user' AND uid IS NOT NULL AND uid <> 'na' AND event_timestamp IS NOT NULL GROUP BY uid),
f AS (SELECT s.uid, min(o.event_timestamp) AS first_order_at FROM s JOIN app_orders o
        ON o.uid = s.uid AND o.event_timestamp >= s.registered_at GROUP BY s.uid)
SELECT s.uid, s.registered_at, f.first_order_at,
  CAST(floor((epoch_us(f.first_order_at) - epoch_us(s.registered_at)) / 1000000) AS BIGINT) AS seconds_to_order
FROM s LEFT JOIN f USING (uid)
"""


def search_to_order_funnel(
    events: DataFrame, orders: DataFrame, within_seconds: int = 1800, chunk_seconds: int = 3_600
) -> DataFrame:
    """Per menu: searches by users, and how many of them the same user
    followed with an order of the same menu (exact text) within
    ``within_seconds`` (at or after the search). Unlike the event-count
    ratio, this links each search to its user's own orders.

    A range join built from windows: rows are keyed by (user, menu, hour
    chunk); an order also joins the previous chunk when it falls in the
    first ``within_seconds`` of its own, so every (search, order) pair in
    range shares a chunk. Within a chunk, with the latest rows first, the
    running minimum of order times is the next order after each search. A busy
    user's rows are split by hour, and no pairs are materialized.
    """
    if within_seconds > chunk_seconds:
        raise ValueError("within_seconds must not exceed chunk_seconds")
    within_us = within_seconds * 1_000_000
    chunk_us = chunk_seconds * 1_000_000
    ts = F.col("event_timestamp")
    keep = is_user(F.col("uid")) & F.col("description").isNotNull() & ts.isNotNull()
    s = events.where(keep & (F.col("event_type") == SEARCH)).select(
        "uid", "description", F.unix_micros(ts).alias("t"), F.lit(True).alias("is_search")
    )
    o = orders.where(keep).select("uid", "description", F.unix_micros(ts).alias("t"), F.lit(False).alias("is_search"))
    rows = s.unionByName(o).withColumn("chunk", F.floor(F.col("t") / chunk_us))
    early = o.withColumn("chunk", F.floor(F.col("t") / chunk_us) - 1).where(
        F.col("t") - (F.col("chunk") + 1) * chunk_us < within_us
    )
    keyed = rows.unionByName(early)
    w = Window.partitionBy("uid", "description", "chunk").orderBy(F.desc("t"), "is_search")
    w = w.rowsBetween(Window.unboundedPreceding, 0)
    next_order = F.min(F.when(~F.col("is_search"), F.col("t"))).over(w)
    marked = keyed.withColumn("next_order", next_order).where(
        F.col("is_search") & (F.floor(F.col("t") / chunk_us) == F.col("chunk"))
    )
    counts = marked.groupBy("description").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("next_order") - F.col("t") <= within_us).alias("converted"),
    )
    return counts.withColumn("conversion", rounded_ratio(F.col("converted"), F.col("searches")))


SEARCH_TO_ORDER_FUNNEL_SQL = """
WITH s AS (SELECT uid, description, event_timestamp AS t FROM app_events
           WHERE event_type = 'menu_search' AND uid IS NOT NULL AND uid <> 'na'
             AND description IS NOT NULL AND event_timestamp IS NOT NULL),
o AS (SELECT uid, description, event_timestamp AS t FROM app_orders
      WHERE uid IS NOT NULL AND uid <> 'na' AND description IS NOT NULL AND event_timestamp IS NOT NULL),
m AS (SELECT s.description, EXISTS (SELECT 1 FROM o WHERE o.uid = s.uid AND o.description = s.description
                                    AND o.t >= s.t AND o.t <= s.t + INTERVAL 30 MINUTE) AS converted FROM s)
SELECT description, count(*) AS searches, count(*) FILTER (WHERE converted) AS converted,
  CAST((2000 * count(*) FILTER (WHERE converted) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS conversion
FROM m GROUP BY description
"""


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Per menu: distinct buyers, buyers with two or more orders of it, and
    the repeat rate. Orders are first counted per (menu, user), so a busy
    user is one row per menu before the per-menu count."""
    per_user = (
        orders.where(F.col("description").isNotNull() & is_user(F.col("uid")))
        .groupBy("description", "uid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_user.groupBy("description").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    )
    return counts.withColumn("repeat_rate", rounded_ratio(F.col("repeat_buyers"), F.col("buyers")))


REPEAT_BUYERS_SQL = """
WITH u AS (SELECT description, uid, count(*) AS n FROM app_orders
           WHERE description IS NOT NULL AND uid IS NOT NULL AND uid <> 'na' GROUP BY ALL)
SELECT description, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  CAST((2000 * count(*) FILTER (WHERE n >= 2) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS repeat_rate
FROM u GROUP BY description
"""


def coupon_return_rate(orders: DataFrame) -> DataFrame:
    """Buyers whose first order used a coupon against those whose did not:
    how many ordered again, and how often.

    Orders are first counted per user and time, so a busy user is one small
    row per time before the step that brings a user's rows together.
    """
    dated = orders.where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
    times = dated.groupBy("uid", "event_timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.bool_or(F.col("coupon") == "Yes"), F.lit(False)).alias("coupon")
    )
    buyers = times.groupBy("uid").agg(
        F.min(F.struct("event_timestamp", "n", "coupon")).alias("first"), F.sum("n").alias("n")
    )
    later = F.col("n") - F.col("first.n")
    groups = buyers.groupBy(F.col("first.coupon").alias("first_with_coupon")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(later > 0).alias("returned"), F.sum(later).alias("later_orders")
    )
    return groups.withColumn("return_rate", rounded_ratio(F.col("returned"), F.col("buyers")))


COUPON_RETURN_RATE_SQL = """
WITH o AS (SELECT *, min(event_timestamp) OVER (PARTITION BY uid) AS first_time FROM app_orders
           WHERE uid IS NOT NULL AND uid <> 'na' AND event_timestamp IS NOT NULL),
b AS (SELECT uid, count(*) FILTER (WHERE event_timestamp = first_time AND coupon = 'Yes') > 0 AS first_with_coupon,
        count(*) FILTER (WHERE event_timestamp > first_time) AS later FROM o GROUP BY uid)
SELECT first_with_coupon, count(*) AS buyers, count(*) FILTER (WHERE later > 0) AS returned,
  CAST(sum(later) AS BIGINT) AS later_orders,
  CAST((2000 * count(*) FILTER (WHERE later > 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000 AS return_rate
FROM b GROUP BY first_with_coupon
"""


def _with_latest(rows: DataFrame, changes: DataFrame, value: str) -> DataFrame:
    """``rows`` with the ``value`` that their user's ``changes`` held at the row's time: that of
    the last change at or before it, null if there is none. changes: one row per user and time.

    A user's rows are split by hour. The last value of each hour is carried forward to the
    user's later hours, so no task sorts all rows of one user.
    """
    both = rows.withColumn("is_change", F.lit(False)).unionByName(
        changes.withColumn("is_change", F.lit(True)), allowMissingColumns=True
    )
    both = both.withColumn("hour", _hour_index(F.col("event_timestamp")))
    changed_at = F.when(F.col("is_change"), F.col("event_timestamp"))
    hours = both.groupBy("uid", "hour").agg(F.max_by(value, changed_at).alias("last"))
    earlier = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("uid", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    within = Window.partitionBy("uid", "hour").orderBy("event_timestamp", F.desc("is_change"))
    so_far = F.last(value, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    held = both.withColumn("so_far", so_far).where(~F.col("is_change")).join(hours, ["uid", "hour"])
    return held.select(*rows.columns, F.coalesce("so_far", "before").alias(value))


def _ratings(events: DataFrame) -> DataFrame:
    """uid, event_timestamp and stars of the users' valid ratings."""
    valid = (F.col("event_type") == RATING) & F.col("description").rlike("^[1-5]\\z")
    dated = events.where(valid & is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
    return dated.select("uid", "event_timestamp", F.col("description").cast("int").alias("stars"))


def ratings_by_last_order(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Star ratings per menu that the rating user ordered last (null if none)."""
    user = is_user(F.col("uid")) & F.col("event_timestamp").isNotNull()
    ordered = orders.where(user & F.col("description").isNotNull())
    # Of orders at the same time the first menu counts.
    ordered = ordered.groupBy("uid", "event_timestamp").agg(F.min("description").alias("menu"))
    return _with_latest(_ratings(events), ordered, "menu").groupBy("menu").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(F.col("stars") == 1).alias("one_star"),
        F.count_if(F.col("stars") == 5).alias("five_star"),
        F.avg("stars").alias("avg_stars"),
    )


RATINGS_BY_LAST_ORDER_SQL = """
WITH o AS (SELECT uid, event_timestamp, min(description) AS menu FROM app_orders
           WHERE event_timestamp IS NOT NULL AND description IS NOT NULL AND uid IS NOT NULL GROUP BY ALL),
r AS (SELECT uid, event_timestamp, CAST(description AS INT) AS stars FROM app_events
      WHERE event_type = 'post_rating' AND description IN ('1', '2', '3', '4', '5')
        AND event_timestamp IS NOT NULL AND uid IS NOT NULL AND uid <> 'na')
SELECT o.menu, count(*) AS ratings, count(*) FILTER (WHERE stars = 1) AS one_star,
  count(*) FILTER (WHERE stars = 5) AS five_star, avg(stars) AS avg_stars
FROM r ASOF LEFT JOIN o ON r.uid = o.uid AND r.event_timestamp >= o.event_timestamp GROUP BY o.menu
"""


def review_terms_by_stars(events: DataFrame) -> DataFrame:
    """How many reviews hold a term, by the stars that their author gave last (null if none).

    Terms are runs of letters and decimal digits in lower case. A review counts once for each
    of its terms.
    """
    reviews = events.where(
        (F.col("event_type") == REVIEW)
        & F.col("description").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & is_user(F.col("uid"))
    ).select("uid", "event_timestamp", "description")
    # Of ratings at the same time the lowest counts.
    stars = _ratings(events).groupBy("uid", "event_timestamp").agg(F.min("stars").alias("stars"))
    terms = F.regexp_extract_all(F.lower("description"), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    found = _with_latest(reviews, stars, "stars").select(F.explode(F.array_distinct(terms)).alias("term"), "stars")
    return found.groupBy("term", "stars").agg(F.count(F.lit(1)).alias("reviews"))


REVIEW_TERMS_BY_STARS_SQL = r"""
WITH s AS (SELECT uid, event_timestamp, min(CAST(description AS INT)) AS stars FROM app_events
           WHERE event_type = 'post_rating' AND description IN ('1', '2', '3', '4', '5')
             AND event_timestamp IS NOT NULL AND uid IS NOT NULL AND uid <> 'na' GROUP BY ALL),
r AS (SELECT uid, event_timestamp, list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS terms
      FROM app_events WHERE event_type = 'post_review' AND description IS NOT NULL
        AND event_timestamp IS NOT NULL AND uid IS NOT NULL AND uid <> 'na'),
j AS (SELECT unnest(r.terms) AS term, s.stars FROM r ASOF LEFT JOIN s ON r.uid = s.uid AND r.event_timestamp >= s.event_timestamp)
SELECT term, stars, count(*) AS reviews FROM j GROUP BY ALL
"""


def session_next_steps(
    events: DataFrame, orders: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3_600
) -> DataFrame:
    """What users do next within a session: how often each event type follows another or ends
    the session, and how many users did so. Sessions are those of :func:`user_sessions`; rows of
    the same time are in order of event type, null first.

    A user's rows are split by hour. Each hour also gets the first row of the user's next
    active hour, so every row finds the one after it without a sort of all rows of one user.
    """
    dated = activity(events, orders).where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
    rows = dated.select("uid", "event_type", F.unix_micros("event_timestamp").alias("t"))
    rows = rows.withColumn("chunk", F.floor(F.col("t") / (chunk_seconds * 1_000_000)))
    firsts = rows.groupBy("uid", "chunk").agg(F.min(F.struct("t", "event_type")).alias("first"))
    chunk_before = F.lag("chunk").over(Window.partitionBy("uid").orderBy("chunk"))
    following = firsts.select("uid", "first.event_type", "first.t", chunk_before.alias("chunk"))
    both = rows.withColumn("own", F.lit(True)).unionByName(
        following.where("chunk is not null").withColumn("own", F.lit(False))
    )
    in_order = Window.partitionBy("uid", "chunk").orderBy("t", "event_type")
    pause = F.lead("t").over(in_order) - F.col("t")
    steps = both.select(
        "uid",
        "event_type",
        F.lead("event_type").over(in_order).alias("next"),
        F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).alias("ends_session"),
        "own",
    ).where("own")
    kinds = ["event_type", "next_event_type", "ends_session"]
    steps = steps.withColumn("next_event_type", F.when(~F.col("ends_session"), F.col("next")))
    per_user = steps.groupBy("uid", *kinds).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(*kinds).agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("users"))


SESSION_NEXT_STEPS_SQL = """
WITH a AS (SELECT uid, event_type, event_timestamp FROM app_events UNION ALL SELECT uid, event_type, event_timestamp FROM app_orders),
n AS (SELECT uid, event_type, lead(event_type) OVER w AS next_type,
        coalesce(lead(event_timestamp) OVER w - event_timestamp > INTERVAL 30 MINUTE, true) AS ends_session
      FROM a WHERE uid IS NOT NULL AND uid <> 'na' AND event_timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY uid ORDER BY event_timestamp, event_type NULLS FIRST))
SELECT event_type, CASE WHEN NOT ends_session THEN next_type END AS next_event_type, ends_session,
  count(*) AS steps, count(DISTINCT uid) AS users
FROM n GROUP BY ALL
"""
