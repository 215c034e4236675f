"""Adoption report over the landed tables.

Counts per event type, value counts of searches, reviews and ratings,
coupon use, hourly and monthly profiles, search-to-order conversion per
menu, top raters, and the headline figures derived from them (menu ranks,
coupon rates, peak hours, evening share, login/order correlation, average
monthly sign-ups).

All metrics are row counts over append-only tables: identical rows are two
events and are never deduplicated. Text keys are compared exactly, and
hours, days and months are taken in UTC whatever the session time zone.
Each metric is a plain aggregation that Spark runs as partial (map-side)
plus final aggregation, so a hot key such as one very active user or one
popular menu is absorbed before the shuffle.

Each function comes with reference SQL for DuckDB over views named like the
tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulytics.functions import rounded_ratio, utc_day_of_week, utc_hour, utc_month, zone_hour

SEARCH = "menu_search"
ORDER = "order_food"
LOGIN = "login"
RATING = "post_rating"
REVIEW = "post_review"
PROFILE = "create_profile"
SIGNUP = "new_user"

# The star values a rating may validly hold.
VALID_STARS = ["1", "2", "3", "4", "5"]


def _cnt() -> Column:
    return F.count(F.lit(1)).alias("cnt")


def sort_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sort on several keys in mixed directions, nulls always last. A name
    prefixed with '-' sorts descending; a Column is used as given."""
    order = []
    for k in keys:
        if isinstance(k, str):
            order.append(F.desc_nulls_last(k[1:]) if k.startswith("-") else F.asc_nulls_last(k))
        else:
            order.append(k)
    return df.orderBy(*order)


# --------------------------------------------------------------------------
# Row counts and value counts


def row_counts(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of each landed table; an empty table gives 0."""
    e = events.agg(_cnt()).select(F.lit("app_events").alias("table_name"), "cnt")
    o = orders.agg(_cnt()).select(F.lit("app_orders").alias("table_name"), "cnt")
    return e.unionByName(o)


ROW_COUNTS_SQL = """
SELECT 'app_events' AS table_name, count(*) AS cnt FROM app_events
UNION ALL
SELECT 'app_orders', count(*) FROM app_orders
"""


def count_by_type(df: DataFrame) -> DataFrame:
    """Rows per exact event type; null is a group of its own."""
    return df.groupBy("event_type").agg(_cnt())


EVENTS_BY_TYPE_SQL = "SELECT event_type, count(*) AS cnt FROM app_events GROUP BY event_type"
ORDERS_BY_TYPE_SQL = "SELECT event_type, count(*) AS cnt FROM app_orders GROUP BY event_type"


def filter_event_types(df: DataFrame, types: list[str]) -> DataFrame:
    """Rows whose event type is exactly one of ``types``."""
    return df.where(F.col("event_type").isin(types))


def search_review_rating_counts(events: DataFrame) -> DataFrame:
    """Value counts of what users search for, write in reviews and give as
    ratings, per event type and exact description."""
    return (
        filter_event_types(events, [SEARCH, REVIEW, RATING])
        .groupBy("event_type", "description")
        .agg(_cnt())
    )


SEARCH_REVIEW_RATING_COUNTS_SQL = """
SELECT event_type, description, count(*) AS cnt FROM app_events
WHERE event_type IN ('menu_search', 'post_review', 'post_rating')
GROUP BY event_type, description
"""


def distinct_type_descriptions(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (event type, description) pairs present in each table."""
    e = events.select(F.lit("app_events").alias("table_name"), "event_type", "description")
    o = orders.select(F.lit("app_orders").alias("table_name"), "event_type", "description")
    return e.unionByName(o).distinct()


DISTINCT_TYPE_DESCRIPTIONS_SQL = """
SELECT DISTINCT 'app_events' AS table_name, event_type, description FROM app_events
UNION
SELECT DISTINCT 'app_orders', event_type, description FROM app_orders
"""


def coupon_usage(orders: DataFrame) -> DataFrame:
    """Orders per menu and coupon flag, menu ascending and 'Yes' before
    'No', nulls last."""
    return sort_rows(orders.groupBy("description", "coupon").agg(_cnt()), "description", "-coupon")


COUPON_USAGE_SQL = """
SELECT description, coupon, count(*) AS cnt FROM app_orders
GROUP BY description, coupon
ORDER BY description ASC NULLS LAST, coupon DESC NULLS LAST
"""


def orders_by_menu_hour(orders: DataFrame) -> DataFrame:
    """Orders per menu and UTC hour of day; hours without orders are absent."""
    counts = orders.groupBy("description", utc_hour("event_timestamp").alias("hour")).agg(_cnt())
    return sort_rows(counts, "description", "hour")


ORDERS_BY_MENU_HOUR_SQL = """
SELECT description, CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS cnt
FROM app_orders GROUP BY ALL
"""


def logins_by_hour(events: DataFrame) -> DataFrame:
    """Logins per UTC hour of day, sorted by hour."""
    counts = (
        filter_event_types(events, [LOGIN])
        .groupBy("event_type", utc_hour("event_timestamp").alias("hour"))
        .agg(_cnt())
    )
    return sort_rows(counts, "hour")


LOGINS_BY_HOUR_SQL = """
SELECT event_type, CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS cnt
FROM app_events WHERE event_type = 'login' GROUP BY ALL
"""


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders per event type and UTC hour of day, sorted by hour."""
    counts = orders.groupBy("event_type", utc_hour("event_timestamp").alias("hour")).agg(_cnt())
    return sort_rows(counts, "hour", "event_type")


ORDERS_BY_HOUR_SQL = """
SELECT event_type, CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS cnt
FROM app_orders GROUP BY ALL
"""


def signups_by_month(events: DataFrame) -> DataFrame:
    """Profile creations per UTC month number (years fold together)."""
    counts = (
        filter_event_types(events, [PROFILE])
        .groupBy("event_type", utc_month("event_timestamp").alias("month"))
        .agg(_cnt())
    )
    return sort_rows(counts, "month")


SIGNUPS_BY_MONTH_SQL = """
SELECT event_type, CAST(month(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS month, count(*) AS cnt
FROM app_events WHERE event_type = 'create_profile' GROUP BY ALL
"""


def rating_distribution(events: DataFrame) -> DataFrame:
    """Ratings per star value, kept as the exact text."""
    return filter_event_types(events, [RATING]).groupBy("description").agg(_cnt())


RATING_DISTRIBUTION_SQL = """
SELECT description, count(*) AS cnt FROM app_events WHERE event_type = 'post_rating' GROUP BY description
"""


def searches_by_menu(events: DataFrame) -> DataFrame:
    """Searches per menu counting rows that carry a user id (not distinct)."""
    return (
        filter_event_types(events, [SEARCH])
        .groupBy("description")
        .agg(F.count("uid").alias("cnt"))
    )


SEARCHES_BY_MENU_SQL = """
SELECT description, count(uid) AS cnt FROM app_events WHERE event_type = 'menu_search' GROUP BY description
"""


# --------------------------------------------------------------------------
# Conversion


def _per_menu(df: DataFrame, name: str) -> DataFrame:
    return (
        df.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.count("uid").alias(name))
    )


def conversion_by_menu(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Searches, orders and orders per search for menus on both sides.

    Each side is aggregated before the join, so the join sees one row per
    menu and side. The ratio compares event counts, not users, and may
    exceed 1.
    """
    searches = _per_menu(filter_event_types(events, [SEARCH]), "count_searches")
    ordered = _per_menu(orders, "count_orders")
    return searches.join(ordered, "description", "inner").select(
        F.col("description").alias("menu_search"),
        "count_searches",
        "count_orders",
        rounded_ratio(F.col("count_orders"), F.col("count_searches")).alias("order_ratio"),
    )


CONVERSION_BY_MENU_SQL = """
WITH s AS (
  SELECT description, count(uid) AS count_searches FROM app_events
  WHERE event_type = 'menu_search' AND description IS NOT NULL GROUP BY description),
o AS (
  SELECT description, count(uid) AS count_orders FROM app_orders
  WHERE description IS NOT NULL GROUP BY description)
SELECT s.description AS menu_search, count_searches, count_orders,
  CASE WHEN count_searches > 0
       THEN CAST((2000 * count_orders + count_searches) // (2 * count_searches) AS DOUBLE) / 1000 END AS order_ratio
FROM s JOIN o ON s.description = o.description
"""


def overall_conversion(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per search over all menus, including menus on one side only."""
    s = filter_event_types(events, [SEARCH]).agg(F.count("uid").alias("count_searches"))
    o = orders.agg(F.count("uid").alias("count_orders"))
    return s.crossJoin(o).select(
        "count_searches",
        "count_orders",
        rounded_ratio(F.col("count_orders"), F.col("count_searches")).alias("order_ratio"),
    )


OVERALL_CONVERSION_SQL = """
WITH s AS (SELECT count(uid) AS count_searches FROM app_events WHERE event_type = 'menu_search'),
o AS (SELECT count(uid) AS count_orders FROM app_orders)
SELECT count_searches, count_orders,
  CASE WHEN count_searches > 0
       THEN CAST((2000 * count_orders + count_searches) // (2 * count_searches) AS DOUBLE) / 1000 END AS order_ratio
FROM s, o
"""


# --------------------------------------------------------------------------
# Top-k and ranks


def top_raters(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the most ratings; ties by uid ascending, null
    last. Planned as a partial aggregation and a bounded top-k
    (TakeOrderedAndProject), never a full sort."""
    return (
        filter_event_types(events, [RATING])
        .groupBy("uid")
        .agg(_cnt())
        .orderBy(F.desc("cnt"), F.asc_nulls_last("uid"))
        .limit(k)
    )


TOP_RATERS_SQL = """
SELECT uid, count(*) AS cnt FROM app_events WHERE event_type = 'post_rating'
GROUP BY uid ORDER BY cnt DESC, uid ASC NULLS LAST LIMIT 5
"""


def menu_popularity(orders: DataFrame) -> DataFrame:
    """Menus ranked by orders: rank = 1 + number of menus with more orders.

    Rather than sorting all menus in one task, ranks come from the histogram
    of order counts: its size is the number of distinct counts, at most
    sqrt(2 * rows), so the one ordered window it needs stays small however
    many menus there are.
    """
    per_menu = (
        orders.where(F.col("description").isNotNull()).groupBy("description").agg(_cnt())
    )
    hist = per_menu.groupBy("cnt").agg(F.count(F.lit(1)).alias("menus"))
    above = Window.orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "cnt",
        (F.coalesce(F.sum("menus").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return per_menu.join(ranks, "cnt").select("description", "cnt", "rank")


MENU_POPULARITY_SQL = """
SELECT description, count(*) AS cnt, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM app_orders WHERE description IS NOT NULL GROUP BY description
"""


def top_menus_per_hour(orders: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most ordered menus in each UTC hour of day; ties by
    description in code-point order. The window runs over per-(hour, menu)
    counts, never over raw orders."""
    counts = (
        orders.where(F.col("description").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy(utc_hour("event_timestamp").alias("hour"), "description")
        .agg(_cnt())
    )
    w = Window.partitionBy("hour").orderBy(F.desc("cnt"), F.asc("description"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour", "rank", "description", "cnt")
    )


TOP_MENUS_PER_HOUR_SQL = """
WITH c AS (
  SELECT CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, description, count(*) AS cnt
  FROM app_orders WHERE description IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY cnt DESC, description ASC) AS INTEGER) AS rank FROM c)
SELECT hour, rank, description, cnt FROM r WHERE rank <= 3
"""


# --------------------------------------------------------------------------
# Coupons and revenue


def coupon_rate(orders: DataFrame) -> DataFrame:
    """Share of orders with coupon exactly 'Yes', per menu and overall.

    The overall row is summed from the per-menu partial counts, so the
    orders are scanned and shuffled once.
    """
    per_menu = orders.groupBy("description").agg(
        F.count(F.lit(1)).alias("count_orders"),
        F.count_if(F.col("coupon") == "Yes").alias("count_coupons"),
    )
    total = per_menu.agg(
        F.coalesce(F.sum("count_orders"), F.lit(0)).cast("bigint").alias("count_orders"),
        F.coalesce(F.sum("count_coupons"), F.lit(0)).cast("bigint").alias("count_coupons"),
    ).select(F.lit(None).cast("string").alias("description"), F.lit(True).alias("is_total"), "*")
    rows = per_menu.select("description", F.lit(False).alias("is_total"), "count_orders", "count_coupons")
    return rows.unionByName(total).withColumn(
        "coupon_rate", rounded_ratio(F.col("count_coupons"), F.col("count_orders"))
    )


COUPON_RATE_SQL = """
WITH g AS (
  SELECT description, false AS is_total, count(*) AS count_orders,
         count(*) FILTER (WHERE coupon = 'Yes') AS count_coupons
  FROM app_orders GROUP BY description
  UNION ALL
  SELECT NULL, true, count(*), count(*) FILTER (WHERE coupon = 'Yes') FROM app_orders)
SELECT description, is_total, count_orders, count_coupons,
  CASE WHEN count_orders > 0
       THEN CAST((2000 * count_coupons + count_orders) // (2 * count_orders) AS DOUBLE) / 1000 END AS coupon_rate
FROM g
"""


def revenue_by_menu(orders: DataFrame) -> DataFrame:
    """Order value per menu: orders, priced orders, revenue, average, lowest
    and highest price, and coupon orders. Outlying prices count as they are."""
    return orders.groupBy("description").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("price").alias("priced_orders"),
        F.sum("price").cast("bigint").alias("revenue"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.col("coupon") == "Yes").alias("coupon_orders"),
    )


REVENUE_BY_MENU_SQL = """
SELECT description, count(*) AS orders, count(price) AS priced_orders,
  CAST(sum(price) AS BIGINT) AS revenue, avg(price) AS avg_price,
  min(price) AS min_price, max(price) AS max_price,
  count(*) FILTER (WHERE coupon = 'Yes') AS coupon_orders
FROM app_orders GROUP BY description
"""


def orders_for_menu(orders: DataFrame, menu: str = "Lebanese") -> DataFrame:
    """The orders of one menu (exact match) with time, coupon and price."""
    return orders.where(F.col("description") == menu).select(
        "event_type", "event_timestamp", "description", "coupon", "price"
    )


ORDERS_FOR_MENU_SQL = """
SELECT event_type, event_timestamp, description, coupon, price FROM app_orders WHERE description = 'Lebanese'
"""


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look; a limit, not a sort."""
    return df.limit(n)


def average_rating(events: DataFrame) -> DataFrame:
    """Mean star value over ratings that are exactly '1' to '5', and how
    many ratings are not valid."""
    r = filter_event_types(events, [RATING])
    valid = F.col("description").isin(VALID_STARS)
    return r.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(valid).alias("valid_ratings"),
        F.avg(F.when(valid, F.col("description").cast("int"))).alias("avg_stars"),
    ).select(
        "ratings",
        "valid_ratings",
        (F.col("ratings") - F.col("valid_ratings")).alias("invalid_ratings"),
        "avg_stars",
    )


AVERAGE_RATING_SQL = """
SELECT count(*) AS ratings,
  count(*) FILTER (WHERE description IN ('1','2','3','4','5')) AS valid_ratings,
  count(*) - count(*) FILTER (WHERE description IN ('1','2','3','4','5')) AS invalid_ratings,
  avg(CASE WHEN description IN ('1','2','3','4','5') THEN CAST(description AS INTEGER) END) AS avg_stars
FROM app_events WHERE event_type = 'post_rating'
"""


# --------------------------------------------------------------------------
# Time profiles


def orders_by_local_hour(orders: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    """Orders per menu and local hour of day in ``zone``, daylight saving
    applied; independent of the session time zone."""
    return orders.groupBy("description", zone_hour("event_timestamp", zone).alias("hour")).agg(_cnt())


ORDERS_BY_LOCAL_HOUR_SQL = """
SELECT description, CAST(hour(event_timestamp AT TIME ZONE 'America/Los_Angeles') AS INTEGER) AS hour, count(*) AS cnt
FROM app_orders GROUP BY ALL
"""


def orders_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Orders per ISO day of week (1 = Monday) and UTC hour."""
    ts = F.col("event_timestamp")
    return (
        orders.where(ts.isNotNull())
        .groupBy(utc_day_of_week(ts).alias("day_of_week"), utc_hour(ts).alias("hour"))
        .agg(_cnt())
    )


ORDERS_BY_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS day_of_week,
  CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS cnt
FROM app_orders WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""


def _logins_and_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    logins = filter_event_types(events, [LOGIN]).select("event_type", "event_timestamp")
    return logins.unionByName(orders.select("event_type", "event_timestamp")).where(
        F.col("event_timestamp").isNotNull()
    )


def peak_hour(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Busiest UTC hour per event type over both tables; the earliest hour
    wins a tie. The pick is a max over (count, -hour) per type, so no window
    or sort is needed."""
    both = events.select("event_type", "event_timestamp").unionByName(
        orders.select("event_type", "event_timestamp")
    )
    hourly = (
        both.where(F.col("event_type").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("event_type", utc_hour("event_timestamp").alias("hour"))
        .agg(_cnt())
    )
    best = hourly.groupBy("event_type").agg(F.max(F.struct("cnt", (-F.col("hour")).alias("neg_hour"))).alias("b"))
    return best.select("event_type", (-F.col("b.neg_hour")).alias("hour"), F.col("b.cnt").alias("cnt"))


PEAK_HOUR_SQL = """
WITH b AS (SELECT event_type, event_timestamp FROM app_events UNION ALL SELECT event_type, event_timestamp FROM app_orders),
h AS (SELECT event_type, CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS cnt
      FROM b WHERE event_type IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY cnt DESC, hour ASC) AS rn FROM h)
SELECT event_type, hour, cnt FROM r WHERE rn = 1
"""


def peak_window_share(
    events: DataFrame, orders: DataFrame, first_hour: int = 18, last_hour: int = 20
) -> DataFrame:
    """Share of logins and of orders in the inclusive UTC hour window."""
    hour = utc_hour("event_timestamp")
    counts = (
        _logins_and_orders(events, orders)
        .groupBy("event_type", hour.between(first_hour, last_hour).alias("in_window"))
        .agg(_cnt())
    )
    total = F.sum("cnt").over(Window.partitionBy("event_type"))
    return counts.withColumn("share", rounded_ratio(F.col("cnt"), total))


PEAK_WINDOW_SHARE_SQL = """
WITH b AS (SELECT event_type, event_timestamp FROM app_events WHERE event_type = 'login'
           UNION ALL SELECT event_type, event_timestamp FROM app_orders),
c AS (SELECT event_type, hour(event_timestamp AT TIME ZONE 'UTC') BETWEEN 18 AND 20 AS in_window, count(*) AS cnt
      FROM b WHERE event_timestamp IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(cnt) OVER (PARTITION BY event_type) AS tot FROM c)
SELECT event_type, in_window, cnt,
  CAST((2000 * cnt + tot) // (2 * tot) AS DOUBLE) / 1000 AS share FROM t
"""


def login_order_correlation(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Pearson correlation of logins and orders over the UTC hours of day in
    which either occurs (0 where one is absent). Null for fewer than two
    hours or a constant series."""
    # Count by source table, not by type: every row of the orders table is
    # an order whatever its event_type says.
    logins = filter_event_types(events, [LOGIN]).where(F.col("event_timestamp").isNotNull())
    marked = logins.select(F.lit(1).alias("is_login"), "event_timestamp").unionByName(
        orders.where(F.col("event_timestamp").isNotNull()).select(
            F.lit(0).alias("is_login"), "event_timestamp"
        )
    )
    hourly = marked.groupBy(utc_hour("event_timestamp").alias("hour")).agg(
        F.sum("is_login").cast("double").alias("x"),
        F.sum(1 - F.col("is_login")).cast("double").alias("y"),
    )
    sx = F.stddev_samp("x")
    sy = F.stddev_samp("y")
    return hourly.agg(
        F.when((sx > 0) & (sy > 0), F.covar_samp("x", "y") / (sx * sy)).alias("correlation")
    )


LOGIN_ORDER_CORRELATION_SQL = """
WITH b AS (SELECT 1 AS is_login, event_timestamp FROM app_events WHERE event_type = 'login'
           UNION ALL SELECT 0, event_timestamp FROM app_orders),
h AS (SELECT hour(event_timestamp AT TIME ZONE 'UTC') AS hour,
             CAST(sum(is_login) AS DOUBLE) AS x, CAST(sum(1 - is_login) AS DOUBLE) AS y
      FROM b WHERE event_timestamp IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END AS correlation FROM h
"""


def average_monthly_signups(events: DataFrame) -> DataFrame:
    """Mean profile creations per UTC calendar year-month that has any."""
    ts = F.col("event_timestamp")
    monthly = (
        filter_event_types(events, [PROFILE])
        .where(ts.isNotNull())
        .groupBy(F.date_trunc("month", F.convert_timezone(None, F.lit("UTC"), ts)).alias("ym"))
        .agg(_cnt())
    )
    return monthly.agg(F.count(F.lit(1)).alias("months"), F.avg("cnt").alias("avg_signups"))


AVERAGE_MONTHLY_SIGNUPS_SQL = """
WITH m AS (SELECT date_trunc('month', event_timestamp AT TIME ZONE 'UTC') AS ym, count(*) AS cnt
           FROM app_events WHERE event_type = 'create_profile' AND event_timestamp IS NOT NULL GROUP BY ALL)
SELECT count(*) AS months, avg(cnt) AS avg_signups FROM m
"""


# Runs of white space collapsed to one space when normalizing search text.
_SPACE_RUN = r"[ \t\r\n]+"


def normalized_searches(events: DataFrame) -> DataFrame:
    """Searches per menu term after collapsing white space, trimming and
    lower-casing, so 'Pizza', ' pizza' and 'PIZZA ' count together.
    ``spellings`` is the number of distinct raw texts merged into a term."""
    term = F.lower(F.trim(F.regexp_replace("description", _SPACE_RUN, " ")))
    return (
        filter_event_types(events, [SEARCH])
        .where(F.col("description").isNotNull())
        .groupBy(term.alias("menu_term"))
        .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("description").alias("spellings"))
    )


NORMALIZED_SEARCHES_SQL = r"""
SELECT lower(trim(regexp_replace(description, '[ \t\r\n]+', ' ', 'g'))) AS menu_term,
  count(*) AS searches, count(DISTINCT description) AS spellings
FROM app_events WHERE event_type = 'menu_search' AND description IS NOT NULL GROUP BY 1
"""


def hourly_conversion(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Searches (with a user id), orders (with a user id) and orders per
    search for each UTC hour of day in which either occurs; rows without an
    event time are left out. Shows whether the evening peak converts better
    than the rest of the day."""
    ts = F.col("event_timestamp")
    s = (
        filter_event_types(events, [SEARCH])
        .where(ts.isNotNull())
        .groupBy(utc_hour(ts).alias("hour"))
        .agg(F.count("uid").alias("count_searches"))
    )
    o = orders.where(ts.isNotNull()).groupBy(utc_hour(ts).alias("hour")).agg(F.count("uid").alias("count_orders"))
    both = s.join(o, "hour", "full_outer").select(
        "hour",
        F.coalesce(F.col("count_searches"), F.lit(0)).alias("count_searches"),
        F.coalesce(F.col("count_orders"), F.lit(0)).alias("count_orders"),
    )
    return both.withColumn("order_ratio", rounded_ratio(F.col("count_orders"), F.col("count_searches")))


HOURLY_CONVERSION_SQL = """
WITH s AS (SELECT CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(uid) AS count_searches
           FROM app_events WHERE event_type = 'menu_search' AND event_timestamp IS NOT NULL GROUP BY 1),
o AS (SELECT CAST(hour(event_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(uid) AS count_orders
      FROM app_orders WHERE event_timestamp IS NOT NULL GROUP BY 1)
SELECT coalesce(s.hour, o.hour) AS hour, coalesce(count_searches, 0) AS count_searches, coalesce(count_orders, 0) AS count_orders,
  CASE WHEN coalesce(count_searches, 0) > 0
       THEN CAST((2000 * coalesce(count_orders, 0) + count_searches) // (2 * count_searches) AS DOUBLE) / 1000 END AS order_ratio
FROM s FULL OUTER JOIN o ON s.hour = o.hour
"""
