"""Which steps of a visit lead to an order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.plans.users import ORDER, activity, is_user
from menulytics.session import shared_dir

ORDER_PATHS = "event_type string, sessions bigint, chance double, chance_without double"


def steps_to_order(
    events: DataFrame, orders: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3_600
) -> DataFrame:
    """The rows of each session up to its first order: uid, session_start (microseconds), event_type,
    opens (whether the row is the session's first) and the event type before it.

    A user's rows are split by hour. What came before an hour (its last row, session start and
    order) is worked out from one small row per user and hour, so no task sorts all rows of a user.
    """
    dated = activity(events, orders).where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
    rows = dated.select("uid", "event_type", F.unix_micros("event_timestamp").alias("t"))
    rows = rows.withColumn("chunk", F.floor(F.col("t") / (chunk_seconds * 1_000_000)))
    ordered_at = F.when(F.col("event_type") == ORDER, F.col("t"))
    gap = gap_seconds * 1_000_000
    in_order = Window.partitionBy("uid", "chunk").orderBy("t", "event_type")
    # Null for the first row of an hour, which depends on the hours before.
    opens = F.col("t") - F.lag("t").over(in_order) > gap
    rows = rows.select("*", opens.alias("opens"), F.row_number().over(in_order).alias("place"))

    hours = rows.groupBy("uid", "chunk").agg(
        F.min("t").alias("first"),
        F.max(F.struct("t", "event_type")).alias("last"),
        F.max(F.when(F.col("opens"), F.col("t"))).alias("opened"),
        F.max(ordered_at).alias("ordered"),
    )
    by_hour = Window.partitionBy("uid").orderBy("chunk")
    hours = hours.withColumn("before", F.lag("last").over(by_hour))
    hours = hours.withColumn("first_opens", F.coalesce(F.col("first") - F.col("before.t") > gap, F.lit(True)))
    opened = F.coalesce("opened", F.when(F.col("first_opens"), F.col("first")))
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "uid",
        "chunk",
        "first_opens",
        F.col("before.event_type").alias("type_before"),
        F.last(opened, ignorenulls=True).over(earlier).alias("opened_before"),
        F.max("ordered").over(earlier).alias("ordered_before"),
    )
    in_order = Window.partitionBy("uid", "chunk").orderBy("place")  # equal rows stay as they were
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    above = in_order.rowsBetween(Window.unboundedPreceding, -1)
    steps = rows.join(hours, ["uid", "chunk"]).withColumn("is_first", F.col("place") == 1)
    steps = steps.withColumn("opens", F.coalesce("opens", "first_opens"))
    steps = steps.select(
        "uid",
        "event_type",
        "opens",
        F.when(F.col("is_first"), F.col("type_before")).otherwise(F.lag("event_type").over(in_order)).alias("previous"),
        F.coalesce(F.last(F.when(F.col("opens"), F.col("t")), ignorenulls=True).over(so_far), "opened_before").alias(
            "session_start"
        ),
        F.coalesce(F.max(ordered_at).over(above), "ordered_before").alias("ordered"),
    )
    return steps.where("ordered is null or ordered < session_start").drop("ordered")


def order_path_chances(
    events: DataFrame, orders: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 3_600
) -> DataFrame:
    """How much each kind of step adds to the chance of an order (an absorbing Markov chain).

    chance: how likely a session is to reach an order when each next step depends on the last one
    only. chance_without: the same if this kind of step ended the visit. sessions: those with such
    a step before their first order.

    Spark counts the moves between event types. Only these counts, one for each pair of types,
    reach the driver, which solves the linear system.
    """
    spark = events.sparkSession
    shared_dir(spark)
    steps = steps_to_order(events, orders, gap_seconds, chunk_seconds).checkpoint()
    moves = steps.groupBy("opens", "previous", "event_type").agg(F.count("*").alias("n")).collect()
    types = sorted({m["event_type"] for m in moves} - {ORDER}, key=lambda t: (t is not None, t or ""))
    if not types:
        return spark.createDataFrame([], ORDER_PATHS)
    place = {t: i for i, t in enumerate(types, 1)}  # 0 is the start
    count = np.zeros((len(types) + 1, len(types) + 1))
    ordered = np.zeros(len(types) + 1)
    for m in moves:
        source = 0 if m["opens"] else place[m["previous"]]
        if m["event_type"] == ORDER:
            ordered[source] += m["n"]
        else:
            count[source, place[m["event_type"]]] += m["n"]
    visits = count.sum(axis=0)
    visits[0] = count[0].sum() + ordered[0]
    # How often each state is expected after each other, and from there the chance of an order.
    expected = np.linalg.inv(np.eye(len(visits)) - count / visits[:, None])
    chance = expected @ (ordered / visits)
    lost = expected[0] / np.diag(expected) * chance

    sessions = steps.where(~F.col("event_type").eqNullSafe(ORDER)).groupBy("event_type")
    sessions = sessions.agg(F.count_distinct("uid", "session_start").alias("sessions"))
    without = [(t, float(chance[0]), float(np.clip(chance[0] - lost[i], 0, chance[0]))) for t, i in place.items()]
    chances = spark.createDataFrame(without, "type string, chance double, chance_without double")
    return sessions.join(F.broadcast(chances), F.col("event_type").eqNullSafe(F.col("type"))).drop("type")
