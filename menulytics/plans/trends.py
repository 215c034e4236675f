"""How orders develop: when their level changed, and how soon new users place a first one."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.plans.users import time_to_first_order

_HOUR_US = 3_600_000_000
_WEEK_HOURS = 168


def best_periods(orders: np.ndarray, expected: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series into periods: the first place of each.

    The cuts give the greatest sum of n * ln(n / e) - penalty over the periods, where n and e are a
    period's orders and expected orders; of equal sums that with the fewest periods.

    A start that falls behind the best cuts up to some place can't catch up later, since cutting a
    period in two never lowers n * ln(n / e). So it is dropped, and few starts stay open.
    """
    n_before = np.concatenate([[0], np.cumsum(orders)]).astype(float)
    e_before = np.concatenate([[0.0], np.cumsum(expected)])
    best = np.zeros(len(orders) + 1)
    periods = np.zeros(len(orders) + 1, int)
    cut = np.zeros(len(orders) + 1, int)
    starts = np.array([0])
    for end in range(1, len(orders) + 1):
        n = n_before[end] - n_before[starts]
        e = e_before[end] - e_before[starts]
        fit = best[starts] + n * np.log(np.where(n > 0, n, e) / e)
        equal = starts[fit >= fit.max() - 1e-9]
        chosen = equal[np.argmin(periods[equal])]
        best[end], periods[end], cut[end] = fit.max() - penalty, periods[chosen] + 1, chosen
        starts = np.append(starts[fit >= best[end] - 1e-9], end)
    found = [len(orders)]
    while found[-1] > 0:
        found.append(int(cut[found[-1]]))
    return found[:0:-1]


def order_level_shifts(orders: DataFrame, strictness: float = 3.0) -> DataFrame:
    """Periods in which orders kept one level apart from the weekly rhythm, such as an outage or a
    lasting jump: start, end, orders, and the orders that the weekly rhythm alone would give.

    An hour's expectation is the mean of all hours of the same weekday and time. Each further
    period has to improve the fit by ``strictness`` times the logarithm of the number of hours.

    Orders are first counted by hour. One task then cuts the series, which has a row for each hour
    however many orders there are: 8,800 a year.
    """
    hour = F.floor(F.unix_micros("event_timestamp") / _HOUR_US)
    hourly = orders.where("event_timestamp is not null").groupBy(hour.alias("hour")).agg(F.count("*").alias("n"))

    def cut(found: pd.DataFrame) -> pd.DataFrame:
        first = found["hour"].min()
        n = np.bincount(found["hour"] - first, found["n"]).astype(np.int64)
        slot = np.arange(len(n)) % _WEEK_HOURS
        expected = (np.bincount(slot, n) / np.bincount(slot))[slot]
        kept = np.flatnonzero(expected > 0)
        starts = best_periods(n[kept], expected[kept], strictness * np.log(len(kept)))
        ends = [*starts[1:], len(kept)]
        return pd.DataFrame(
            {
                "first": kept[starts] + first,
                "last": kept[np.array(ends) - 1] + first,
                "orders": np.add.reduceat(n[kept], starts),
                "expected_orders": np.add.reduceat(expected[kept], starts),
            }
        )

    periods = hourly.groupBy().applyInPandas(cut, "first long, last long, orders long, expected_orders double")
    return periods.select(
        F.timestamp_micros(F.col("first") * _HOUR_US).alias("period_start"),
        F.timestamp_micros((F.col("last") + 1) * _HOUR_US).alias("period_end"),
        "orders",
        "expected_orders",
    )


def signup_order_curve(events: DataFrame, orders: DataFrame) -> DataFrame:
    """The share of new users that has ordered within n days of signing up.

    Users without an order count only for the days up to the end of the data (Kaplan-Meier), so
    those who signed up lately don't lower the share. After the join that finds first orders,
    everything is counted by day.
    """
    times = events.select("event_timestamp").union(orders.select("event_timestamp"))
    end = times.agg(F.max("event_timestamp").alias("end"))
    until = F.coalesce("first_order_at", "end")
    days = F.floor((F.unix_micros(until) - F.unix_micros("registered_at")) / (24 * _HOUR_US)).cast("int")
    users = time_to_first_order(events, orders).crossJoin(end)  # one row
    by_day = users.groupBy(days.alias("days")).agg(F.count("*").alias("n"), F.count("first_order_at").alias("ordered"))
    by_days = Window.orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    left = by_day.withColumn("at_risk", at_risk).where("ordered > 0")
    share = 1 - F.product(1 - F.col("ordered") / F.col("at_risk")).over(by_days)
    return left.select("days", "at_risk", "ordered", share.alias("ordered_share"))


SIGNUP_ORDER_CURVE_SQL = """
WITH s AS (SELECT uid, min(event_timestamp) AS registered_at FROM app_events
           WHERE event_type = 'new_user' AND uid IS NOT NULL AND uid <> 'na' AND event_timestamp IS NOT NULL GROUP BY uid),
f AS (SELECT s.uid, s.registered_at, min(o.event_timestamp) AS first_order_at FROM s LEFT JOIN app_orders o
        ON o.uid = s.uid AND o.event_timestamp >= s.registered_at GROUP BY ALL),
e AS (SELECT max(t) AS t FROM (SELECT event_timestamp AS t FROM app_events UNION ALL SELECT event_timestamp FROM app_orders)),
d AS (SELECT CAST((epoch_us(coalesce(first_order_at, e.t)) - epoch_us(registered_at)) // 86400000000 AS INT) AS days,
        first_order_at IS NOT NULL AS has_ordered FROM f, e),
g AS (SELECT days, count(*) FILTER (WHERE has_ordered) AS ordered, (SELECT count(*) FROM d l WHERE l.days >= d.days) AS at_risk
      FROM d GROUP BY days)
SELECT days, at_risk, ordered, 1 - (SELECT product(1 - h.ordered / h.at_risk) FROM g h WHERE h.days <= g.days) AS ordered_share
FROM g WHERE ordered > 0
"""
