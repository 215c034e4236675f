"""Expected orders per hour, to plan kitchens, couriers and support staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = 7 * 24


def order_demand_forecast(orders: DataFrame, start: dt.date, weeks: int = 8) -> DataFrame:
    """One row for each of the 168 hours from ``start`` (midnight UTC): the
    expected orders and those that came.

    An hour is expected to have the mean of the same hours of the ``weeks``
    before ``start``, or of those since the first order if that is later.
    """
    first = int(dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc).timestamp())
    hour = F.floor((F.unix_micros("event_timestamp") / 1_000_000 - first) / 3600)
    hours = orders.select(hour.alias("hour")).where(f"hour >= {-weeks * HOURS} and hour < {HOURS}")
    slots = hours.groupBy(F.pmod("hour", F.lit(HOURS)).alias("slot")).agg(
        F.count_if(F.col("hour") < 0).alias("past"),
        F.count_if(F.col("hour") >= 0).alias("orders"),
        F.min(F.when(F.col("hour") < 0, F.col("hour"))).alias("oldest"),
    )
    every = orders.sparkSession.range(HOURS).withColumnRenamed("id", "slot").join(slots, "slot", "left")
    # At most 168 rows.
    seen = F.ceil(-F.min("oldest").over(Window.partitionBy()) / HOURS)
    return every.select(
        F.timestamp_seconds(F.col("slot") * 3600 + first).alias("hour_start"),
        F.coalesce(F.col("past") / seen, F.lit(0.0)).alias("expected_orders"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
    )
