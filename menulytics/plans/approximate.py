"""Approximate metrics with bounded error, for very large tables.

Distinct counts use HyperLogLog sketches of 2^14 cells: exact for small
groups, and with a relative standard deviation under 1% for large ones, so a
5% error is more than five standard deviations away. Each group's sketch
takes a few kilobytes at most and is merged map-side. Quantiles use
Spark's Greenwald-Khanna summary (``percentile_approx``) whose rank error
is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.functions import utc_date
from menulytics.plans.users import activity, is_user

SKETCH_BITS = 14
"""Binary logarithm of the number of cells in a distinct-count sketch."""

QUANTILE_ACCURACY = 10_000
"""percentile_approx accuracy: rank error at most n / 10,000."""


def _distinct(value: Column, bits: int) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(bits))), F.lit(0))


def approx_distinct_buyers_by_menu(orders: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per non-null menu: exact orders and estimated distinct buyers."""
    buyer = F.when(is_user(F.col("uid")), F.col("uid"))
    return (
        orders.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("orders"), _distinct(buyer, bits).alias("approx_buyers"))
    )


def approx_price_quantiles(
    orders: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per non-null menu with prices: the count of prices and approximate
    p50, p90 and p99 (each a price from the group)."""
    priced = orders.where(F.col("description").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", list(quantiles), accuracy)
    agg = priced.groupBy("description").agg(F.count(F.lit(1)).alias("priced_orders"), q.alias("q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return agg.select(
        "description", "priced_orders", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def approx_daily_active_users(events: DataFrame, orders: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per UTC day: exact rows and estimated distinct users."""
    a = activity(events, orders).where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
    return a.groupBy(utc_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), _distinct(F.col("uid"), bits).alias("approx_users")
    )
