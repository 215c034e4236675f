"""Distinct users of any range of dates, from one small stored summary per date.

A date's summary is a HyperLogLog sketch of its users. Sketches of several dates merge into one
that counts a user once, so weekly, monthly or any other active users are told without reading the
landed tables again. Adding the same rows twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.functions import utc_date
from menulytics.plans.users import activity, is_user
from menulytics.session import list_names

SUMMARIES = "users binary, event_date date"

#: 2^14 cells: a standard error of about 1%, in 16 KB for each date.
_CELLS = 14


def summarize_days(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One sketch of the distinct users per UTC date: users, event_date."""
    rows = activity(events, orders).where(is_user(F.col("uid")) & F.col("event_timestamp").isNotNull())
    return rows.groupBy(utc_date("event_timestamp").alias("event_date")).agg(
        F.hll_sketch_agg("uid", _CELLS).alias("users")
    ).select("users", "event_date")


def add_rows(spark: SparkSession, path: str, events: DataFrame, orders: DataFrame) -> None:
    """Add landed rows to the summaries stored under ``path``. Only the folders of dates that the rows
    have are written."""
    new = summarize_days(events, orders)
    if list_names(spark, path):
        stored = read_summaries(spark, path)
        touched = stored.join(new.select("event_date"), "event_date", "left_semi").select("users", "event_date")
        new = new.union(touched).groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))
    # One file for each date.
    new = new.select("users", "event_date").repartition("event_date")
    new.write.partitionBy("event_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def distinct_users(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """The estimated number of distinct users from ``first`` to ``last``, both included."""
    chosen = summaries.where(F.col("event_date").between(first, last))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0


def trailing_users(summaries: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For every date present, the estimated distinct users of the last so many dates: event_date and
    users_<n>d for each length."""
    reach = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1)))
    counted = summaries.select("users", "event_date", reach.alias("age"))
    counted = counted.select("users", "age", F.date_add("event_date", F.col("age")).alias("event_date"))

    def users(length: int):
        merged = F.hll_union_agg(F.when(F.col("age") < length, F.col("users")))
        return F.hll_sketch_estimate(merged).alias(f"users_{length}d")

    present = F.count_if(F.col("age") == 0).alias("present")
    trailing = counted.groupBy("event_date").agg(present, *[users(n) for n in lengths])
    return trailing.where("present > 0").drop("present")
