"""What users do after searching, told while the topic streams in.

``search_alerts`` finds users who search again and again without ordering, ``order_sources`` the
search behind each order. Both need the records in order of arrival, which micro-batches don't
keep: a record may come a little late. So ``follow_up`` holds records back until nothing earlier
can still arrive, and hands them on together with what has to be remembered of the past. That is
a few searches or counts per user, stored as one version per micro-batch. A batch that runs again
after a failure reads the same versions and writes the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from menulytics.functions.payload import json_text
from menulytics.operators.routing import classify_records, select_rows
from menulytics.plans.users import SEARCH, is_user
from menulytics.streaming.commit import VersionedTable, write_batch
from menulytics.streaming.ingest import DEFAULT_TRIGGER
from menulytics.streaming.live import RecentRecords

STEPS = "partition int, offset bigint, timestamp timestamp, uid string, is_order boolean, menu string"
ALERTS = "partition int, offset bigint, uid string, alert_time timestamp, menu string"
PENDING_SEARCHES = "uid string, searches bigint"
SOURCES = (
    "partition int, offset bigint, uid string, menu string, search_partition int, search_offset bigint, searched_for string"
)

Step = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, DataFrame]]

_ARRIVAL = ["timestamp", "partition", "offset"]


def searches_and_orders(records: DataFrame) -> DataFrame:
    """The menu searches of users, and all orders, as they were recorded."""
    text = F.col("raw_event")
    uid = json_text(F.col("payload"), "uid", text)
    is_order = F.col("target") == "orders"
    searched = (F.col("target") == "events") & (F.col("event_type") == SEARCH) & F.coalesce(is_user(uid), F.lit(False))
    return select_rows(
        classify_records(records),
        is_order | searched,
        [
            F.col("partition"),
            F.col("offset"),
            F.col("timestamp"),
            uid.alias("uid"),
            is_order.alias("is_order"),
            json_text(F.col("payload"), "description", text).alias("menu"),
        ],
    )


def search_alerts(steps: DataFrame, pending: DataFrame, until: int = 0, searches: int = 3) -> tuple[DataFrame, DataFrame]:
    """Each search that is a user's third (``searches``) since their last order or alert, and how many
    searches every user has pending afterwards. pending: the same from before these steps.

    A user's steps are split by hour, and each hour's count starts from what small rows per hour
    add up to, so no task sorts all steps of a busy account.
    """
    steps = steps.where(is_user(F.col("uid"))).withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600))
    in_hour = Window.partitionBy("uid", "hour").orderBy(*_ARRIVAL)
    steps = steps.withColumn("orders", F.count_if("is_order").over(in_hour))
    since_order = Window.partitionBy("uid", "hour", "orders").orderBy(*_ARRIVAL)
    steps = steps.withColumn("searches", F.count_if(~F.col("is_order")).over(since_order))

    hours = steps.groupBy("uid", "hour").agg(
        F.max(F.struct("orders", "searches")).alias("last"), (F.max("orders") > 0).alias("restarts")
    )
    hours = hours.select("uid", "hour", F.col("last.searches").alias("searches"), "restarts")
    start = F.lit(-(2**62)).alias("hour")
    hours = hours.unionByName(pending.select("uid", start, "searches", F.lit(True).alias("restarts")))
    by_hour = Window.partitionBy("uid").orderBy("hour")
    hours = hours.withColumn("run", F.count_if("restarts").over(by_hour))
    hours = hours.withColumn("after", F.sum("searches").over(Window.partitionBy("uid", "run").orderBy("hour")))
    hours = hours.withColumn("before", F.coalesce(F.lag("after").over(by_hour), F.lit(0)))

    counted = steps.join(hours.select("uid", "hour", "before"), ["uid", "hour"])
    number = F.col("searches") + F.when(F.col("orders") == 0, F.col("before")).otherwise(0)
    alerts = counted.where(~F.col("is_order") & (number % searches == 0))
    left = hours.groupBy("uid").agg((F.max_by("after", "hour") % searches).alias("searches")).where("searches > 0")
    return alerts.select("partition", "offset", "uid", F.col("timestamp").alias("alert_time"), "menu"), left


def order_sources(steps: DataFrame, recent: DataFrame, until: int = 0, within_seconds: int = 1800) -> tuple[DataFrame, DataFrame]:
    """Every order with its user's latest search of the ``within_seconds`` before it, and the searches that
    orders after ``until`` (microseconds) can still follow. recent: such searches from before.

    Steps are split by periods of that length. Each search also counts in the next period, so its
    orders are never apart from it, and no pairs of searches and orders are built.
    """
    reach = within_seconds * 1_000_000
    period = F.floor(F.unix_micros("timestamp") / reach)
    searches = steps.where(~F.col("is_order")).unionByName(recent)
    orders = steps.where("is_order")
    known = F.coalesce(is_user(F.col("uid")), F.lit(False))
    keyed = searches.unionByName(orders.where(known)).withColumn("period", period)
    keyed = keyed.unionByName(searches.withColumn("period", period + 1))
    search = F.when(~F.col("is_order"), F.struct(*_ARRIVAL, "menu"))
    latest = F.last(search, ignorenulls=True).over(Window.partitionBy("uid", "period").orderBy(*_ARRIVAL))
    found = keyed.withColumn("source", latest).where("is_order")
    near = F.unix_micros("timestamp") - F.unix_micros("source.timestamp") <= reach
    found = found.withColumn("source", F.when(near, F.col("source"))).select(
        "partition",
        "offset",
        "uid",
        "menu",
        F.col("source.partition").alias("search_partition"),
        F.col("source.offset").alias("search_offset"),
        F.col("source.menu").alias("searched_for"),
    )
    unknown = orders.where(~known).select("partition", "offset", "uid", "menu")
    return found.unionByName(unknown, allowMissingColumns=True), searches.where(F.unix_micros("timestamp") >= until - reach)


class FollowUp:
    """A stream's results under ``root``, and what it has to remember between micro-batches.

    step: ``search_alerts``, ``order_sources`` or alike; remembered: the columns of what it passes on.
    """

    def __init__(self, root: str, step: Step, remembered: str, lateness_seconds: int = 600):
        self.results = f"{root}/results"
        self._step = step
        self._remembered = remembered
        self._lateness_us = lateness_seconds * 1_000_000
        self._past = VersionedTable(f"{root}/_past")
        self._waiting = VersionedTable(f"{root}/_waiting")
        self._recent = RecentRecords(f"{root}/_recent_records", lateness_seconds=lateness_seconds)

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Follow the topic, without re-deliveries and retries; each result is written once."""
        return (
            records.writeStream.foreachBatch(self._land)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        kept, seen = self._recent.split(batch, batch_id)
        steps = searches_and_orders(kept).unionByName(self._waiting.read_before(spark, batch_id, STEPS)).persist()
        try:
            until = (self._recent.remember(seen, batch_id) or 0) - self._lateness_us
            is_due = F.unix_micros("timestamp") < until
            past = self._past.read_before(spark, batch_id, self._remembered)
            results, past = self._step(steps.where(is_due), past, until)
            write_batch(results, self.results, batch_id)
            self._past.write(past, batch_id)
            self._waiting.write(steps.where(~is_due), batch_id)
        finally:
            steps.unpersist()
            batch.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Write the results of records still held back, when no more are expected for now.

        They take the place of the next micro-batch. If the stream goes on, that batch handles the
        same records again, together with new ones, and writes over them.
        """
        last = self._waiting.latest(spark)
        if last is not None:
            waiting = self._waiting.read_version(spark, last, STEPS)
            results, _ = self._step(waiting, self._past.read_version(spark, last, self._remembered), 0)
            write_batch(results, self.results, last + 1)
