"""Sessionization: split each key's activity into runs separated by gaps.

A session is a maximal run of a key's rows, ordered by time, in which each
row comes at most ``gap`` after the one before; a longer gap starts a new
session, and equal times stay together.

The obvious plan, a window partitioned by key, sorts all of a key's rows in
one task, and one busy account can hold a large share of all rows. Instead:

1. Rows are cut into chunks of time (one hour by default) and sessions
   are built inside each (key, chunk) with a window: the work for a busy
   key is spread over its chunks, each holding one hour of its rows.
2. Only a chunk's first and last sessions can continue across a chunk
   boundary. Those boundary sessions (at most two per key and chunk) are
   ordered per key and merged when the gap between them is at most ``gap``.
   Interior sessions are final as they are.

The result equals the single-window definition exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    counters: dict[str, Column] | None = None,
    gap_seconds: int = 1800,
    chunk_seconds: int = 3_600,
) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``,
    ``events`` (rows) and one count per entry of ``counters`` (name ->
    boolean Column counted where true)."""
    counters = counters or {}
    gap_us = gap_seconds * 1_000_000
    chunk_us = chunk_seconds * 1_000_000
    rows = df.select(
        F.col(key).alias("_key"),
        F.unix_micros(F.col(ts)).alias("_t"),
        *[F.when(c, 1).otherwise(0).alias(name) for name, c in counters.items()],
    ).withColumn("_chunk", F.floor(F.col("_t") / chunk_us))

    # 1. Sessions inside each (key, chunk).
    w = Window.partitionBy("_key", "_chunk").orderBy("_t")
    prev = F.lag("_t").over(w)
    starts = rows.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > gap_us), 1).otherwise(0))
    starts = starts.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sums = [F.sum(name).alias(name) for name in counters]
    local = starts.groupBy("_key", "_chunk", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("events"), *sums
    )
    last_in_chunk = F.max("_local").over(Window.partitionBy("_key", "_chunk"))
    local = local.withColumn("_boundary", (F.col("_local") == 1) | (F.col("_local") == last_in_chunk))

    # 2. Merge boundary sessions across chunks.
    names = ["events", *counters]
    edge = local.where(F.col("_boundary"))
    kw = Window.partitionBy("_key").orderBy("_start")
    prev_end = F.lag("_end").over(kw)
    edge = edge.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap_us), 1).otherwise(0)
    ).withColumn("_gid", F.sum("_new").over(kw.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edge.groupBy("_key", "_gid").agg(
        F.min("_start").alias("_start"), F.max("_end").alias("_end"), *[F.sum(n).alias(n) for n in names]
    )
    interior = local.where(~F.col("_boundary")).select("_key", "_start", "_end", *names)
    sessions = merged.select("_key", "_start", "_end", *names).unionByName(interior)
    return sessions.select(
        F.col("_key").alias(key),
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        *[F.col(n).cast("bigint").alias(n) for n in names],
    )
