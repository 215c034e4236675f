"""Duplicate topic records: broker re-deliveries and producer retries.

A *re-delivery* repeats a record exactly (same topic, partition and offset);
it is the same record and is removed. A *producer retry* sends the same
payload again at a new offset a moment later; it is a distinct record, which
``find_retries`` identifies without removing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]


def dedupe_replayed_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset). Rows sharing that key are
    identical, so any one stands for them. Records with the same payload at
    different offsets all stay, and so do records without an offset, which
    have no position that a copy could repeat."""
    unplaced = F.when(F.col("offset").isNull(), F.monotonically_increasing_id())
    return records.withColumn("unplaced", unplaced).dropDuplicates([*RECORD_KEY, "unplaced"]).drop("unplaced")


def record_digests(records: DataFrame) -> DataFrame:
    """Records with a non-empty payload, one per position, reduced to what
    retry detection needs: position, time in microseconds, SHA-256 digest
    and byte length of the payload. Copies of a position are identical, so
    the small projection is deduplicated instead of the full records."""
    return (
        records.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .select(
            *RECORD_KEY,
            F.unix_micros("timestamp").alias("ts"),
            F.sha2(F.col("value"), 256).alias("digest"),
            F.length("value").alias("size"),
        )
        .dropDuplicates(RECORD_KEY)
        .drop("topic")
    )


def find_retries(
    records: DataFrame, within_seconds: int = 10, bucket_seconds: int = 60
) -> DataFrame:
    """Records whose exact payload was sent earlier, at most
    ``within_seconds`` before, at another position.

    Records are ordered by (timestamp, partition, offset). For each retry the
    result names the earliest such earlier record as the original.
    """
    return retries_among(record_digests(records), within_seconds, bucket_seconds)


def retries_among(digests: DataFrame, within_seconds: int = 10, bucket_seconds: int = 60) -> DataFrame:
    """Retries among rows of (partition, offset, ts, digest, size), as in
    ``find_retries``.

    Plan: rows are keyed by the payload's digest and length (so the shuffle
    carries 40 bytes, not the payload) and by a time bucket of
    ``bucket_seconds``. A row close to the end of its bucket is also copied
    into the next bucket as a candidate original, so no pair within the
    window is split. Each row also asks, as a probe ``within_seconds``
    earlier, for the first row from there on: with the latest rows first,
    that is a running minimum, so a payload's rows are passed over once. Even a payload repeated millions of times is spread over its
    one-minute buckets rather than sorted in one task; the copies into the
    next bucket add one sixth of the (small) shuffled rows.
    """
    if bucket_seconds <= within_seconds:
        raise ValueError("bucket_seconds must exceed within_seconds")
    window_us = within_seconds * 1_000_000
    bucket_us = bucket_seconds * 1_000_000
    base = digests.select("partition", "offset", "ts", "digest", "size").withColumn(
        "bucket", F.floor(F.col("ts") / bucket_us)
    )
    native = base.withColumn("native", F.lit(True))
    spill = base.where(F.col("ts") >= (F.col("bucket") + 1) * bucket_us - window_us).select(
        "partition",
        "offset",
        "ts",
        "digest",
        "size",
        (F.col("bucket") + 1).alias("bucket"),
        F.lit(False).alias("native"),
    )
    sent = native.unionByName(spill).withColumn("probe", F.lit(False)).withColumn("at", F.col("ts"))
    probes = native.withColumn("probe", F.lit(True)).withColumn("at", F.col("ts") - window_us)
    w = (
        Window.partitionBy("digest", "size", "bucket")
        .orderBy(F.desc("at"), "probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.struct("ts", "partition", "offset")
    first = F.min(F.when(~F.col("probe"), position)).over(w)
    marked = sent.unionByName(probes).withColumn("first", first)
    return marked.where(F.col("probe") & (position != F.col("first"))).select(
        "partition",
        "offset",
        F.col("first.partition").alias("original_partition"),
        F.col("first.offset").alias("original_offset"),
    )
