"""Table maintenance: compaction and partitioning by event date.

A streaming ingest writes one set of small files per micro-batch. Both
rewrites here write a new folder from the old one and never touch the old
files; readers move to the new folder in one step by re-pointing the
catalog table (``ALTER TABLE ... SET LOCATION``), after which the old
folder can be removed by whoever owns it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.functions import utc_date
from menulytics.session import data_file_count, total_bytes

TARGET_FILE_BYTES = 128 * 1024 * 1024
"""Size aimed at for each rewritten file."""


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    schema=None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, int]:
    """Rewrite the Parquet table at ``source`` into ``target`` as about
    size / ``target_file_bytes`` files, rows and schema unchanged.

    ``coalesce`` merges the scan's partitions without a shuffle; the scan
    already packs many small files into each partition.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(source)
    files = max(1, math.ceil(total_bytes(spark, source) / target_file_bytes))
    df.coalesce(files).write.mode("errorifexists").parquet(target)
    return {"files_before": data_file_count(spark, source), "files_after": data_file_count(spark, target)}


def switch_location(spark: SparkSession, table: str, location: str) -> None:
    """Point catalog table ``table`` at ``location`` in one metadata step."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def belongs_to(uid: Column, uids: list[str]) -> Column:
    """True when ``uid`` is one of ``uids``, whatever its case and the spaces around it."""
    return F.coalesce(F.upper(F.trim(uid)).isin([u.strip().upper() for u in uids]), F.lit(False))


def erase_users(df: DataFrame, uids: list[str], target: str) -> None:
    """Write ``df`` without the rows of the given users to the new folder ``target``."""
    df.where(~belongs_to(F.col("uid"), uids)).write.mode("errorifexists").parquet(target)


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_timestamp`` (null stays null)."""
    return df.withColumn("event_date", utc_date("event_timestamp"))


def partition_by_date(df: DataFrame, target: str, partitions: int | None = None) -> None:
    """Write ``df`` under ``target`` partitioned by UTC event date; rows
    with a null time go to the null-date partition.

    Rows are range-partitioned on (event_date, kafka_timestamp) first, so
    each task writes a few neighbouring dates and a very busy date is split
    over several tasks instead of one.
    """
    dated = with_event_date(df)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        dated.repartitionByRange(n, F.col("event_date").asc_nulls_first(), F.col("kafka_timestamp"))
        .write.mode("errorifexists")
        .partitionBy("event_date")
        .parquet(target)
    )


# DuckDB reference for the rewrites: rows per table and UTC date, and rows
# per table (a rewrite keeps every row).
PARTITION_LANDED_BY_DATE_SQL = """
SELECT 'app_events' AS table_name, CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS cnt FROM app_events GROUP BY ALL
UNION ALL
SELECT 'app_orders', CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE), count(*) FROM app_orders GROUP BY ALL
"""

COMPACT_LANDED_TABLES_SQL = """
SELECT 'app_events' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM app_events
UNION ALL
SELECT 'app_orders', count(*), count(*) FROM app_orders
"""

ERASE_USER_DATA_SQL = """
WITH a AS (SELECT 'app_events' AS table_name, uid FROM app_events UNION ALL SELECT 'app_orders', uid FROM app_orders)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE upper(trim(uid)) = 'A00317') AS rows_erased,
  count(*) FILTER (WHERE upper(trim(uid)) IS DISTINCT FROM 'A00317') AS rows_after
FROM a GROUP BY table_name
"""
