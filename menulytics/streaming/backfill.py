"""Bounded backfill: ingest all available topic records once, appending to
tables that already hold landed rows.

The rows go to plain Parquet folders, either those of an earlier run or new
ones that readers add to them. A file sink is not used, since its commit log
would hide files that were there before. Instead a stream with an ``availableNow`` trigger hands each
micro-batch to ``publish_batch``, which appends it exactly once per batch
id. The stream's checkpoint records the processed source offsets, so a later
run on the same checkpoint appends only new records and a second run with no
new records appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from menulytics.operators.routing import classify_records
from menulytics.plans.quality import ROUTED_CTE
from menulytics.streaming.commit import publish_batch
from menulytics.streaming.ingest import BOUNDED_TRIGGER, TARGET_COLUMNS, unified_columns


def backfill(
    records: DataFrame,
    events_path: str,
    orders_path: str,
    quarantine_path: str,
    checkpoint: str,
    tag: str = "backfill",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the backfill stream; it stops by itself once all records
    available at start have been processed."""
    paths = {"orders": orders_path, "events": events_path, "rejected": quarantine_path}

    def land(batch: DataFrame, batch_id: int) -> None:
        # Typed rows only: each payload is parsed and kept once.
        rows = classify_records(batch).select(*unified_columns()).persist()
        try:
            for target, path in paths.items():
                landed = rows.where(F.col("target") == target).select(*TARGET_COLUMNS[target])
                publish_batch(landed, path, batch_id, tag)
        finally:
            rows.unpersist()

    return (
        records.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or BOUNDED_TRIGGER))
        .start()
    )


# DuckDB reference: landed rows and the rows that the topic adds to them.
BACKFILL_INGEST_SQL = "WITH " + ROUTED_CTE + """
SELECT 'app_events' AS table_name,
  (SELECT count(*) FROM app_events) + (SELECT count(*) FROM routed WHERE target = 'events') AS cnt
UNION ALL
SELECT 'app_orders', (SELECT count(*) FROM app_orders) + (SELECT count(*) FROM routed WHERE target = 'orders')
"""
