"""Topic audits and record deduplication against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from menulytics import jobs
from menulytics.plans import quality
from tests.oracle import assert_same

CASES = [
    (jobs.quarantine_bad_records, quality.QUARANTINE_BAD_RECORDS_SQL, ["partition", "offset", "timestamp", "raw_value", "reason"]),
    (jobs.dedupe_replayed_records, quality.DEDUPE_REPLAYED_RECORDS_SQL, ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]),
    (jobs.retry_duplicates, quality.RETRY_DUPLICATES_SQL, ["partition", "offset", "original_partition", "original_offset"]),
    (jobs.ingest_reconciliation, quality.INGEST_RECONCILIATION_SQL, ["partition", "records", "to_orders", "to_events", "rejected", "min_offset", "max_offset"]),
    (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL, ["event_type", "bucket", "cnt"]),
    (jobs.event_time_quality, quality.EVENT_TIME_QUALITY_SQL, ["event_type", "records", "missing_time", "bad_time", "offset_time", "plain_time"]),
    (jobs.uid_quality, quality.UID_QUALITY_SQL, ["table_name", "uid_class", "cnt"]),
    (jobs.events_by_client, quality.EVENTS_BY_CLIENT_SQL, ["host", "user_agent", "cnt", "users"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, which, job, sql, columns):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql, columns)


def test_replay_dedupe_keeps_one_row_per_position(spark, odd):
    """Records without an offset have no position to repeat and all stay."""
    from menulytics.operators.records import dedupe_replayed_records

    records = jobs._records(spark, odd)
    unplaced = records.limit(4).withColumn("offset", F.lit(None).cast("long"))
    kept = dedupe_replayed_records(records.unionByName(unplaced))
    assert kept.count() == records.select("topic", "partition", "offset").distinct().count() + 4
