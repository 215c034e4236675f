"""The topic as a source and sink: Kafka options (no broker runs here) and
the file envelope round trip."""

from __future__ import annotations

import datetime as dt
import os

from menulytics import schemas
from menulytics.sources import topic


def test_kafka_source_starts_at_the_earliest_offset():
    opts = topic.kafka_source_options("broker:9092")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "menu_app_events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def test_kafka_source_parallelism_and_batch_bounds():
    opts = topic.kafka_source_options("b:1", topic="t", min_partitions=64, max_offsets_per_trigger=100_000)
    assert opts["subscribe"] == "t" and opts["minPartitions"] == "64" and opts["maxOffsetsPerTrigger"] == "100000"


def test_kafka_sink_is_unkeyed_to_the_topic():
    assert topic.kafka_sink_options("b:1") == {"kafka.bootstrap.servers": "b:1", "topic": "menu_app_events"}


def test_file_envelope_round_trip(spark, scratch_dir):
    # Made-up payloads for the test.
    values = spark.createDataFrame(
        [('{"event_type": "login"}', dt.datetime(2024, 5, 3, 19, 5, 7)), ("[1]", dt.datetime(2024, 5, 3, 19, 5, 8))],
        "value string, timestamp timestamp",
    )
    path = os.path.join(scratch_dir, "topic")
    topic.publish(topic.as_envelope(values), path)
    back = topic.read_topic_batch(spark, path)
    assert back.schema == schemas.TOPIC_RECORDS
    rows = sorted((bytes(r.value).decode(), r.key, r.topic) for r in back.collect())
    assert rows == [('[1]', None, "menu_app_events"), ('{"event_type": "login"}', None, "menu_app_events")]
