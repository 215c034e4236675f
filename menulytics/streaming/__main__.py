"""Keep the landed tables up to date from the event topic.

    python -m menulytics.streaming TOPIC CHECKPOINTS [--broker HOST:PORT]
        [--orders PATH] [--events PATH] [--quarantine PATH]
        [--trigger "10 seconds" | --once]

TOPIC is a folder of record files or, with --broker, the name of a Kafka
topic. Tables without a path of their own go under CHECKPOINTS, beside the
saved progress; starting again with the same CHECKPOINTS continues from there.
The command runs until it is stopped, or with --once to the end of the topic.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from menulytics.sources.topic import kafka_source_options, read_topic_stream
from menulytics.streaming.ingest import BOUNDED_TRIGGER, IngestLayout, await_all, ingest_all


def start(spark: SparkSession, argv: list[str] | None = None) -> list[StreamingQuery]:
    """Start the ingest that the arguments describe."""
    parser = argparse.ArgumentParser(prog="python -m menulytics.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("topic")
    parser.add_argument("checkpoints")
    parser.add_argument("--broker")
    parser.add_argument("--orders")
    parser.add_argument("--events")
    parser.add_argument("--quarantine")
    parser.add_argument("--trigger", default="10 seconds")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    if args.broker:
        records = read_topic_stream(spark, fmt="kafka", **kafka_source_options(args.broker, args.topic))
    else:
        records = read_topic_stream(spark, args.topic)
    layout = IngestLayout(args.checkpoints, args.orders, args.events, args.quarantine)
    return ingest_all(records, layout, BOUNDED_TRIGGER if args.once else {"processingTime": args.trigger})


def main() -> None:
    spark = SparkSession.builder.appName("menulytics-ingest").getOrCreate()
    await_all(start(spark))


if __name__ == "__main__":
    main()
