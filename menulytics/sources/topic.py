"""The event topic as a source and a sink.

In production the topic is Kafka (``format="kafka"``); the records then have
the Kafka source schema. Without a broker, the same envelope (``value``
binary, ``timestamp``, and the other Kafka columns) is read from or written
to Parquet files, which is how the tables here are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from menulytics import schemas


def kafka_source_options(
    bootstrap: str,
    topic: str = schemas.TOPIC,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options for reading the topic from Kafka, from the earliest offset.

    A new query (no checkpoint) starts at the earliest offset so records
    published before the ingest started are not missed; with a checkpoint,
    Spark resumes from the saved offsets and ignores this option.
    ``min_partitions`` splits each micro-batch's offset ranges over at least
    that many tasks (a topic with few partitions would otherwise be parsed
    by few cores) and ``max_offsets_per_trigger`` bounds a micro-batch, e.g.
    for a backfill of a long backlog.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra)
    return opts


def kafka_sink_options(bootstrap: str, topic: str = schemas.TOPIC, **extra: str) -> dict[str, str]:
    """Options for publishing records to the topic on Kafka."""
    opts = {"kafka.bootstrap.servers": bootstrap, "topic": topic}
    opts.update(extra)
    return opts


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to the topic as an unbounded table.

    ``fmt="kafka"`` takes Kafka options (see ``kafka_source_options``).
    For a file source, ``path`` is a folder of envelope files; ``file_glob``
    limits which file names are read.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(schemas.TOPIC_RECORDS)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path is not None else reader.load()


def read_topic_batch(
    spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read all records available in the topic as a bounded DataFrame."""
    reader = spark.read.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(schemas.TOPIC_RECORDS)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path is not None else reader.load()


def publish(records: DataFrame, path: str | None = None, fmt: str = "parquet", **options: str) -> None:
    """Publish a bounded DataFrame of records (``value`` binary or string,
    optional ``key``, ``timestamp``) to the topic, unkeyed unless a key
    column is given."""
    writer = records.write.format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def publish_stream(
    records: DataFrame,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    trigger: dict | None = None,
    **options: str,
) -> StreamingQuery:
    """Publish a streaming DataFrame of records to the topic."""
    writer = records.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    if path is not None:
        writer = writer.option("path", path)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def as_envelope(values: DataFrame, timestamp_col: str = "timestamp", keep: list[str] | None = None) -> DataFrame:
    """Shape (value, timestamp) rows as full topic records for a file topic:
    unkeyed, one partition, create-time timestamps. Offsets are not
    assigned here; a file topic has none. ``keep`` names columns to carry
    beside the envelope, which readers of the topic ignore."""
    return values.select(
        F.lit(schemas.TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col(timestamp_col).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *(keep or []),
    )
