"""Exactly-once writes from ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input. These helpers make writes keyed by the
batch id, so a replay changes nothing:

* ``write_batch`` writes a batch to a folder of its own, which a replay
  simply writes again. Use it for tables that hold nothing else.
* ``publish_batch`` appends one batch to a plain Parquet folder, which may
  hold other files. The batch
  is first written to a hidden staging folder; once that write has committed
  (``_SUCCESS``), its files are moved into the table under names that carry
  the batch id, and a marker records the batch as published. A replay skips
  a published batch and resumes an interrupted move without writing the
  staged files again.
* ``VersionedTable`` keeps a small result table (a running aggregate or a
  merged daily summary) as one immutable version per batch. Readers take the
  newest committed version, so they never see a half-written table. A run
  keeps the last few versions that it wrote and removes those before them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from menulytics.session import fs_path, list_names, path_exists

STAGING = "_staging"
PUBLISHED = "_published"
VERSIONS = "_versions"


def _mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = fs_path(spark, path)
    fs.mkdirs(p)


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = fs_path(spark, path)
    fs.create(p, True).close()


def write_batch(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Write ``batch`` as the partition ``batch_id`` of the table at ``table_path``."""
    batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def publish_batch(batch: DataFrame, table_path: str, batch_id: int, tag: str) -> None:
    """Append ``batch`` to the Parquet folder ``table_path`` exactly once
    per (``tag``, ``batch_id``)."""
    spark = batch.sparkSession
    name = f"{tag}-{batch_id:012d}"
    marker = f"{table_path}/{PUBLISHED}/{name}"
    if path_exists(spark, marker):
        return
    staging = f"{table_path}/{STAGING}/{name}"
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        batch.write.mode("overwrite").parquet(staging)
    fs, _ = fs_path(spark, table_path)
    jvm = spark.sparkContext._jvm
    for f in list_names(spark, staging):
        if f.startswith(("_", ".")):
            continue
        target = jvm.org.apache.hadoop.fs.Path(f"{table_path}/{name}-{f}")
        if not fs.exists(target):
            fs.rename(jvm.org.apache.hadoop.fs.Path(f"{staging}/{f}"), target)
    _mkdirs(spark, f"{table_path}/{PUBLISHED}")
    _touch(spark, marker)


class VersionedTable:
    """A small table stored as one committed version per batch id under
    ``<path>/_versions/<id>``."""

    KEPT = 5

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[int] = []

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/{VERSIONS}/{version:012d}"

    def latest(self, spark: SparkSession, before: float = math.inf) -> int | None:
        """The newest committed version, of those older than ``before``."""
        stored = [int(n) for n in list_names(spark, f"{self.path}/{VERSIONS}") if n.isdigit()]
        older = sorted((v for v in stored if v < before), reverse=True)
        return next((v for v in older if self.has_version(spark, v)), None)

    def has_version(self, spark: SparkSession, version: int) -> bool:
        return path_exists(spark, f"{self._version_dir(version)}/_SUCCESS")

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``; rewriting a version is idempotent."""
        df.write.mode("overwrite").parquet(self._version_dir(version))
        if version not in self._written:
            self._written.append(version)
        while len(self._written) > self.KEPT:
            fs, old = fs_path(df.sparkSession, self._version_dir(self._written.pop(0)))
            fs.delete(old, True)

    def read_version(self, spark: SparkSession, version: int, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(self._version_dir(version))

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """The newest committed version, or an empty table with ``schema``."""
        return self.read_before(spark, math.inf, schema)

    def read_before(self, spark: SparkSession, before: float, schema) -> DataFrame:
        """The newest committed version of those older than ``before``, or an
        empty table with ``schema``."""
        version = self.latest(spark, before)
        if version is None:
            return spark.createDataFrame([], schema)
        return self.read_version(spark, version, schema)
