"""Session helpers: the shared work folder and file-system checks.

Streaming checkpoints, landed tables and lineage cuts need a folder that all
executors and the driver can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh temporary folder, the way a test would set one up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new temporary folder is made and registered as the
    checkpoint folder. On a cluster an unset value is an error, because a
    machine-local folder would not be visible to other executors.
    """
    base = _configured_checkpoint_dir(spark)
    if base:
        # A folder configured after the context started is not yet the
        # context's checkpoint folder; register it so checkpoint() works.
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
        if not current:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    base = tempfile.mkdtemp(prefix="menulytics-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/menulytics/{name}-{uuid.uuid4().hex[:12]}"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, such as a table of part files."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path``."""
    fs, hpath = fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of data files under ``path``, not counting hidden or marker files."""
    fs, hpath = fs_path(spark, path)
    it = fs.listFiles(hpath, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith((".", "_")):
            n += 1
    return n
