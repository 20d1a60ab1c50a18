"""Locating input tables and the shared folder for a job's own files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Setting that names the shared folder for checkpoints and a job's own files.
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Rows of each part that a large table is dealt into for grouping.
PART_ROWS = 500_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a log table ``(line_no, value)``, spread over the cores when it is stored in few parts.

    A table stored as one large row group is read by one task, and CPU-heavy
    parsing would then run on one core.  The number of parts is that of the
    plain scan, which is known without running anything; a log with at least
    half as many parts as there are cores is left as it is.
    """
    lines = read_table(spark, tables_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return lines.repartition(cores, "line_no") if 2 * lines.rdd.getNumPartitions() < cores else lines


def in_even_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``keys`` into parts whose size does not grow with it.

    Grouping by the same keys, or by more, then needs no other shuffle, and a
    task keeps the groups of :data:`PART_ROWS` rows or so in memory.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // PART_ROWS)), *keys)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is created and registered as the checkpoint folder.
    On a cluster a missing setting is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if named:
        # Named in the session but not yet registered with the context.
        sc.setCheckpointDir(named)
        return (sc.getCheckpointDir() or named).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="itemsim-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def job_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for one job's own files, removed with all of them when the ``with`` block ends."""
    folder = new_run_dir(spark, label)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        yield folder
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
