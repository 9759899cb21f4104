"""Where jobs keep what they write: result tables and checkpoints.

Result tables live under the session's warehouse folder
(``spark.sql.warehouse.dir``); checkpoints under ``spark.checkpoint.dir``.
Both are read from the session.  When no checkpoint folder is configured one
is placed under the warehouse folder, which on a cluster is shared storage.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


#: Rows that one task groups by keys of which most are distinct.
TASK_ROWS = 500_000


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables this package writes."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/custscope"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configuring one if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or (warehouse_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_id() -> str:
    """A fresh, sortable id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the checkpoint root for one run of a streaming job."""
    return f"{checkpoint_root(spark)}/{kind}/{new_run_id()}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the session's shared checkpoint folder, its lineage cut.

    Used for small intermediate tables that several later steps read, so
    they are computed once and survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt(rows: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as keep each at about ``TASK_ROWS`` rows, to be grouped there.

    Left to itself, Spark sizes tasks by compressed bytes, and a grouping with many
    distinct keys then holds many times that in memory.  ``counted`` has as many rows
    but is cheaper to count.  Few rows stay where they are.
    """
    count = (rows if counted is None else counted).count()
    if count <= TASK_ROWS:
        return rows
    return rows.repartition(max(math.ceil(count / TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism), *keys)


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists on its file system, or None when that cannot be asked.

    Uses the Hadoop file system of the path (HDFS, object stores or local
    disk alike) through the session's JVM.
    """
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return None
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and hold a completed write, in the order of their names."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])
