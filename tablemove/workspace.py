"""Where jobs keep the tables and checkpoints they create.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
it must be visible to every executor.  Only when a session has none set (a
laptop or a test) do we create a private temporary folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    A local session without one gets a private temporary folder; a cluster
    session must name a shared folder, since executors cannot reach a folder
    on the driver's disk.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if not current:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder every executor can reach (for example on HDFS or object storage)"
            )
        current = tempfile.mkdtemp(prefix="tablemove-")
        spark.conf.set(_CHECKPOINT_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_area(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path object and the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    target, files = _file_system(spark, path)
    return files.exists(target)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in the same run."""
    target, files = _file_system(spark, path)
    files.delete(target, True)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of every action in the block as soon as it ends.

    Otherwise they stay until the driver collects its garbage, and the steps of
    a long job add up on disk. Meant for data frames that are read once, or stored.
    """
    before = spark.conf.get(_CLEANUP_KEY, None)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_KEY)
        else:
            spark.conf.set(_CLEANUP_KEY, before)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as ``tm_src_3f2a9c``."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ensure_utc(spark: SparkSession) -> None:
    """Jobs state days and hours in UTC; pin the session time zone to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
