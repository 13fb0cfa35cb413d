"""Tell which partitions of a table have changed since they were last looked at, and read only those.

A partition's version is a digest of the names, sizes and times of its files,
taken from Spark's file listing without opening a file. What a job knows about
the partitions is kept as a numbered snapshot in a folder of its own; a
snapshot is never changed, so an interrupted run leaves the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.operators.catalog import describe, quote_name
from tablemove.operators.transfer import MigrationError, _session_conf
from tablemove.workspace import folder_exists

#: Files are listed, not read, so tasks are cut by their number only, not by their size.
LIST_ONLY = {"spark.sql.files.maxPartitionBytes": str(2**50)}


def partition_versions(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The partition columns of ``table`` and a ``version`` that changes with the partition's files; stored under ``path``.

    The partitions must lie in the table's own folder, as Spark's writers leave them.
    """
    info = describe(spark, table)
    if info.is_view or not info.partition_columns:
        raise MigrationError(f"{table} is not partitioned")
    types = {f.name: f.dataType for f in info.schema}
    with _session_conf(spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false", **LIST_ONLY}):
        files = spark.read.format("binaryFile").load(info.location) if folder_exists(spark, info.location) else None
        if files is None or not set(info.partition_columns) <= set(files.columns):  # no partition has been written yet
            files = spark.createDataFrame([], "path string, length long, modificationTime timestamp, " + ", ".join(f"{quote_name(c)} string" for c in info.partition_columns))
        each = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(20,0)")
        versions = files.groupBy(*[F.col(quote_name(c)).cast(types[c]).alias(c) for c in info.partition_columns])
        versions.agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(each)).alias("version")).write.parquet(path)
    return spark.read.parquet(path)


def in_partitions(df: DataFrame, parts: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``df`` in the partitions that ``parts`` lists. The plain tests of single columns let the scan skip all others."""
    values = parts.select(*[quote_name(c) for c in cols]).distinct()
    listed = values.collect()  # one row per partition, as in the catalog
    for c in cols:
        found = {v[c] for v in listed}
        df = df.where(F.col(quote_name(c)).isin([v for v in found if v is not None]) | (F.col(quote_name(c)).isNull() if None in found else F.lit(False)))
    return df.alias("x").join(values.alias("p"), same_values("x", "p", cols), "left_semi")


def same_values(left: str, right: str, cols: list[str]) -> list:
    """Join conditions that take null as a value."""
    return [F.col(f"{left}.{quote_name(c)}").eqNullSafe(F.col(f"{right}.{quote_name(c)}")) for c in cols]


class Memory:
    """Numbered snapshots of a DataFrame below a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.number = 0
        while folder_exists(spark, f"{self.folder}/{self.number}/_SUCCESS"):
            self.number += 1

    def last(self) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.folder}/{self.number - 1}") if self.number else None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Store the next snapshot; what an interrupted run left in its place is overwritten."""
        path = f"{self.folder}/{self.number}"
        rows.write.mode("overwrite").parquet(path)
        self.number += 1
        return self.spark.read.parquet(path)
