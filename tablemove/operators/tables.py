"""Durable tables for jobs that upsert or append idempotently.

Without a transactional table format, two Spark-native patterns give the
guarantees the jobs need:

* ``SnapshotTable``: each publish writes a complete new version to a fresh
  folder and then points the catalog table at it with
  ``ALTER TABLE ... SET LOCATION``, a single catalog operation.  Readers see
  the old version or the new one, never a mix; a failed write leaves the old
  version in place.  Suited to tables sized by metadata (state per table,
  ledgers, inventories).
* ``AppendOnlyTable``: a partitioned Parquet folder that only ever receives
  rows whose key it does not hold yet.  Replaying a batch after a failure
  therefore adds nothing.  The key check reads only the partitions the batch
  touches: their values (a handful of days per micro-batch) become a filter on
  the partition column, which prunes the file listing before any scan, so the
  cost of a batch does not grow with the table's history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemove.operators.catalog import column_ddl, describe, quote_name, table_exists
from tablemove.sources.tables import as_struct


class SnapshotTable:
    """A catalog table replaced as a whole by publishing new versions."""

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: StructType | str):
        self.spark = spark
        self.name = name
        self.folder = folder.rstrip("/")
        self.schema = as_struct(schema)

    def exists(self) -> bool:
        return table_exists(self.spark, self.name)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.table(quote_name(self.name))

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the next version and switch the table to it."""
        path = f"{self.folder}/v-{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        if self.exists():
            self.spark.sql("ALTER TABLE IDENTIFIER(:t) SET LOCATION :p", args={"t": quote_name(self.name), "p": path})
            self.spark.catalog.refreshTable(quote_name(self.name))
        else:
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:t) ({column_ddl(self.schema)}) USING parquet LOCATION :p",
                args={"t": quote_name(self.name), "p": path},
            )

    def upsert(self, updates: DataFrame, keys: list[str]) -> None:
        """Replace rows with the keys of ``updates`` and add new keys.

        ``updates`` must hold one row per key.  Applying the same updates twice
        gives the same table.
        """
        current = self.read()
        kept = current.join(updates.select(*keys), keys, "left_anti")
        self.publish(kept.unionByName(updates.select(*[f.name for f in self.schema.fields])))

    def location(self) -> str | None:
        return describe(self.spark, self.name).location if self.exists() else None


class AppendOnlyTable:
    """Partitioned Parquet folder that appends only rows with unseen keys."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, partition_by: list[str],
                 keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = as_struct(schema)
        self.partition_by = partition_by
        self.keys = keys

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], self.schema)
            raise

    def partition_values(self, rows: DataFrame) -> list[tuple]:
        """Distinct partition values of ``rows``: few per batch, bounded by its time span."""
        return [tuple(r) for r in rows.select(*self.partition_by).distinct().collect()]

    def read_partitions(self, values: list[tuple]) -> DataFrame:
        """Stored rows of the given partition values only (pruned at listing)."""
        if not values:
            return self.spark.createDataFrame([], self.schema)
        cond = None
        for value in values:
            one = None
            for name, v in zip(self.partition_by, value):
                c = F.col(name).eqNullSafe(F.lit(v))
                one = c if one is None else one & c
            cond = one if cond is None else cond | one
        return self.read().where(cond)

    def append_new(self, rows: DataFrame) -> None:
        """Append the rows of ``rows`` whose key is not stored yet.

        ``rows`` must already hold one row per key.
        """
        cols = [f.name for f in self.schema.fields]
        join_keys = list(dict.fromkeys(self.partition_by + self.keys))
        rows = rows.select(*cols).persist()
        try:
            stored = self.read_partitions(self.partition_values(rows)).select(*join_keys)
            fresh = rows.join(stored, join_keys, "left_anti")
            # Group rows by partition value before writing, so each value gets
            # a few files rather than one per task; adaptive execution splits
            # a hot value over several tasks.
            fresh = fresh.hint("rebalance", *[F.col(c) for c in self.partition_by])
            fresh.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)
        finally:
            rows.unpersist()
