"""Validate all cloned tables against their sources in one job.

Rows of different tables share one shape here: table name, key, partition
value and the other columns as (name, text) fields. A row then shrinks to a
128-bit digest of its fields, so one shuffle of short rows compares every
clone, and equal rows combine before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, MapType, StructType, TimestampType

from tablemove.functions.names import full_name
from tablemove.functions.rows import comparable
from tablemove.sources import read_table

#: Tables whose rows are stored as tables of their own, with key and partition column.
OWN_TABLES = {
    "hive_metastore.shared.app_logs": ("app_logs", "log_id", "log_date"),
    "prod_main.shared.app_logs": ("app_logs_moved", "log_id", "log_date"),
}


def _text(value: Column, kind: DataType) -> Column:
    """Text that is equal for equal values only, NaN and zeros of either sign included."""
    if isinstance(kind, TimestampType):
        return F.unix_micros(value).cast("string")
    if isinstance(kind, (DoubleType, FloatType)):
        return F.when(value == 0, "0.0").otherwise(value.cast("string"))
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    return value.cast("string")


def as_table_rows(rows: DataFrame, name: str, key: str, partition: str) -> DataFrame:
    """A table of its own in the shape of ``table_rows``."""
    rows = comparable(rows)
    fields = [
        F.struct(F.lit(f.name).alias("key"), _text(F.col(f"`{f.name}`"), f.dataType).alias("value"))
        for f in rows.schema.fields if f.name not in (key, partition)
    ]
    return rows.select(
        F.lit(name).alias("table_full_name"), F.col(key).cast("long").alias("row_key"),
        F.col(partition).cast("string").alias("partition_value"), F.array(*fields).alias("fields"),
    )


def completed_clones(run_ledger: DataFrame) -> DataFrame:
    """``destination`` and ``source`` of each clone, by its latest completed attempt."""
    last = F.max(F.struct("end_time", "attempt_id", "source"))
    done = run_ledger.where("status = 'completed' and action = 'DEEP_CLONE'")
    return done.groupBy("destination").agg(last.alias("l")).select("destination", F.col("l.source").alias("source"))


def counted_rows(clones: DataFrame, table_rows: DataFrame) -> DataFrame:
    """How often each different row stands in the source (``s``) and in the copy (``d``) of each clone."""
    sides = clones.select("destination", F.inline(F.array(
        F.struct(F.col("source").alias("table_full_name"), F.lit(1).alias("in_source")),
        F.struct(F.col("destination").alias("table_full_name"), F.lit(0).alias("in_source")),
    )))
    digest = F.unhex(F.md5(F.to_json(F.array_sort("fields")))).alias("digest")
    rows = table_rows.select("table_full_name", "row_key", "partition_value", digest)
    return rows.join(sides, "table_full_name").groupBy("destination", "row_key", "partition_value", "digest").agg(
        F.sum("in_source").alias("s"), F.sum(1 - F.col("in_source")).alias("d")
    )


def clone_partitions(counted: DataFrame) -> DataFrame:
    """Each clone's partition values with both sides' rows, and whether their contents differ."""
    return counted.groupBy("destination", "partition_value").agg(
        F.sum("s").alias("source_rows"), F.sum("d").alias("destination_rows"), F.max(F.col("s") != F.col("d")).alias("differs")
    )


def clone_key_differences(counted: DataFrame) -> DataFrame:
    """Each clone's keys that are ``missing`` in the copy, ``extra`` there, or ``changed``."""
    keys = counted.groupBy("destination", "row_key").agg(
        F.max(F.col("s") > 0).alias("in_source"), F.max(F.col("d") > 0).alias("in_copy"),
        F.max((F.col("s") > 0) != (F.col("d") > 0)).alias("differs"),
    )
    status = F.when(~F.col("in_copy"), "missing").when(~F.col("in_source"), "extra").otherwise("changed")
    return keys.where("differs").select("destination", "row_key", status.alias("status"))


def bulk_clone_validation(run_ledger: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Counts, differing partitions and differing keys of every clone; one without any rows is valid."""
    clones = completed_clones(run_ledger)
    counted = counted_rows(clones, table_rows)
    partitions = clone_partitions(counted).groupBy("destination").agg(
        F.sum("source_rows").alias("source_rows"), F.sum("destination_rows").alias("destination_rows"),
        F.count_if("differs").alias("differing_partitions"),
    )
    keys = clone_key_differences(counted).groupBy("destination").agg(
        *(F.count_if(F.col("status") == status).alias(f"{status}_keys") for status in ("missing", "extra", "changed"))
    )
    numbers = ("source_rows", "destination_rows", "differing_partitions", "missing_keys", "extra_keys", "changed_keys")
    return clones.join(partitions, "destination", "left").join(keys, "destination", "left").select(
        "destination", "source", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers),
        (F.coalesce("differing_partitions", F.lit(0)) == 0).alias("valid"),
    )


def all_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all cloned tables and their copies."""
    rows = read_table(spark, root, "table_rows").where(~F.col("table_full_name").isin(*OWN_TABLES))
    for name, (table, key, partition) in OWN_TABLES.items():
        rows = rows.unionByName(as_table_rows(read_table(spark, root, table), name, key, partition))
    return rows


def bulk_clone_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return bulk_clone_validation(read_table(spark, root, "run_ledger"), all_table_rows(spark, root))


def outdated_clones(run_ledger: DataFrame, catalog_tables: DataFrame, file_changes: DataFrame) -> DataFrame:
    """What each clone lacks of its source's current files, and what it holds that the source has dropped.

    A clone has the files that were in its source when its latest completed
    attempt started. The change log is joined once and reduced to one row per
    clone and file; repeated log rows don't alter a file's last change. The
    counts are null when the source isn't in the catalog.
    """
    last = F.max(F.struct("end_time", "attempt_id", "source", "start_time"))
    clones = run_ledger.where("status = 'completed' and action = 'DEEP_CLONE'").groupBy("destination").agg(last.alias("l"))
    clones = clones.select("destination", F.col("l.source").alias("source"), F.col("l.start_time").alias("cloned_at"))
    ids = catalog_tables.groupBy(full_name("catalog_name", "schema_name", "table_name").alias("source")).agg(F.min("table_id").alias("table_id"))
    clones = clones.join(ids, "source", "left")
    change = F.struct("version", "change_id", "action", "size_bytes")
    files = file_changes.join(clones.select("destination", "cloned_at", "table_id"), "table_id").groupBy("destination", "file_path").agg(
        F.max(change).alias("now"), F.max(F.when(F.col("committed_at") <= F.col("cloned_at"), change)).alias("then")
    )
    is_in, was_in = (F.coalesce(F.col(f"{time}.action") == "ADD", F.lit(False)) for time in ("now", "then"))
    lacking = files.where(is_in != was_in).groupBy("destination").agg(
        F.count(F.when(is_in, 1)).alias("files_to_copy"), F.sum(F.when(is_in, F.col("now.size_bytes"))).alias("bytes_to_copy"), F.count(F.when(was_in, 1)).alias("files_to_drop")
    )
    counts = [F.when(F.col("table_id").isNotNull(), F.coalesce(name, F.lit(0))).cast("bigint").alias(name) for name in ("files_to_copy", "bytes_to_copy", "files_to_drop")]
    return clones.join(lacking, "destination", "left").select("destination", "source", "cloned_at", *counts)


def outdated_clones_job(spark: SparkSession, root: str) -> DataFrame:
    return outdated_clones(*[read_table(spark, root, name) for name in ("run_ledger", "catalog_tables", "file_changes")])
