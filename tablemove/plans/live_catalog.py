"""List a live catalog: the tables, columns and stored files that the reports of this library start from.

Table metadata comes from the catalog, a statement per table. The files are
listed by Spark's own file sources on the executors: the binary file source
without its content, and for row counts the footers of Parquet and ORC files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemove.functions.sqltext import table_names
from tablemove.operators.catalog import TableInfo, describe, quote_name
from tablemove.operators.incremental import LIST_ONLY
from tablemove.operators.transfer import _session_conf
from tablemove.plans.storage import table_inventory
from tablemove.sources import read_table
from tablemove.sources.tables import schema_of, table_path
from tablemove.workspace import folder_exists

_COUNTED_FORMATS = ("parquet", "orc")


def _stable_id(full_name: str) -> int:
    """The same number for the same name in every listing."""
    return int.from_bytes(hashlib.sha256(full_name.encode()).digest()[:8], "big") >> 1


def _time(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text and text[:1].isdigit() else None


def _outermost(folders: set[str]) -> list[str]:
    """The folders that don't lie in another one of them."""
    kept: list[str] = []
    for folder in sorted(f.rstrip("/") + "/" for f in folders):
        if not kept or not folder.startswith(kept[-1]):
            kept.append(folder)
    return kept


def _stored_files(spark: SparkSession, tables: list[TableInfo]) -> DataFrame:
    """Every data file below the tables' locations, with its row count where a footer has it."""
    folders = {t.location for t in tables if t.location and folder_exists(spark, t.location)}
    if not folders:
        return spark.createDataFrame([], schema_of("data_files"))
    all_below = {"recursiveFileLookup": "true", "ignoreMissingFiles": "true"}
    files = spark.read.format("binaryFile").options(**all_below).load(_outermost(folders)).select(
        F.col("path").alias("file_path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"), F.col("_metadata.file_path").alias("uri")
    )
    counts = spark.createDataFrame([], "uri string, record_count bigint")
    for fmt in _COUNTED_FORMATS:
        of_format = {t.location for t in tables if t.location in folders and (t.provider or "").lower() == fmt}
        if of_format:
            # No column is read. Files of other formats in the same folder have no count.
            rows = spark.read.format(fmt).options(**all_below, ignoreCorruptFiles="true").schema(StructType([])).load(_outermost(of_format))
            counts = counts.unionByName(rows.groupBy(F.col("_metadata.file_path").alias("uri")).agg(F.count(F.lit(1)).alias("record_count")))
    counts = counts.groupBy("uri").agg(F.max("record_count").alias("record_count"))
    return files.join(counts, "uri", "left").select("file_path", "size_bytes", "modified_at", "record_count", F.current_timestamp().alias("listed_at"))


def list_catalog(spark: SparkSession, root: str, schemas: Sequence[str] | None = None, parallelism: int = 8) -> None:
    """Write the listing of the current catalog under ``root`` as the tables ``catalog_tables``, ``table_columns`` and ``data_files``.

    All jobs that take a ``root`` with these tables can read it. ``schemas``
    limits the listing; temporary views are left out, and so are tables that
    vanish meanwhile. ``depends_on`` of a view holds the listed tables whose
    names stand in its text with their schema. Partitions that lie outside the
    table's location are not listed.
    """
    catalog, taken = spark.catalog.currentCatalog(), dt.datetime.now(dt.timezone.utc)
    found = [(s, t.name) for s in schemas or [d.name for d in spark.catalog.listDatabases()] for t in spark.catalog.listTables(quote_name(s)) if not t.isTemporary]

    def look(name: tuple[str, str]) -> TableInfo | None:
        try:
            return describe(spark, ".".join(map(quote_name, name)))
        except AnalysisException as error:
            if "NOT_FOUND" in str(error):
                return None
            raise

    with ThreadPoolExecutor(parallelism) as pool:
        infos = {name: info for name, info in zip(found, pool.map(look, found)) if info}
    known = {f"{catalog}.{schema}.{table}".lower(): f"{catalog}.{schema}.{table}" for schema, table in infos}
    tables, columns = [], []
    for (schema, table), info in infos.items():
        number = _stable_id(f"{catalog}.{schema}.{table}")
        created = _time(info.created) or taken
        tables.append((
            number, catalog, schema, table, info.table_type.upper(), None if info.is_view else (info.provider or "").lower() or None, None if info.is_view else info.location,
            info.partition_columns, info.num_buckets, info.bucket_columns, info.owner, info.comment, sorted(info.properties.items()), info.view_text,
            [known[name] for name in table_names(info.view_text or "", catalog) if name in known], created, created, taken,
        ))
        for ordinal, field in enumerate(info.schema.fields):
            columns.append((number, ordinal, field.name, field.dataType.simpleString(), field.nullable, field.metadata.get("comment"), field.name in info.partition_columns))
    for name, rows in (("catalog_tables", tables), ("table_columns", columns)):
        spark.createDataFrame(rows, schema_of(name)).write.parquet(table_path(root, name))
    with _session_conf(spark, LIST_ONLY):
        _stored_files(spark, list(infos.values())).write.parquet(table_path(root, "data_files"))


def listed_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed table or view with its format, partitioning, number of columns, and stored files and bytes."""
    tables, columns = read_table(spark, root, "catalog_tables"), read_table(spark, root, "table_columns")
    stored = table_inventory(tables, read_table(spark, root, "data_files")).select("table_id", "files", "bytes")
    counted = columns.groupBy("table_id").agg(F.count(F.lit(1)).cast("int").alias("column_count"))
    return tables.join(counted, "table_id", "left").join(stored, "table_id").select(
        "schema_name", "table_name", "table_type", "provider", "partition_columns", F.coalesce("column_count", F.lit(0)).alias("column_count"), "files", "bytes"
    )
