"""Drop migrated source tables whose copies are proven equal and survive the drop."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.operators.catalog import describe, quote_name, table_exists
from tablemove.operators.reconcile import row_difference


def _plain(path: str) -> str:
    """A path without the slashes that ``file:`` urls may or may not have, and with one at its end."""
    scheme, colon, rest = path.partition(":")
    return (f"{scheme}:/{rest.lstrip('/')}" if colon else f"file:/{path.lstrip('/')}").rstrip("/") + "/"


def reads_files_of(spark: SparkSession, copy: str, source: str) -> bool:
    """Whether dropping ``source`` would delete files that ``copy`` reads."""
    src, dst = describe(spark, source), describe(spark, copy)
    if not src.is_managed or not src.location:
        return False
    if dst.is_view:
        return True  # a view has no rows of its own
    folder = _plain(src.location)
    if dst.location and _plain(dst.location).startswith(folder):
        return True
    if not dst.partition_columns:
        return False
    # Partitions can lie anywhere, so their files tell.
    file = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return not spark.table(quote_name(copy)).where(F.startswith(F.regexp_replace(file, "^([^:/]+):/+", "$1:/"), F.lit(folder))).isEmpty()


def blocker(spark: SparkSession, source: str, copy: str) -> str | None:
    """Why ``source`` has to stay: ``no_copy``, ``copy_differs``, ``shared_storage``, or None if it can go."""
    if not table_exists(spark, copy):
        return "no_copy"
    old, new = spark.table(quote_name(source)), spark.table(quote_name(copy))
    kinds = lambda rows: {field.name: field.dataType for field in rows.schema.fields}
    if kinds(old) != kinds(new) or not row_difference(old, new).isEmpty():
        return "copy_differs"
    return "shared_storage" if reads_files_of(spark, copy, source) else None


def retire_sources(spark: SparkSession, copies: Iterable[tuple[str, str]]) -> DataFrame:
    """Drop each source of (source, copy) whose copy holds the same rows and none of the source's own files.

    Every row is compared before a source goes. Dropping a managed table
    deletes its files; those of an external one stay. Returns one row per pair:
    ``source``, ``copy``, ``dropped``, ``reason`` (why it stayed) and the row
    counts afterwards, null for tables that don't exist. A source that is gone
    already, as after a repeated call, has the reason ``no_source``. Nobody
    should write to the tables meanwhile.
    """
    count = lambda name: spark.table(quote_name(name)).count() if table_exists(spark, name) else None
    rows = []
    for source, copy in copies:
        reason = blocker(spark, source, copy) if table_exists(spark, source) else "no_source"
        if reason is None:
            spark.sql(f"DROP TABLE {quote_name(source)}")
        rows.append((source, copy, reason is None, reason, count(source), count(copy)))
    return spark.createDataFrame(rows, "source string, copy string, dropped boolean, reason string, source_rows bigint, copy_rows bigint")
