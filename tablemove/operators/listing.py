"""Joins of the raw logs and listings to the catalog listing.

Every function here returns a lazy DataFrame.  The catalog listing is the
small side of each join; no broadcast is forced, so adaptive execution picks a
broadcast hash join from measured sizes and falls back to a sort-merge join
(with skew splitting) when the listing is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemove.functions.names import full_name, reader, resolve_logged_name
from tablemove.functions.paths import ancestor_folders, strip_slash
from tablemove.functions.props import effective_owner, is_deprecated


def catalog_entries(tables: DataFrame) -> DataFrame:
    """The catalog listing with the derived columns most jobs need."""
    return tables.select(
        "*",
        full_name("catalog_name", "schema_name", "table_name").alias("full_name"),
        strip_slash("location").alias("loc"),
        is_deprecated("properties", "comment").alias("deprecated"),
        effective_owner("owner", "properties").alias("owner_eff"),
    )


def dedupe_requests(access: DataFrame) -> DataFrame:
    """Rows delivered twice share a request_id and are identical; keep one."""
    return access.dropDuplicates(["request_id"])


def resolved_access(
    access: DataFrame, tables: DataFrame, keep_unmatched: bool = False, where: Column | None = None
) -> DataFrame:
    """Deduplicated access rows with the catalog table each one names.

    Adds ``full_name`` (the matched catalog name, null when unmatched),
    ``table_id`` and ``reader``.  Unmatched rows are dropped unless
    ``keep_unmatched``.  ``where`` (over the raw columns) is applied before
    the deduplication: copies of a request are identical, so filtering first
    gives the same rows, and the filter reaches the Parquet scan instead of
    waiting behind the deduplicating shuffle.
    """
    names = catalog_entries(tables).select(
        F.col("full_name").alias("_match"), F.col("table_id")
    ).dropDuplicates(["_match"])
    if where is not None:
        access = access.where(where)
    rows = dedupe_requests(access).withColumn("_name", resolve_logged_name(F.col("table_name")))
    joined = rows.join(names, rows["_name"] == names["_match"], "left" if keep_unmatched else "inner")
    return joined.withColumn("full_name", F.col("_match")).withColumn(
        "reader", reader(F.col("principal"))
    ).drop("_match")


def distinct_files(files: DataFrame) -> DataFrame:
    """Rows listed twice share a file_path and are identical; keep one."""
    return files.dropDuplicates(["file_path"])


def file_memberships(files: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per (file, table) where the table's location contains the file.

    A file belongs to a table when ``location + '/'`` prefixes its path.  Each
    file expands to its ancestor folders (bounded by path depth) and the
    folders equi-join the table locations, so no theta or cross join is needed.
    Output: the file columns plus ``table_id``, ``full_name`` and ``loc``.
    """
    locs = (
        catalog_entries(tables)
        .where(F.col("loc").isNotNull())
        .select("table_id", "full_name", "loc")
    )
    exploded = distinct_files(files).select(
        "*", F.explode(ancestor_folders("file_path")).alias("_folder")
    )
    return exploded.join(locs, exploded["_folder"] == locs["loc"], "inner").drop("_folder")
