"""Decide which migrated source tables can be dropped.

A source may go once three things hold: its copy exists and holds the same
number of rows (from file-footer counts, no data scan), nobody has read the
source recently, and no other table shares its storage, since dropping a
table whose files are shared destroys the other table's data.  Every input is
a per-table aggregate or a join against the catalog listing, so the access
log is reduced to one row per (table, reader) before it meets the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.operators.listing import catalog_entries, resolved_access
from tablemove.plans.ledger import SCHEMA_SYNC
from tablemove.plans.storage import _data_memberships, _file_totals, location_overlap
from tablemove.plans.usage import READ, _utc_micros
from tablemove.sources import read_table

#: Reads at or after this moment (UTC) count as recent.
RECENT_SINCE = "2026-06-01 00:00:00"


def drop_readiness(
    access_log: DataFrame,
    catalog_tables: DataFrame,
    run_ledger: DataFrame,
    data_files: DataFrame,
    since: dt.datetime | str = RECENT_SINCE,
) -> DataFrame:
    """One row per migrated source: the checks, the first blocker and ``ready``."""
    last = F.max(F.struct("end_time", "attempt_id", "destination", "action", "shares_storage"))
    migrated = (
        run_ledger.where((F.col("status") == "completed") & (F.col("action") != SCHEMA_SYNC))
        .groupBy("source")
        .agg(last.alias("_l"))
        .select(
            "source",
            F.col("_l.destination").alias("destination"),
            F.col("_l.action").alias("action"),
            F.coalesce(F.col("_l.shares_storage"), F.lit(False)).alias("_ledger_shared"),
        )
    )
    entries = catalog_entries(catalog_tables)
    keys = entries.select(F.lower("full_name").alias("_k"), "table_id").dropDuplicates(["_k"])
    totals = _file_totals(_data_memberships(data_files, catalog_tables)).select("table_id", "files", "rows")

    def side(prefix: str) -> DataFrame:
        return keys.join(totals, "table_id", "left").select(
            F.col("_k").alias(f"{prefix}_k"),
            F.lit(True).alias(f"{prefix}_found"),
            F.when(F.col("files").isNull(), F.lit(0)).otherwise(F.col("rows")).alias(f"{prefix}_rows"),
        )

    since_col = F.timestamp_micros(F.lit(_utc_micros(since)))
    recent = (
        resolved_access(access_log, catalog_tables, where=F.col("event_time") >= since_col)
        .groupBy(F.lower("full_name").alias("r_k"))
        .agg(F.count_distinct("reader").alias("recent_readers"), F.max("event_time").alias("last_access"))
    )
    pairs = location_overlap(catalog_tables)
    overlapping = (
        pairs.select(F.lower("outer_name").alias("o_k"))
        .union(pairs.select(F.lower("inner_name")))
        .distinct()
        .withColumn("_overlap", F.lit(True))
    )
    j = (
        migrated.join(side("s"), F.lower(migrated["source"]) == F.col("s_k"), "left")
        .join(side("d"), F.lower(migrated["destination"]) == F.col("d_k"), "left")
        .join(recent, F.lower(migrated["source"]) == F.col("r_k"), "left")
        .join(overlapping, F.lower(migrated["source"]) == F.col("o_k"), "left")
    )
    copy_exists = F.coalesce(F.col("d_found"), F.lit(False))
    rows_match = F.when(
        F.col("s_rows").isNotNull() & F.col("d_rows").isNotNull(), F.col("s_rows") == F.col("d_rows")
    )
    readers = F.coalesce(F.col("recent_readers"), F.lit(0)).cast("bigint")
    shared = F.col("_ledger_shared") | F.coalesce(F.col("_overlap"), F.lit(False))
    blocker = (
        F.when(F.col("s_found").isNull(), F.lit("source missing"))
        .when(~copy_exists, F.lit("copy missing"))
        .when(rows_match.isNull(), F.lit("row counts unknown"))
        .when(~rows_match, F.lit("row counts differ"))
        .when(readers > 0, F.lit("recent readers"))
        .when(shared, F.lit("shared storage"))
    )
    return j.select(
        "source",
        "destination",
        "action",
        copy_exists.alias("copy_exists"),
        F.col("s_rows").cast("bigint").alias("source_rows"),
        F.col("d_rows").cast("bigint").alias("destination_rows"),
        readers.alias("recent_readers"),
        "last_access",
        shared.alias("shares_storage"),
        blocker.alias("blocker"),
        blocker.isNull().alias("ready"),
    )


def drop_readiness_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_readiness(*[read_table(spark, root, n) for n in ("access_log", "catalog_tables", "run_ledger", "data_files")])


def shared_storage_drop_risk(
    access_log: DataFrame, catalog_tables: DataFrame, run_ledger: DataFrame, data_files: DataFrame
) -> DataFrame:
    """Copies whose files would be deleted if their managed source were dropped.

    A sync as external registers the copy over the source's own folder.  When
    the source is a managed table, dropping it deletes that folder, and with
    it every file the copy reads.  One row per migrated source whose latest
    completed table-level copy sits at, or under, the location of a managed
    source, with what the copy stands to lose (its files and bytes) and who
    reads it (distinct readers and reads of SELECT requests over the whole
    log, and the last one).

    The pair list is one row per migrated table; the per-pair location test
    is a plain predicate on joined rows, never a join over locations.  The
    access log is reduced to the copies' names by a semi-join before it is
    aggregated, so only reads of at-risk copies reach the grouping shuffle.
    """
    last = F.max(F.struct("end_time", "attempt_id", "destination", "action", "shares_storage"))
    pairs = (
        run_ledger.where((F.col("status") == "completed") & (F.col("action") != SCHEMA_SYNC))
        .groupBy("source")
        .agg(last.alias("_l"))
        .select(
            "source",
            F.col("_l.destination").alias("destination"),
            F.col("_l.action").alias("action"),
            F.coalesce(F.col("_l.shares_storage"), F.lit(False)).alias("ledger_shared"),
        )
    )
    first = F.min(F.struct("table_id", "table_type", "loc"))
    tables = catalog_entries(catalog_tables).groupBy(F.lower("full_name").alias("_k")).agg(first.alias("_t"))

    def side(prefix: str) -> DataFrame:
        return tables.select(
            F.col("_k").alias(f"{prefix}_k"),
            F.col("_t.table_id").alias(f"{prefix}_id"),
            F.col("_t.table_type").alias(f"{prefix}_type"),
            F.col("_t.loc").alias(f"{prefix}_loc"),
        )

    same = F.col("d_loc") == F.col("s_loc")
    nested = F.startswith(F.col("d_loc"), F.concat(F.col("s_loc"), F.lit("/")))
    at_risk = (
        pairs.join(side("s"), F.lower(pairs["source"]) == F.col("s_k"))
        .join(side("d"), F.lower(pairs["destination"]) == F.col("d_k"))
        .where((F.col("s_type") == "MANAGED") & (F.col("d_type") != "MANAGED") & (same | nested))
        .withColumn("relation", F.when(same, F.lit("same")).otherwise(F.lit("nested")))
    )
    totals = _file_totals(_data_memberships(data_files, catalog_tables)).select(
        F.col("table_id").alias("d_id"), "files", "bytes"
    )
    copies = at_risk.select("d_k").distinct()
    reads = (
        resolved_access(access_log, catalog_tables, where=F.col("action") == READ)
        .select(F.lower("full_name").alias("d_k"), "reader", "event_time")
        .join(copies, "d_k", "left_semi")
        .groupBy("d_k")
        .agg(
            F.count_distinct("reader").alias("copy_readers"),
            F.count(F.lit(1)).alias("copy_reads"),
            F.max("event_time").alias("last_copy_read"),
        )
    )
    j = at_risk.join(totals, "d_id", "left").join(reads, "d_k", "left")
    return j.select(
        "source",
        "destination",
        "action",
        "ledger_shared",
        F.col("s_loc").alias("source_location"),
        F.col("d_loc").alias("copy_location"),
        "relation",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("copy_files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("copy_bytes"),
        F.coalesce("copy_readers", F.lit(0)).cast("bigint").alias("copy_readers"),
        F.coalesce("copy_reads", F.lit(0)).cast("bigint").alias("copy_reads"),
        "last_copy_read",
    )


def shared_storage_drop_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_storage_drop_risk(
        *[read_table(spark, root, n) for n in ("access_log", "catalog_tables", "run_ledger", "data_files")]
    )
