"""Who reads which table: usage reports built from the query access log.

All jobs resolve the logged table name to a catalog row and count each
request once.  Aggregations run with map-side partial aggregation, so the hot
table that takes a tenth of all rows is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablemove.functions.props import DEPRECATED_BY_KEY, prop
from tablemove.operators.listing import catalog_entries, resolved_access
from tablemove.plans.ledger import cutover_points
from tablemove.sources import read_table

READ = "SELECT"
WRITE_ACTIONS = ("INSERT", "MERGE", "UPDATE", "DELETE")


def deprecated_usage(access_log: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Reads, distinct readers and last read per deprecated table (0 when unused)."""
    deprecated = catalog_entries(catalog_tables).where("deprecated").select("full_name")
    reads = (
        resolved_access(access_log, catalog_tables, where=F.col("action") == READ)
        .join(deprecated, "full_name", "left_semi")
        .groupBy("full_name")
        .agg(
            F.count(F.lit(1)).alias("reads"),
            F.count_distinct("reader").alias("readers"),
            F.max("event_time").alias("last_read"),
        )
    )
    return deprecated.join(reads, "full_name", "left").select(
        "full_name",
        F.coalesce("reads", F.lit(0)).cast("bigint").alias("reads"),
        F.coalesce("readers", F.lit(0)).cast("bigint").alias("readers"),
        "last_read",
    )


def cutover_stragglers(
    access_log: DataFrame, catalog_tables: DataFrame, run_ledger: DataFrame
) -> DataFrame:
    """Readers still touching a source after its first completed migration."""
    cut = cutover_points(run_ledger)
    rows = resolved_access(access_log, catalog_tables)
    joined = rows.join(cut, rows["full_name"] == cut["source"], "inner").where(
        F.col("event_time") > F.col("cutover")
    )
    return joined.groupBy("source", "reader").agg(
        F.first("cut_destination").alias("destination"),
        F.count(F.lit(1)).alias("accesses"),
        F.max("event_time").alias("last_access"),
    ).select("source", "reader", "destination", "accesses", "last_access")


def stale_tables(
    access_log: DataFrame, catalog_tables: DataFrame, since: dt.datetime | str = "2026-04-01 00:00:00"
) -> DataFrame:
    """Source tables with no access at or after ``since`` (UTC)."""
    since_col = F.timestamp_micros(F.lit(_utc_micros(since)))
    usage = resolved_access(access_log, catalog_tables).groupBy("full_name").agg(
        F.max("event_time").alias("last_access"),
        F.count(F.lit(1)).alias("accesses"),
        F.max((F.col("event_time") >= since_col).cast("int")).alias("recent"),
    )
    sources = catalog_entries(catalog_tables).where(F.col("catalog_name") == "hive_metastore")
    return (
        sources.select("full_name", "table_type")
        .join(usage, "full_name", "left")
        .where(F.coalesce(F.col("recent"), F.lit(0)) == 0)
        .select(
            "full_name",
            "table_type",
            "last_access",
            F.coalesce("accesses", F.lit(0)).cast("bigint").alias("accesses"),
        )
    )


def _utc_micros(value: dt.datetime | str) -> int:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1_000_000)


def top_read_tables(access_log: DataFrame, catalog_tables: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most read tables (SELECT with status OK), ranked."""
    counts = (
        resolved_access(access_log, catalog_tables, where=(F.col("action") == READ) & (F.col("status") == "OK"))
        .groupBy("full_name")
        .agg(
            F.count(F.lit(1)).alias("reads"),
            F.coalesce(F.sum("bytes_read"), F.lit(0)).cast("bigint").alias("bytes_read"),
        )
    )
    top = counts.orderBy(F.desc("reads"), F.asc("full_name")).limit(k)
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("reads"), F.asc("full_name")))
    return top.select(rank.cast("int").alias("rank"), "full_name", "reads", "bytes_read")


def notify_readers(access_log: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Each reader of a deprecated table, with where to move."""
    deprecated = catalog_entries(catalog_tables).where("deprecated").select(
        "full_name", prop("properties", DEPRECATED_BY_KEY).alias("replacement")
    )
    rows = resolved_access(access_log, catalog_tables).join(deprecated, "full_name", "inner")
    return rows.groupBy("reader", "full_name").agg(
        F.first("replacement").alias("replacement"),
        F.count(F.lit(1)).alias("accesses"),
        F.max("event_time").alias("last_access"),
    ).select("reader", "full_name", "replacement", "accesses", "last_access")


def approx_distinct_readers(access_log: DataFrame, catalog_tables: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reads and a HyperLogLog++ estimate of distinct readers per table."""
    return (
        resolved_access(access_log, catalog_tables, where=F.col("action") == READ)
        .groupBy("full_name")
        .agg(
            F.count(F.lit(1)).alias("reads"),
            F.approx_count_distinct("reader", rsd).alias("readers_estimate"),
        )
    )


def approx_read_quantiles(access_log: DataFrame, catalog_tables: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of successful read durations per table.

    ``percentile_approx`` keeps a bounded summary per group, so the hot table
    costs no more memory than any other; the rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        resolved_access(
            access_log, catalog_tables,
            where=(F.col("action") == READ) & (F.col("status") == "OK") & F.col("duration_ms").isNotNull(),
        )
        .groupBy("full_name")
        .agg(F.count(F.lit(1)).alias("reads"), q.alias("q"))
        .select(
            "full_name",
            "reads",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_tables(access_log: DataFrame, catalog_tables: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most read tables in a single aggregation pass.

    Counting per table is a hash aggregation with map-side combining and
    spilling, so memory stays bounded; the per-table counts are exact, which
    is within any stated tolerance of an estimate.
    """
    counts = (
        resolved_access(access_log, catalog_tables, where=F.col("action") == READ)
        .groupBy("full_name")
        .agg(F.count(F.lit(1)).alias("reads_estimate"))
    )
    return counts.orderBy(F.desc("reads_estimate"), F.asc("full_name")).limit(k)


def reads_by_table_version(
    access_log: DataFrame, catalog_tables: DataFrame, catalog_events: DataFrame
) -> DataFrame:
    """Reads per table and the schema version the table had when read.

    The change feed is folded into version intervals per table (one row per
    version change, so few per table); each read then finds its interval by
    an equi-join on table_id plus a range condition.  Reads before any event
    see version 1.
    """
    from tablemove.plans.changes import version_intervals

    intervals = version_intervals(catalog_events)
    reads = resolved_access(access_log, catalog_tables, where=F.col("action") == READ).select(
        "request_id", "table_id", "full_name", "event_time"
    )
    cond = (
        (reads["table_id"] == intervals["iv_table_id"])
        & (reads["event_time"] >= intervals["valid_from"])
        & (intervals["valid_to"].isNull() | (reads["event_time"] < intervals["valid_to"]))
    )
    versioned = reads.join(intervals, cond, "left").select(
        "full_name", "event_time", F.coalesce("iv_version", F.lit(1)).cast("int").alias("schema_version")
    )
    return versioned.groupBy("full_name", "schema_version").agg(
        F.count(F.lit(1)).alias("reads"),
        F.min("event_time").alias("first_read"),
        F.max("event_time").alias("last_read"),
    )


def coaccess_groups(access_log: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Tables written by the same jobs, as connected groups."""
    from tablemove.operators.graph import connected_components

    writes = (
        resolved_access(
            access_log, catalog_tables,
            where=(F.col("status") == "OK") & F.col("action").isin(*WRITE_ACTIONS) & F.col("client").startswith("job-"),
        )
        .select("client", "full_name")
        .distinct()
    )
    labels = connected_components(writes, "full_name", "client")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("full_name"), F.col("label").alias("group_id"), "group_size"
    )


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def deprecated_usage_job(spark: SparkSession, root: str) -> DataFrame:
    return deprecated_usage(*_tables(spark, root, "access_log", "catalog_tables"))


def cutover_stragglers_job(spark: SparkSession, root: str) -> DataFrame:
    return cutover_stragglers(*_tables(spark, root, "access_log", "catalog_tables", "run_ledger"))


def stale_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_tables(*_tables(spark, root, "access_log", "catalog_tables"))


def top_read_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return top_read_tables(*_tables(spark, root, "access_log", "catalog_tables"))


def notify_readers_job(spark: SparkSession, root: str) -> DataFrame:
    return notify_readers(*_tables(spark, root, "access_log", "catalog_tables"))


def approx_distinct_readers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_readers(*_tables(spark, root, "access_log", "catalog_tables"))


def approx_read_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_read_quantiles(*_tables(spark, root, "access_log", "catalog_tables"))


def approx_top_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_tables(*_tables(spark, root, "access_log", "catalog_tables"))


def reads_by_table_version_job(spark: SparkSession, root: str) -> DataFrame:
    return reads_by_table_version(*_tables(spark, root, "access_log", "catalog_tables", "catalog_events"))


def coaccess_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return coaccess_groups(*_tables(spark, root, "access_log", "catalog_tables"))


def reader_cutover_progress(access_log: DataFrame, catalog_tables: DataFrame, run_ledger: DataFrame) -> DataFrame:
    """Weekly reads of each migrated source and of its copy, and the share moved.

    The pairs are each source and the destination of its latest completed
    table-level migration; ``cutover`` is the end of its first one.  Reads are
    SELECT rows.  The pair list is small (one row per migrated table) and
    joins the deduplicated access rows by name, so the log is scanned once
    and aggregated per (pair, week) with map-side combining.
    """
    from tablemove.plans.ledger import latest_completed_by_source

    pairs = latest_completed_by_source(run_ledger).select("source", "destination").join(
        cutover_points(run_ledger).select("source", "cutover"), "source"
    )
    roles = pairs.select(F.lower("source").alias("_name"), "source", "destination", "cutover",
                         F.lit(True).alias("_is_source")).unionByName(
        pairs.select(F.lower("destination").alias("_name"), "source", "destination", "cutover",
                     F.lit(False).alias("_is_source"))
    )
    reads = resolved_access(access_log, catalog_tables, where=F.col("action") == READ).select(
        F.lower("full_name").alias("_name"), "event_time"
    )
    week = F.date_trunc("week", F.col("event_time"))
    counted = reads.join(roles, "_name").groupBy("source", "destination", "cutover", week.alias("week")).agg(
        F.count(F.when(F.col("_is_source"), 1)).alias("source_reads"),
        F.count(F.when(~F.col("_is_source"), 1)).alias("copy_reads"),
    )
    return counted.select(
        "source", "destination", F.to_date("week").alias("week"), "source_reads", "copy_reads",
        (F.col("copy_reads") / (F.col("source_reads") + F.col("copy_reads"))).alias("moved_share"),
        (F.col("week") >= F.date_trunc("week", F.col("cutover"))).alias("after_cutover"),
    )


def reader_cutover_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return reader_cutover_progress(*_tables(spark, root, "access_log", "catalog_tables", "run_ledger"))
