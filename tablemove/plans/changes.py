"""Reports over the catalog change feed.

The feed arrives late and with repeats, so every job first keeps one row per
event_id and then orders events by (event_time, event_id).  "Last event"
lookups are ``max`` over a struct with that order: a bounded aggregation, so a
table with a huge number of events is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablemove.sources import read_table

EVENT_ORDER = ("event_time", "event_id")


def distinct_events(catalog_events: DataFrame) -> DataFrame:
    """Rows delivered twice share an event_id and are identical; keep one."""
    return catalog_events.dropDuplicates(["event_id"])


def table_state_aggregates(events: DataFrame) -> DataFrame:
    """Mergeable per-table aggregates of a set of events.

    ``last`` is the latest (event_time, event_id, full name, type) struct,
    ``created_at`` the earliest CREATE_TABLE time and ``schema_version`` the
    largest version seen.  Merging two such rows for one table is again a
    max / min, which is what lets the streaming job update state batch by batch.
    """
    last = F.max(F.struct(*EVENT_ORDER, F.col("table_full_name"), F.col("event_type")))
    return events.groupBy("table_id").agg(
        last.alias("last"),
        F.max("schema_version").alias("schema_version"),
        F.min(F.when(F.col("event_type") == "CREATE_TABLE", F.col("event_time"))).alias("created_at"),
    )


def current_state(aggregates: DataFrame, partitions: DataFrame) -> DataFrame:
    """Publishable state: one row per table whose last event is not a drop."""
    counts = partitions.groupBy("table_id").agg(F.count(F.lit(1)).alias("partitions"))
    return (
        aggregates.where(F.col("last.event_type") != "DROP_TABLE")
        .join(counts, "table_id", "left")
        .select(
            "table_id",
            F.col("last.table_full_name").alias("full_name"),
            F.col("schema_version").cast("int").alias("schema_version"),
            F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
            F.col("last.event_type").alias("last_event_type"),
            F.col("last.event_time").alias("last_event_time"),
            "created_at",
        )
    )


def partition_values(events: DataFrame) -> DataFrame:
    return (
        events.where((F.col("event_type") == "ADD_PARTITION") & F.col("partition_value").isNotNull())
        .select("table_id", "partition_value")
        .distinct()
    )


def apply_catalog_events_df(catalog_events: DataFrame) -> DataFrame:
    """Current state per table from the whole feed (order-independent)."""
    ev = distinct_events(catalog_events)
    return current_state(table_state_aggregates(ev), partition_values(ev))


def table_state_history(catalog_events: DataFrame) -> DataFrame:
    """Validity intervals of each table's schema version.

    Only the first event and ALTER_COLUMNS events matter, so the window that
    orders versions runs over a handful of rows per table.
    """
    ev = distinct_events(catalog_events)
    # Version 1 begins at the first event; when that event is itself an
    # ALTER_COLUMNS, version 1 still comes first (step 0) and ends there.
    first = ev.groupBy("table_id").agg(F.min(F.struct(*EVENT_ORDER)).alias("f")).select(
        "table_id", F.col("f.event_time").alias("t"), F.col("f.event_id").alias("eid"),
        F.lit(0).alias("step"), F.lit(1).alias("v"),
    )
    alters = ev.where(F.col("event_type") == "ALTER_COLUMNS").select(
        "table_id", F.col("event_time").alias("t"), F.col("event_id").alias("eid"),
        F.lit(1).alias("step"), F.col("schema_version").alias("v"),
    )
    starts = first.unionByName(alters).groupBy("table_id", "v").agg(
        F.min(F.struct("t", "eid", "step")).alias("s")
    )
    w = Window.partitionBy("table_id").orderBy(F.col("s"))
    drops = ev.where(F.col("event_type") == "DROP_TABLE").groupBy("table_id").agg(
        F.max("event_time").alias("dropped_at")
    )
    return (
        starts.select(
            "table_id",
            F.col("v").cast("int").alias("schema_version"),
            F.col("s.t").alias("valid_from"),
            F.lead(F.col("s.t")).over(w).alias("valid_to"),
        )
        .join(drops, "table_id", "left")
    )


def version_intervals(catalog_events: DataFrame) -> DataFrame:
    """Per table, intervals [valid_from, valid_to) of constant schema_version.

    The version at time t is that of the latest event at or before t (ties by
    larger event_id).  Consecutive events with the same version are merged, so
    the result has one row per version change.

    A table's events are compared with their predecessor inside hour buckets,
    so a table with a large share of the feed is spread over many tasks.  The
    first event of a bucket is compared with the last event of the table's
    previous non-empty bucket, found by a window over one row per bucket.
    """
    ev = distinct_events(catalog_events).select(
        "table_id", "event_time", "event_id", "schema_version",
        F.date_trunc("hour", "event_time").alias("_bucket"),
    )
    in_bucket = Window.partitionBy("table_id", "_bucket").orderBy(*EVENT_ORDER)
    ev = ev.select(
        "*",
        F.lag("schema_version").over(in_bucket).alias("_prev"),
        F.lag(F.lit(True)).over(in_bucket).isNull().alias("_first"),
    )
    buckets = ev.groupBy("table_id", "_bucket").agg(
        F.max(F.struct(*EVENT_ORDER, "schema_version"))["schema_version"].alias("_last")
    )
    by_bucket = Window.partitionBy("table_id").orderBy("_bucket")
    before = buckets.select(
        "table_id", "_bucket", F.lag("_last").over(by_bucket).alias("_before")
    )
    prev = F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_prev"))
    changes = (
        ev.join(before, ["table_id", "_bucket"], "left")
        .where(prev.isNull() | (prev != F.col("schema_version")))
    )
    w = Window.partitionBy("table_id").orderBy(*EVENT_ORDER)
    return changes.select(
        F.col("table_id").alias("iv_table_id"),
        F.col("schema_version").alias("iv_version"),
        F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(w).alias("valid_to"),
    )


def schema_change_history(catalog_events: DataFrame) -> DataFrame:
    ev = distinct_events(catalog_events)
    late = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) > F.lit(3_600_000_000)
    return ev.groupBy("table_id").agg(
        F.max(F.struct(*EVENT_ORDER, F.col("table_full_name")))["table_full_name"].alias("full_name"),
        F.count(F.when(F.col("event_type") == "ALTER_COLUMNS", 1)).alias("alter_count"),
        F.count(F.when(F.col("event_type") == "ADD_PARTITION", 1)).alias("partition_adds"),
        F.count(F.when(F.col("event_type") == "APPEND_FILES", 1)).alias("appends"),
        F.max("event_time").alias("last_change"),
        F.count(F.when(late, 1)).alias("late_events"),
    )


def table_state_history_job(spark: SparkSession, root: str) -> DataFrame:
    return table_state_history(read_table(spark, root, "catalog_events"))


def schema_change_history_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_change_history(read_table(spark, root, "catalog_events"))
