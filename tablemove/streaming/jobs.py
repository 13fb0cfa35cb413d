"""Streaming jobs: dedupe the access log, track catalog state, usage alerts.

Every job takes the folder its input files arrive in and a folder for its
checkpoint and tables, and can be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.functions.props import SOURCE_KEY, prop
from tablemove.functions.times import utc_date, utc_hour
from tablemove.operators.listing import catalog_entries, resolved_access
from tablemove.operators.tables import AppendOnlyTable, SnapshotTable
from tablemove.plans.state import CatalogState
from tablemove.sources import DDL
from tablemove.streaming.runner import file_stream, run_available

DEDUPED_ACCESS_SCHEMA = DDL["access_log"] + ", event_date date"


def access_dedupe(spark: SparkSession, inbox: str, area: str) -> DataFrame:
    """Exactly one row per request_id in an append-only table, across restarts."""
    sink = AppendOnlyTable(spark, f"{area}/access_log", DEDUPED_ACCESS_SCHEMA, ["event_date"], ["request_id"])

    def handle(batch: DataFrame, _batch_id: int) -> None:
        sink.append_new(batch.dropDuplicates(["request_id"]).withColumn("event_date", utc_date("event_time")))

    run_available(file_stream(spark, inbox, "access_log"), f"{area}/_checkpoint", handle)
    return sink.read().drop("event_date")


def catalog_state(spark: SparkSession, inbox: str, area: str, schema_name: str) -> DataFrame:
    """Current state per table from the change feed, upserted per micro-batch."""
    state = CatalogState(spark, schema_name, area)

    def handle(batch: DataFrame, _batch_id: int) -> None:
        state.merge(batch)

    run_available(file_stream(spark, inbox, "catalog_events"), f"{area}/_checkpoint", handle)
    return state.read().drop("created_at")


READ_SCHEMA = (
    "request_id bigint, full_name string, reader string, event_time timestamp, action string, event_date date"
)


def _deprecated(catalog_tables: DataFrame) -> DataFrame:
    return catalog_entries(catalog_tables).where("deprecated").select("full_name")


def _resolved_batch(batch: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    rows = resolved_access(batch, catalog_tables).join(_deprecated(catalog_tables), "full_name", "left_semi")
    return rows.select("request_id", "full_name", "reader", "event_time", "action",
                       utc_date("event_time").alias("event_date"))


def deprecated_usage(spark: SparkSession, inbox: str, area: str, schema_name: str, catalog_tables: DataFrame,
                     max_delay_seconds: int = 7200) -> DataFrame:
    """Hourly reads and distinct readers of deprecated tables.

    A read delivered more than ``max_delay_seconds`` after it happened is too
    late and ignored.  Counted reads are kept once per request_id; each batch
    then recomputes only the (table, hour) rows it touched and upserts them.
    """
    reads = AppendOnlyTable(spark, f"{area}/reads", READ_SCHEMA, ["event_date"], ["request_id"])
    result = SnapshotTable(spark, f"{schema_name}.hourly_usage", f"{area}/hourly_usage",
                           "full_name string, hour timestamp, reads bigint, readers bigint")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        on_time = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) <= F.lit(max_delay_seconds * 1_000_000)
        fresh = _resolved_batch(batch.where(on_time & (F.col("action") == "SELECT")), catalog_tables)
        fresh = fresh.persist()
        reads.append_new(fresh.dropDuplicates(["request_id"]))
        touched = fresh.select("full_name", utc_hour("event_time").alias("hour")).distinct()
        counts = (
            reads.read_partitions(reads.partition_values(fresh))
            .select("full_name", "reader", utc_hour("event_time").alias("hour"))
            .join(touched, ["full_name", "hour"], "left_semi")
            .groupBy("full_name", "hour")
            .agg(F.count(F.lit(1)).alias("reads"), F.count_distinct("reader").alias("readers"))
        )
        result.upsert(counts, ["full_name", "hour"])
        fresh.unpersist()

    run_available(file_stream(spark, inbox, "access_log"), f"{area}/_checkpoint", handle)
    return result.read()


def cutover_alerts(spark: SparkSession, inbox: str, area: str, schema_name: str,
                   catalog_tables: DataFrame) -> DataFrame:
    """One alert per (deprecated table, reader, UTC day) still accessing it."""
    seen = AppendOnlyTable(spark, f"{area}/accesses", READ_SCHEMA, ["event_date"], ["request_id"])
    alerts = SnapshotTable(
        spark, f"{schema_name}.cutover_alerts", f"{area}/cutover_alerts",
        "full_name string, reader string, day date, accesses bigint, first_access timestamp",
    )

    def handle(batch: DataFrame, _batch_id: int) -> None:
        fresh = _resolved_batch(batch, catalog_tables).persist()
        seen.append_new(fresh.dropDuplicates(["request_id"]))
        touched = fresh.select("full_name", "reader", F.col("event_date").alias("day")).distinct()
        counts = (
            seen.read_partitions(seen.partition_values(fresh)).withColumnRenamed("event_date", "day")
            .join(touched, ["full_name", "reader", "day"], "left_semi")
            .groupBy("full_name", "reader", "day")
            .agg(F.count(F.lit(1)).alias("accesses"), F.min("event_time").alias("first_access"))
        )
        alerts.upsert(counts, ["full_name", "reader", "day"])
        fresh.unpersist()

    run_available(file_stream(spark, inbox, "access_log"), f"{area}/_checkpoint", handle)
    return alerts.read()


TRIGGER_SCHEMA = (
    "destination string, event_id bigint, event_time timestamp, need string, event_date date"
)

#: What a synced destination needs after each kind of change to its source.
NEEDS = {"APPEND_FILES": "refresh", "ADD_PARTITION": "repair_partitions", "ALTER_COLUMNS": "reregister"}


def synced_copies(catalog_tables: DataFrame) -> DataFrame:
    """External copies with ``migration.source`` and their source's table_id."""
    e = catalog_entries(catalog_tables)
    copies = e.where((F.col("table_type") == "EXTERNAL") & prop("properties", SOURCE_KEY).isNotNull()).select(
        F.col("full_name").alias("destination"), prop("properties", SOURCE_KEY).alias("_src"),
        F.col("created_at").alias("copy_created_at"),
    )
    sources = e.select(F.col("full_name").alias("_src"), F.col("table_id").alias("source_table_id"))
    return copies.join(sources, "_src").drop("_src")


def resync_triggers(spark: SparkSession, inbox: str, area: str, catalog_tables: DataFrame) -> DataFrame:
    """Which synced destinations need a refresh, partition repair or re-registration."""
    sink = AppendOnlyTable(spark, f"{area}/triggers", TRIGGER_SCHEMA, ["event_date"], ["destination", "event_id"])
    copies = synced_copies(catalog_tables)
    need = F.create_map(*[x for kv in NEEDS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])

    def handle(batch: DataFrame, _batch_id: int) -> None:
        ev = batch.dropDuplicates(["event_id"]).where(F.col("event_type").isin(*NEEDS))
        hits = ev.join(copies, ev["table_id"] == copies["source_table_id"]).where(
            F.col("event_time") > F.col("copy_created_at")
        )
        sink.append_new(hits.select("destination", "event_id", "event_time", need[F.col("event_type")].alias("need"),
                                    utc_date("event_time").alias("event_date")))

    run_available(file_stream(spark, inbox, "catalog_events"), f"{area}/_checkpoint", handle)
    return sink.read().drop("event_date")
