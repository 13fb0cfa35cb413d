"""Jobs that keep durable tables: catalog state, ledger, clean logs, inventory.

Each job writes through ``SnapshotTable`` or ``AppendOnlyTable`` so that
rerunning it, or replaying part of its input, leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.functions.props import SOURCE_KEY, prop
from tablemove.functions.times import utc_date
from tablemove.operators.listing import catalog_entries, resolved_access
from tablemove.operators.tables import AppendOnlyTable, SnapshotTable
from tablemove.plans.changes import (
    current_state,
    distinct_events,
    partition_values,
    table_state_aggregates,
)
from tablemove.plans.ledger import ledger_with_durations
from tablemove.sources import DDL, read_table, schema_of
from tablemove.workspace import ensure_utc, new_area, unique_name

AGGREGATE_SCHEMA = (
    "table_id bigint, last struct<event_time:timestamp,event_id:bigint,table_full_name:string,event_type:string>, "
    "schema_version int, created_at timestamp"
)
PARTITION_SCHEMA = (
    "table_id bigint, partition_value string")
STATE_SCHEMA = (
    "table_id bigint, full_name string, schema_version int, partitions bigint, last_event_type string, "
    "last_event_time timestamp, created_at timestamp"
)


class CatalogState:
    """Current state per table, folded from change-feed events batch by batch.

    Two internal tables keep mergeable aggregates (latest event, largest
    version, first creation) and the set of partition values; the published
    state is derived from them and leaves out dropped tables.  Every merge is
    a max / min / set union, so arrival order and replays do not matter.
    """

    def __init__(self, spark: SparkSession, schema_name: str, folder: str):
        self.aggregates = SnapshotTable(spark, f"{schema_name}.table_aggregates", f"{folder}/aggregates",
                                        AGGREGATE_SCHEMA)
        self.partitions = SnapshotTable(spark, f"{schema_name}.table_partitions", f"{folder}/partitions",
                                        PARTITION_SCHEMA)
        self.state = SnapshotTable(spark, f"{schema_name}.table_state", f"{folder}/state", STATE_SCHEMA)

    def merge(self, events: DataFrame) -> None:
        ev = distinct_events(events)
        aggs = (
            self.aggregates.read()
            .unionByName(table_state_aggregates(ev))
            .groupBy("table_id")
            .agg(F.max("last").alias("last"), F.max("schema_version").alias("schema_version"),
                 F.min("created_at").alias("created_at"))
        )
        self.aggregates.publish(aggs)
        self.partitions.publish(self.partitions.read().unionByName(partition_values(ev)).distinct())
        self.state.publish(current_state(self.aggregates.read(), self.partitions.read()))

    def read(self) -> DataFrame:
        return self.state.read()


def _scratch_schema(spark: SparkSession, purpose: str) -> tuple[str, str]:
    area = new_area(spark, purpose)
    name = unique_name(purpose)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{area}/{name}'")
    return name, area


def apply_catalog_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Fold the whole change feed into a state table, in two arrival halves
    (late events land in the second) and with the first half applied twice."""
    ensure_utc(spark)
    schema, area = _scratch_schema(spark, "catalog_state")
    state = CatalogState(spark, schema, area)
    events = read_table(spark, root, "catalog_events")
    split = events.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    first = events.where(F.unix_micros("ingested_at") <= split)
    state.merge(first)
    state.merge(events.where(F.unix_micros("ingested_at") > split))
    state.merge(first)
    return state.read()


LEDGER_TABLE_SCHEMA = DDL["run_ledger"]


def record_ledger(spark: SparkSession, table: SnapshotTable, run_rows: DataFrame) -> None:
    """Merge the attempts of one or more runs into the durable ledger, keyed by attempt_id.

    The ledger is written once, however many runs there are, and ends up as if
    they had been merged one by one in run_id order: an attempt that several
    runs hold is taken from the last of them.
    """
    known = run_rows.where("attempt_id IS NOT NULL")
    last = known.groupBy("attempt_id").agg(F.max_by(F.struct(*run_rows.columns), F.coalesce("run_id", F.lit(-(2**63)))).alias("row")).select("row.*")
    unnamed = run_rows.where("attempt_id IS NULL").dropDuplicates(["run_id"])  # no key says that those of two runs are one attempt
    table.upsert(last.unionByName(unnamed), ["attempt_id"])


def record_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every run of the ledger into an empty ledger table."""
    schema, area = _scratch_schema(spark, "ledger")
    table = SnapshotTable(spark, f"{schema}.run_ledger", f"{area}/run_ledger", LEDGER_TABLE_SCHEMA)
    record_ledger(spark, table, read_table(spark, root, "run_ledger").where("run_id IS NOT NULL"))
    return ledger_with_durations(table.read())


INVENTORY_SCHEMA = (
    "table_id bigint, full_name string, table_type string, provider string, location string, owner string, "
    "is_deprecated boolean, source_of_copy string, n_partition_columns int"
)


def catalog_snapshot(catalog_tables: DataFrame) -> DataFrame:
    e = catalog_entries(catalog_tables)
    return e.select(
        "table_id",
        F.lower("full_name").alias("full_name"),
        "table_type",
        "provider",
        "location",
        F.col("owner_eff").alias("owner"),
        F.col("deprecated").alias("is_deprecated"),
        prop("properties", SOURCE_KEY).alias("source_of_copy"),
        F.size("partition_columns").cast("int").alias("n_partition_columns"),
    )


def ingest_catalog_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the listing as the inventory table, replacing any previous one."""
    schema, area = _scratch_schema(spark, "inventory")
    table = SnapshotTable(spark, f"{schema}.catalog_inventory", f"{area}/catalog_inventory", INVENTORY_SCHEMA)
    table.publish(catalog_snapshot(read_table(spark, root, "catalog_tables")))
    return table.read()


CLEAN_ACCESS_SCHEMA = (
    "request_id bigint, event_time timestamp, principal string, client string, action string, "
    "full_name string, status string, rows_read bigint, bytes_read bigint, duration_ms int, event_date date"
)
QUARANTINE_SCHEMA = DDL["access_log"] + ", reason string, event_date date"


def ingest_access_log(spark: SparkSession, raw: DataFrame, catalog_tables: DataFrame,
                      clean: AppendOnlyTable, quarantine: AppendOnlyTable) -> None:
    """Load raw access rows: resolved ones into ``clean``, the rest into ``quarantine``.

    One row per request_id; rerunning over the same input adds nothing.
    """
    rows = (
        resolved_access(raw, catalog_tables, keep_unmatched=True)
        .withColumn("event_date", utc_date("event_time"))
        .persist()
    )
    good = rows.where(F.col("full_name").isNotNull()).select(
        "request_id", "event_time", F.col("reader").alias("principal"), "client", "action", "full_name", "status",
        "rows_read", "bytes_read", "duration_ms", "event_date",
    )
    bad = rows.where(F.col("full_name").isNull()).select(
        *schema_of("access_log").fieldNames(),
        F.when(F.col("table_name").isNull(), F.lit("table_name is null"))
        .otherwise(F.lit("table_name matches no catalog table")).alias("reason"),
        "event_date",
    )
    try:
        clean.append_new(good)
        quarantine.append_new(bad)
    finally:
        rows.unpersist()


def ingest_access_log_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    area = new_area(spark, "access_ingest")
    clean = AppendOnlyTable(spark, f"{area}/clean", CLEAN_ACCESS_SCHEMA, ["event_date"], ["request_id"])
    quarantine = AppendOnlyTable(spark, f"{area}/quarantine", QUARANTINE_SCHEMA, ["event_date"], ["request_id"])
    ingest_access_log(spark, read_table(spark, root, "access_log"), read_table(spark, root, "catalog_tables"),
                      clean, quarantine)
    return clean.read().select(
        "request_id", "event_time", "event_date", "principal", "client", "action", "full_name", "status",
        "rows_read", "bytes_read", "duration_ms",
    )
