"""Declared schemas of the control tables and a reader that uses them.

Declaring the schema keeps reads free of inference and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_KV = "array<struct<key:string,value:string>>"

DDL: dict[str, str] = dict(
    {
        "access_log": (
            "request_id bigint, event_time timestamp, ingested_at timestamp, "
            "principal string, client string, action string, table_name string, "
            "status string, rows_read bigint, bytes_read bigint, duration_ms int, "
            "query_text string"
        ),
        "catalog_tables": (
            "table_id bigint, catalog_name string, schema_name string, "
            "table_name string, table_type string, provider string, location string, "
            "partition_columns array<string>, num_buckets int, "
            f"bucket_columns array<string>, owner string, comment string, properties {_KV}, "
            "view_text string, depends_on array<string>, created_at timestamp, "
            "last_altered timestamp, snapshot_at timestamp"
        ),
        "table_columns": (
            "table_id bigint, ordinal int, column_name string, data_type string, "
            "nullable boolean, comment string, is_partition boolean"
        ),
        "catalog_schemas": (
            "schema_id bigint, catalog_name string, schema_name string, location string, "
            f"owner string, properties {_KV}, created_at timestamp"
        ),
        "data_files": (
            "file_path string, size_bytes bigint, modified_at timestamp, "
            "record_count bigint, listed_at timestamp"
        ),
        "catalog_events": (
            "event_id bigint, event_time timestamp, ingested_at timestamp, table_id bigint, "
            "table_full_name string, event_type string, schema_version int, "
            "partition_value string, detail string, actor string"
        ),
        "migration_manifest": (
            "seq bigint, name string, migration_type string, source_schema string, "
            "source_table string, destination_catalog string, destination_schema string, "
            "destination_table string, owner string, sync_as_external boolean"
        ),
        "run_ledger": (
            "attempt_id bigint, run_id bigint, seq bigint, name string, "
            "migration_type string, action string, source string, destination string, "
            "status string, rows_copied bigint, shares_storage boolean, error string, "
            "warning string, start_time timestamp, end_time timestamp"
        ),
        "principals": (
            "principal_name string, kind string, display_name string, "
            "member_of array<string>, active boolean, created_at timestamp"
        ),
        "app_logs": (
            "log_id bigint, logged_at timestamp, service string, host string, level string, "
            "message string, trace_id string, latency_ms double, "
            f"attrs {_KV}, cost_usd decimal(18,6), log_date date"
        ),
        "file_changes": (
            "change_id bigint, table_id bigint, version bigint, committed_at timestamp, action string, "
            "file_path string, size_bytes bigint, record_count bigint"
        ),
        "table_grants": (
            "grant_id bigint, object_type string, object_name string, principal string, privilege string, "
            "granted_by string, granted_at timestamp"
        ),
        "saved_queries": "query_id bigint, client string, author string, sql_text string, saved_at timestamp",
        "table_rows": f"table_full_name string, row_key bigint, partition_value string, fields {_KV}",
    }
)
DDL["app_logs_moved"] = DDL["app_logs"]


def as_struct(schema: StructType | str) -> StructType:
    """A StructType from a DDL string (needs an active session) or as given."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def schema_of(name: str) -> StructType:
    """Declared schema of control table ``name``."""
    return as_struct(DDL[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read control table ``name`` stored as ``<root>/<name>.parquet``."""
    reader = spark.read
    if name in DDL:
        reader = reader.schema(DDL[name])
    return reader.parquet(table_path(root, name))
