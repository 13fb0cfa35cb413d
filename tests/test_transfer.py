"""State tests of the catalog transfers on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import pytest

from tablemove.operators import reconcile, transfer
from tablemove.operators.catalog import describe, table_profile
from tablemove.workspace import new_area, unique_name

SCHEMA = ("log_id bigint, logged_at timestamp, message string, latency_ms double, "
          "attrs array<struct<key:string,value:string>>, cost_usd decimal(18,6), log_date date")
D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
ROWS = [
    (1, dt.datetime(2026, 3, 1, 1, 2, 3, 123456), "  padded  ", 1.5, [("k", "v")], decimal.Decimal("0.000001"), D1),
    (1, dt.datetime(2026, 3, 1, 1, 2, 3, 123456), "  padded  ", 1.5, [("k", "v")], decimal.Decimal("0.000001"), D1),
    (2, None, "Grüße, 世界", float("nan"), [], None, D1),
    (3, dt.datetime(2026, 3, 2), None, None, [("k", None)], decimal.Decimal("12.500000"), D2),
    (4, dt.datetime(2026, 3, 2), "no date", 2.0, [], decimal.Decimal("-1.000000"), None),
]


@pytest.fixture()
def area(spark):
    return new_area(spark, "test")


def _schema(spark, area, prefix):
    name = unique_name(prefix)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{area}/{name}'")
    return name


def _external(spark, area, schema, table="logs"):
    path = f"{area}/lake/{schema}_{table}"
    spark.createDataFrame(ROWS, SCHEMA).write.partitionBy("log_date").parquet(path)
    spark.sql(f"CREATE TABLE {schema}.{table} ({SCHEMA.replace(', log_date date', '')}, log_date date) "
              f"USING parquet PARTITIONED BY (log_date) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {schema}.{table} RECOVER PARTITIONS")
    return f"{schema}.{table}", path


def _managed(spark, schema, table="logs", comment="application logs"):
    name = f"{schema}.{table}"
    spark.sql(f"CREATE TABLE {name} ({SCHEMA}) USING parquet PARTITIONED BY (log_date) "
              f"COMMENT '{comment}' TBLPROPERTIES ('retention_days' = '30', 'migration.owner' = 'old')")
    spark.createDataFrame(ROWS, SCHEMA).write.insertInto(name)
    return name


def _files(path):
    return sorted(p for p in glob.glob(f"{path}/**/*", recursive=True) if os.path.isfile(p))


def _same_rows(spark, a, b):
    return reconcile.row_difference(spark.table(a), spark.table(b)).count() == 0


def test_sync_writes_no_data_and_shares_the_location(spark, area):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    src, path = _external(spark, area, src_schema)
    before = _files(path)
    e = transfer.sync_table(spark, src, f"{dst_schema}.logs", "data_team")
    assert e.status == "completed", e.error
    assert e.shares_storage and e.rows_copied == 0
    assert _files(path) == before
    dst = describe(spark, f"{dst_schema}.logs")
    assert dst.location.rstrip("/").endswith(path.split(":", 1)[-1].rstrip("/"))
    assert dst.properties["migration.source"] == src and dst.properties["migration.owner"] == "data_team"
    assert _same_rows(spark, src, f"{dst_schema}.logs")
    again = transfer.sync_table(spark, src, f"{dst_schema}.logs", "data_team")
    assert again.status == "completed" and again.warning


def test_sync_refuses_managed_without_as_external_and_foreign_destination(spark, area):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    src = _managed(spark, src_schema)
    refused = transfer.sync_table(spark, src, f"{dst_schema}.logs", "t")
    assert refused.status == "failed" and "as_external" in refused.error
    shared = transfer.sync_table(spark, src, f"{dst_schema}.logs", "t", as_external=True)
    assert shared.status == "completed" and shared.shares_storage
    other = _managed(spark, src_schema, "other")
    clash = transfer.sync_table(spark, other, f"{dst_schema}.logs", "t", as_external=True)
    assert clash.status == "failed"
    assert _same_rows(spark, src, f"{dst_schema}.logs")


def test_clone_is_independent_of_its_source(spark, area):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    src = _managed(spark, src_schema)
    expected = spark.createDataFrame(ROWS, SCHEMA)
    e = transfer.deep_clone(spark, src, f"{dst_schema}.logs", "crm")
    assert e.status == "completed", e.error
    assert e.rows_copied == len(ROWS) and e.shares_storage is False
    spark.sql(f"DROP TABLE {src}")
    copy = spark.table(f"{dst_schema}.logs")
    assert reconcile.row_difference(expected, copy).count() == 0
    info = describe(spark, f"{dst_schema}.logs")
    assert info.partition_columns == ["log_date"] and info.comment == "application logs"
    assert info.properties["retention_days"] == "30" and info.properties["migration.owner"] == "crm"


def test_clone_replaces_and_a_failed_replace_keeps_the_old_table(spark, area):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    src = _managed(spark, src_schema)
    dst = f"{dst_schema}.logs"
    assert transfer.deep_clone(spark, src, dst, "crm").status == "completed"
    assert transfer.deep_clone(spark, src, dst, "crm").status == "completed"
    assert spark.table(dst).count() == len(ROWS)
    failed = transfer.deep_clone(spark, f"{src_schema}.missing", dst, "crm")
    assert failed.status == "failed"
    assert _same_rows(spark, src, dst)
    assert transfer.deep_clone(spark, src, src, "crm").status == "failed"
    assert transfer.deep_clone(spark, src, "no_such_schema_here.logs", "crm").status == "failed"


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_convert_format_keeps_every_value(spark, area, fmt):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    src = _managed(spark, src_schema)
    e = transfer.convert_format(spark, src, f"{dst_schema}.logs_{fmt}", fmt)
    assert e.status == "completed", e.error
    assert _same_rows(spark, src, f"{dst_schema}.logs_{fmt}")


def test_csv_refuses_nested_columns(spark, area):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    src = _managed(spark, src_schema)
    e = transfer.convert_format(spark, src, f"{dst_schema}.logs_csv", "csv")
    assert e.status == "failed" and "attrs" in e.error


@pytest.mark.parametrize("max_file_bytes", [None, 1 << 20])
def test_compaction_keeps_rows_and_reduces_files(spark, area, max_file_bytes):
    schema = _schema(spark, area, "src")
    name = f"{schema}.logs"
    spark.sql(f"CREATE TABLE {name} ({SCHEMA}) USING parquet PARTITIONED BY (log_date)")
    spark.createDataFrame(ROWS * 20, SCHEMA).repartition(12).write.insertInto(name)
    before = spark.table(name).inputFiles()
    e = transfer.compact_table(spark, name, max_file_bytes=max_file_bytes)
    assert e.status == "completed", e.error
    after = spark.table(name).inputFiles()
    assert len(after) == 3 < len(before)
    assert reconcile.row_difference(spark.createDataFrame(ROWS * 20, SCHEMA), spark.table(name)).count() == 0


def test_the_later_of_a_clone_and_a_sync_wins(spark, area):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    source, _ = _external(spark, area, src_schema)
    copy = f"{dst_schema}.logs"
    transfer.deprecate(spark, source, "elsewhere", "Deprecated - moved to elsewhere")
    assert transfer.deep_clone(spark, source, copy, "team").status == "completed"
    spark.createDataFrame(ROWS[:2], SCHEMA).write.insertInto(source)
    entry = transfer.sync_table(spark, source, copy, "team", replace=True)
    assert (entry.status, entry.error) == ("completed", None)
    assert not describe(spark, copy).is_managed and not (describe(spark, copy).comment or "").startswith("Deprecated")
    assert spark.table(copy).count() == spark.table(source).count() == len(ROWS) + 2
    assert transfer.sync_table(spark, source, copy, "team").warning == "destination existed; refreshed"
    assert transfer.deep_clone(spark, source, copy, "team").status == "completed"
    assert describe(spark, copy).is_managed
    assert transfer.sync_table(spark, source, copy, "team").status == "failed"


@pytest.mark.parametrize("step", [1, 2])
def test_a_failed_replacement_leaves_the_old_table(spark, area, monkeypatch, step):
    schema = _schema(spark, area, "swap")
    old = _managed(spark, schema)
    spark.sql(f"CREATE TABLE {schema}.staged USING parquet AS SELECT 1 AS x")
    repair, calls = transfer.repair_partitions, []

    def failing(*args, **kwargs):
        calls.append(args)
        if len(calls) == step:
            raise RuntimeError("made-up failure")
        return repair(*args, **kwargs)

    monkeypatch.setattr(transfer, "repair_partitions", failing)
    with pytest.raises(RuntimeError):
        transfer.swap_in(spark, f"{schema}.staged", old, None)
    assert spark.table(old).count() == len(ROWS)


def test_resync_takes_new_columns_and_keeps_the_old_table_on_failure(spark, area, monkeypatch):
    src_schema, dst_schema = _schema(spark, area, "src"), _schema(spark, area, "dst")
    source, _ = _external(spark, area, src_schema)
    copy = f"{dst_schema}.logs"
    assert transfer.sync_table(spark, source, copy, "team").status == "completed"
    spark.sql(f"ALTER TABLE {source} ADD COLUMNS (added string)")
    with monkeypatch.context() as patched:
        patched.setattr(transfer, "_create_table", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            transfer.resync_table(spark, copy)
    assert spark.table(copy).count() == len(ROWS) and "added" not in spark.table(copy).columns
    transfer.resync_table(spark, copy)
    assert "added" in spark.table(copy).columns and _same_rows(spark, source, copy)
    assert describe(spark, copy).properties["migration.owner"] == "team"


def test_deprecation_keeps_the_first_comment(spark, area):
    source = _managed(spark, _schema(spark, area, "src"))
    for place in ("first", "it's `second`"):
        transfer.deprecate(spark, source, place, f"Deprecated - moved to {place}")
    info = describe(spark, source)
    assert info.comment == "Deprecated - moved to it's `second`" and transfer.own_comment(info) == "application logs"
    assert info.properties["migration.deprecated_by"] == "it's `second`" and info.properties["retention_days"] == "30"
    assert spark.table(source).count() == len(ROWS)


def test_table_profile_of_a_small_table(spark, area):
    name = _managed(spark, _schema(spark, area, "src"))
    found = {(r.section, r.item, r.attribute): r.value for r in table_profile(spark, name).collect()}
    assert found["table", "logs", "rows"] == "5" and found["table", "logs", "comment"] == "application logs"
    nulls = {item: value for (section, item, attribute), value in found.items() if attribute == "nulls"}
    assert nulls == {"log_id": "0", "logged_at": "1", "message": "1", "latency_ms": "1", "attrs": "0", "cost_usd": "1", "log_date": "1"}
    assert found["column", "cost_usd", "type"] == "decimal(18,6)" and found["partitioning", "log_date", "position"] == "1"
    assert found["property", "retention_days", "value"] == "30"
