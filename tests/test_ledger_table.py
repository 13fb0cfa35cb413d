"""The durable ledger after merges of several runs at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablemove.operators.tables import SnapshotTable
from tablemove.plans.state import LEDGER_TABLE_SCHEMA, record_ledger, record_ledger_job
from tablemove.workspace import new_area, unique_name


def _rows(spark, rows):
    columns = ["run_id", "attempt_id", "status"]
    given = spark.createDataFrame(rows, "run_id bigint, attempt_id bigint, status string")
    empty = spark.createDataFrame([], LEDGER_TABLE_SCHEMA)
    return given.select(*(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema))


def test_the_last_run_wins_and_replays_change_nothing(spark):
    name, area = unique_name("ledger_test"), new_area(spark, "ledger_test")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{area}/{name}'")
    table = SnapshotTable(spark, f"{name}.ledger", f"{area}/ledger", LEDGER_TABLE_SCHEMA)
    runs = _rows(spark, [(2, 1, "completed"), (1, 1, "failed"), (1, 2, "failed"), (3, 3, "completed")])
    for _ in range(2):
        record_ledger(spark, table, runs)
        found = {(r.attempt_id, r.run_id, r.status) for r in table.read().collect()}
        assert found == {(1, 2, "completed"), (2, 1, "failed"), (3, 3, "completed")}
        assert table.read().count() == 3


def test_many_runs_are_written_once(spark, tmp_path, monkeypatch):
    _rows(spark, [(run, run, "completed") for run in range(5)]).write.parquet(f"{tmp_path}/run_ledger.parquet")
    written = []
    publish = SnapshotTable.publish
    monkeypatch.setattr(SnapshotTable, "publish", lambda table, df: (written.append(1), publish(table, df)))
    assert record_ledger_job(spark, str(tmp_path)).count() == 5
    assert len(written) == 1
