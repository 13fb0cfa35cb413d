"""Refreshing a clone: only differing partitions change, and every partition stays readable throughout."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from tablemove.operators import reconcile, refresh, transfer
from tablemove.workspace import new_area, unique_name

SCHEMA = "id int, note string, tags array<string>, cost double, day date, region string"
DAYS = [dt.date(2026, 3, d) for d in range(1, 6)]
SOURCE = [
    (1, "a", ["x", None], 1.0, DAYS[0], "eu"), (1, "a", ["x", None], 1.0, DAYS[0], "eu"), (2, None, [], float("nan"), DAYS[0], "us west/1%"),
    (3, "b", None, 0.5, DAYS[1], "eu"), (4, "c", ["y"], 0.5, None, "eu"), (5, "d", ["y"], 0.5, DAYS[3], None),
]
CLONE = [
    *SOURCE[:2], (2, None, [], float("nan"), DAYS[0], "us west/1%"), (2, None, [], float("nan"), DAYS[0], "us west/1%"),
    (3, "b", [], 0.5, DAYS[1], "eu"), (4, "c", ["y"], 0.25, None, "eu"), (9, "gone", None, None, DAYS[4], "eu"),
]


@pytest.fixture()
def tables(spark):
    area, schema = new_area(spark, "test"), unique_name("refresh")
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{area}/{schema}'")
    names = []
    for name, rows in (("source", SOURCE), ("clone", CLONE)):
        spark.sql(f"CREATE TABLE {schema}.{name} ({SCHEMA}) USING parquet PARTITIONED BY (day, region)")
        spark.createDataFrame(rows, SCHEMA).write.insertInto(f"{schema}.{name}")
        names.append(f"{schema}.{name}")
    return *names, f"{area}/{schema}/clone"


def files(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def same(spark, a, b):
    return reconcile.row_difference(spark.table(a), spark.table(b)).count() == 0


def test_only_differing_partitions_are_rewritten(spark, tables):
    source, clone, folder = tables
    before = files(folder)
    done = {(r.day, r.region): (r.action, r.rows_before, r.rows_after) for r in refresh.refresh_clone(spark, source, clone).collect()}
    assert done == {
        (DAYS[0], "eu"): ("kept", 2, 2), (DAYS[0], "us west/1%"): ("rewritten", 2, 1), (DAYS[1], "eu"): ("rewritten", 1, 1),
        (None, "eu"): ("rewritten", 1, 1), (DAYS[3], None): ("added", 0, 1), (DAYS[4], "eu"): ("removed", 1, 0),
    }
    assert same(spark, source, clone)
    after = files(folder)
    kept = {p: t for p, t in before.items() if "day=2026-03-01/region=eu" in p}
    assert kept and kept.items() <= after.items()
    # Nothing of the old rows or of the staging is left, so a repair of the partitions changes nothing.
    assert not glob.glob(f"{folder}/.refresh-*")
    spark.sql(f"MSCK REPAIR TABLE {clone} SYNC PARTITIONS")
    assert same(spark, source, clone)
    assert {r.action for r in refresh.refresh_clone(spark, source, clone).collect()} == {"kept"}
    assert files(folder) == after


@pytest.mark.parametrize("step", range(0, 14, 3))
def test_after_a_failure_every_partition_is_old_or_new(spark, tables, monkeypatch, step):
    source, clone, _ = tables
    alter, calls = refresh._alter_partition, []

    def failing(*args):
        calls.append(args)
        if len(calls) == step + 1:
            raise RuntimeError("made-up failure")
        alter(*args)

    monkeypatch.setattr(refresh, "_alter_partition", failing)
    with pytest.raises(RuntimeError):
        refresh.refresh_clone(spark, source, clone)
    by_part = lambda rows: {key: sorted(repr(r[:4]) for r in rows if r[4:] == key) for key in {r[4:] for r in rows}}
    found, old, new = by_part([tuple(r) for r in spark.table(clone).collect()]), by_part(CLONE), by_part(SOURCE)
    for key in old.keys() | new.keys():
        assert found.get(key) in (old.get(key), new.get(key))
    monkeypatch.setattr(refresh, "_alter_partition", alter)
    refresh.refresh_clone(spark, source, clone)
    spark.sql(f"MSCK REPAIR TABLE {clone} SYNC PARTITIONS")
    assert same(spark, source, clone)


def test_refuses_what_it_cannot_refresh(spark, tables):
    source, clone, _ = tables
    schema = clone.split(".")[0]
    spark.sql(f"CREATE TABLE {schema}.flat USING parquet AS SELECT * FROM {source}")
    spark.sql(f"CREATE TABLE {schema}.other (id int, day date) USING parquet PARTITIONED BY (day)")
    for table in ("flat", "other"):
        with pytest.raises(transfer.MigrationError, match="again"):
            refresh.refresh_clone(spark, source, f"{schema}.{table}")
