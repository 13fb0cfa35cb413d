"""Dropping sources, new grants, rewritten queries and outdated clones, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from tablemove.operators.catalog import describe, table_exists
from tablemove.operators.retire import retire_sources
from tablemove.operators.transfer import deep_clone, sync_table
from tablemove.plans.clones import outdated_clones
from tablemove.sources import schema_of
from tablemove.workspace import unique_name

T0 = dt.datetime(2026, 3, 1)


def _moved(spark, source, destination, action="DEEP_CLONE", start=T0):
    return spark.createDataFrame([(1, 1, 1, None, action, action, source, destination, "completed", None, None, None, None, start, start)], schema_of("run_ledger"))


def test_only_sources_with_an_equal_copy_of_their_own_go(spark):
    old, new = unique_name("old"), unique_name("new")
    for schema in (old, new):
        spark.sql(f"CREATE DATABASE {schema}")
    names = ["same", "shared", "changed", "wider", "inside", "alone"]
    for name in names:
        spark.sql(f"CREATE TABLE {old}.{name} USING parquet PARTITIONED BY (p) AS SELECT id % 3 AS a, 'x y' AS p FROM range(9)")
    folder = describe(spark, f"{old}.same").location.removeprefix("file:")
    assert deep_clone(spark, f"{old}.same", f"{new}.same", "team").status == "completed"
    assert sync_table(spark, f"{old}.shared", f"{new}.shared", "team", as_external=True).status == "completed"
    spark.sql(f"CREATE TABLE {new}.changed USING parquet AS SELECT id % 2 AS a, 'x y' AS p FROM range(9)")
    spark.sql(f"CREATE TABLE {new}.wider USING parquet AS SELECT *, 1 AS b FROM {old}.wider")
    # A table in a folder of its own, with a partition that lies in the source's.
    spark.sql(f"CREATE TABLE {new}.inside (a BIGINT, p STRING) USING parquet PARTITIONED BY (p)")
    spark.sql(f"ALTER TABLE {new}.inside ADD PARTITION (p = 'x y') LOCATION '{describe(spark, f'{old}.inside').location}/p=x y'")
    pairs = [(f"{old}.{name}", f"{new}.{name}") for name in names]
    found = {r.source.split(".")[1]: tuple(r)[2:] for r in retire_sources(spark, pairs).collect()}
    assert found == {
        "same": (True, None, None, 9), "shared": (False, "shared_storage", 9, 9), "changed": (False, "copy_differs", 9, 9),
        "wider": (False, "copy_differs", 9, 9), "inside": (False, "shared_storage", 9, 9), "alone": (False, "no_copy", 9, None),
    }
    assert not table_exists(spark, f"{old}.same") and not os.path.exists(folder)
    assert retire_sources(spark, pairs[:1]).first().reason == "no_source"


def test_clones_lack_what_changed_since(spark):
    change = lambda i, version, action, path, size=None: (i, 7, version, T0 + dt.timedelta(hours=version), action, path, size, None)
    changes = [
        change(1, 0, "ADD", "kept", 1), change(2, 0, "ADD", "dropped", 2), change(3, 1, "REMOVE", "dropped"), change(3, 1, "REMOVE", "dropped"),
        change(4, 1, "ADD", "new", 4), change(4, 1, "ADD", "new", 4), change(5, 1, "ADD", "brief", 8), change(6, 2, "REMOVE", "brief"),
        change(7, 1, "REMOVE", "kept"), change(8, 2, "ADD", "kept", 16), change(9, 2, "ADD", "unsized"),
    ]
    table = {"table_id": 7, "catalog_name": "hive_metastore", "schema_name": "s", "table_name": "t"}
    tables = spark.createDataFrame([table], schema_of("catalog_tables"))
    ledger = _moved(spark, "hive_metastore.s.t", "main.s.t").union(_moved(spark, "hive_metastore.s.gone", "main.s.gone"))
    found = {r.destination: tuple(r)[3:] for r in outdated_clones(ledger, tables, spark.createDataFrame(changes, schema_of("file_changes"))).collect()}
    assert found == {"main.s.t": (2, 4, 1), "main.s.gone": (None, None, None)}
