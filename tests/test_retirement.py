"""Drop readiness and shared-storage risk on small hand-built catalogs."""

from __future__ import annotations

import datetime as dt

from tablemove.plans.retirement import drop_readiness, shared_storage_drop_risk
from tablemove.sources import DDL

T0 = dt.datetime(2026, 3, 1)
RECENT = dt.datetime(2026, 6, 20)


def _table(i, schema, name, location, catalog="hive_metastore", ttype="EXTERNAL"):
    return (i, catalog, schema, name, ttype, "parquet", location, [], None, [], "o", None, [], None, [],
            T0, T0, T0)


def _attempt(i, source, destination, action="DEEP_CLONE", status="completed", shares=False):
    return (i, 1, i, "e", "DEEP_CLONE", action, source, destination, status, 10, shares, None, None,
            T0, T0 + dt.timedelta(minutes=1))


def test_each_source_gets_its_first_blocker(spark):
    tables = spark.createDataFrame(
        [
            _table(1, "s", "ok", "/lake/s/ok"),
            _table(2, "s", "busy", "/lake/s/busy"),
            _table(3, "s", "nocopy", "/lake/s/nocopy"),
            _table(4, "s", "shared", "/lake/s/shared"),
            _table(5, "s", "inner", "/lake/s/shared/inner"),  # nested in another table's folder
            _table(6, "s", "short", "/lake/s/short"),
            _table(11, "s", "ok", "/wh/t/ok", catalog="prod_main", ttype="MANAGED"),
            _table(12, "s", "busy", "/wh/t/busy", catalog="prod_main", ttype="MANAGED"),
            _table(14, "s", "shared", "/wh/t/shared", catalog="prod_main", ttype="MANAGED"),
            _table(16, "s", "short", "/wh/t/short", catalog="prod_main", ttype="MANAGED"),
        ],
        DDL["catalog_tables"],
    )
    files = spark.createDataFrame(
        [(f"{loc}/part-{k}.parquet", 10, T0, 5, T0)
         for loc in ("/lake/s/ok", "/wh/t/ok", "/lake/s/busy", "/wh/t/busy", "/lake/s/shared", "/wh/t/shared",
                     "/lake/s/short") for k in range(2)]
        + [("/wh/t/short/part-0.parquet", 10, T0, 5, T0), ("/wh/t/short/part-0.parquet", 10, T0, 5, T0)],
        DDL["data_files"],
    )
    ledger = spark.createDataFrame(
        [
            _attempt(1, f"hive_metastore.s.{n}", f"prod_main.s.{n}")
            for n in ("ok", "busy", "nocopy", "shared", "short")
        ]
        + [_attempt(9, "hive_metastore.s.ok", "prod_main.s.ok", status="failed")],
        DDL["run_ledger"],
    )
    access = spark.createDataFrame(
        [
            (1, RECENT, RECENT, " Ann ", "nb-1", "SELECT", "`s`.`busy`", "OK", 1, 1, 1, None),
            (1, RECENT, RECENT, " Ann ", "nb-1", "SELECT", "`s`.`busy`", "OK", 1, 1, 1, None),
            (2, T0, T0, "bob", "nb-2", "SELECT", "s.ok", "OK", 1, 1, 1, None),
            (3, RECENT, RECENT, "bob", "nb-2", "SELECT", None, "ERROR", None, None, 1, None),
        ],
        DDL["access_log"],
    )
    out = {r.source.rsplit(".", 1)[1]: r for r in drop_readiness(access, tables, ledger, files).collect()}
    assert out["ok"].ready and out["ok"].blocker is None
    assert out["busy"].blocker == "recent readers" and out["busy"].recent_readers == 1
    assert out["nocopy"].blocker == "copy missing"
    assert out["shared"].blocker == "shared storage"
    assert out["short"].blocker == "row counts differ"
    assert (out["short"].source_rows, out["short"].destination_rows) == (10, 5)


def test_only_copies_inside_a_managed_source_folder_are_at_risk(spark):
    tables = spark.createDataFrame(
        [
            _table(1, "s", "same", "/wh/s/same/", ttype="MANAGED"),  # trailing slash on the source
            _table(2, "s", "nested", "/wh/s/nested", ttype="MANAGED"),
            _table(3, "s", "ext", "/lake/s/ext"),
            _table(4, "s", "sibling", "/wh/s/sib", ttype="MANAGED"),
            _table(5, "s", "managedcopy", "/wh/s/mc", ttype="MANAGED"),
            _table(6, "s", "unread", "/wh/s/unread", ttype="MANAGED"),
            _table(11, "s", "same", "/wh/s/same", catalog="prod_main"),
            _table(12, "s", "nested", "/wh/s/nested/v2", catalog="prod_main"),
            _table(13, "s", "ext", "/lake/s/ext", catalog="prod_main"),
            _table(14, "s", "sibling", "/wh/s/sibling", catalog="prod_main"),  # shares only a name prefix
            _table(15, "s", "managedcopy", "/wh/s/mc", catalog="prod_main", ttype="MANAGED"),
            _table(16, "s", "unread", "/wh/s/unread", catalog="prod_main"),
        ],
        DDL["catalog_tables"],
    )
    files = spark.createDataFrame(
        [("/wh/s/same/part-0.parquet", 7, T0, 1, T0), ("/wh/s/same/part-0.parquet", 7, T0, 1, T0),
         ("/wh/s/same/_SUCCESS", 0, T0, None, T0),
         ("/wh/s/nested/old.parquet", 5, T0, 1, T0), ("/wh/s/nested/v2/a.parquet", 3, T0, 1, T0),
         ("/wh/s/nested/v2/b.parquet", 4, T0, 1, T0)],
        DDL["data_files"],
    )
    ledger = spark.createDataFrame(
        [
            _attempt(1, f"hive_metastore.s.{n}", f"prod_main.s.{n}", action="SYNC_TABLE_AS_EXTERNAL", shares=True)
            for n in ("same", "nested", "ext", "sibling", "managedcopy", "unread")
        ]
        + [_attempt(9, "hive_metastore.s.same", "prod_main.s.same", action="SYNC_TABLE_AS_EXTERNAL",
                    status="failed")],
        DDL["run_ledger"],
    )
    late = RECENT + dt.timedelta(days=1)
    access = spark.createDataFrame(
        [
            (1, RECENT, RECENT, " Ann ", "nb-1", "SELECT", "prod_main.s.same", "OK", 1, 1, 1, None),
            (1, RECENT, RECENT, " Ann ", "nb-1", "SELECT", "prod_main.s.same", "OK", 1, 1, 1, None),
            (2, late, late, "ann", "nb-1", "SELECT", "prod_main.s.same", "OK", 1, 1, 1, None),
            (3, T0, T0, "bob", "nb-2", "SELECT", "prod_main.s.same", "OK", 1, 1, 1, None),
            (4, late, late, "carl", "nb-3", "INSERT", "prod_main.s.same", "OK", 1, 1, 1, None),
            (5, T0, T0, "bob", "nb-2", "SELECT", "prod_main.s.nested", "OK", 1, 1, 1, None),
        ],
        DDL["access_log"],
    )
    out = {r.source.rsplit(".", 1)[1]: r for r in shared_storage_drop_risk(access, tables, ledger, files).collect()}
    assert sorted(out) == ["nested", "same", "unread"]
    same = out["same"]
    assert (same.relation, same.copy_files, same.copy_bytes) == ("same", 1, 7)
    assert (same.copy_readers, same.copy_reads, same.last_copy_read) == (2, 3, late)
    nested = out["nested"]
    assert (nested.relation, nested.copy_files, nested.copy_bytes, nested.copy_readers) == ("nested", 2, 7, 1)
    unread = out["unread"]
    assert (unread.copy_files, unread.copy_readers, unread.copy_reads, unread.last_copy_read) == (0, 0, 0, None)
