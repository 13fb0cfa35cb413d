"""Streams stopped and restarted on their checkpoints end in the same state as one pass."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from tablemove.plans.changes import apply_catalog_events_df
from tablemove.sources import DDL
from tablemove.streaming import jobs
from tablemove.workspace import new_area, unique_name

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _access(i, minutes_late=0, table="s.t"):
    t = T0 + dt.timedelta(hours=i)
    return (i, t, t + dt.timedelta(minutes=minutes_late), "Ann", "nb", "SELECT", table, "OK", 1, 1, 5, None)


def _land(spark, inbox, table, rows, part):
    """Write one file and move it into the landing folder, as an uploader would."""
    staging = f"{inbox}_staging/{table}-{part}"
    spark.createDataFrame(rows, DDL[table]).coalesce(1).write.parquet(staging)
    (src,) = glob.glob(f"{staging}/part-*.parquet")
    os.makedirs(inbox, exist_ok=True)
    shutil.copy(src, f"{inbox}/{table}-{part:03d}.parquet")


def test_access_dedupe_survives_restarts_and_late_repeats(spark):
    area = new_area(spark, "stream-test")
    inbox = f"{area}/inbox"
    _land(spark, inbox, "access_log", [_access(1), _access(2), _access(2)], 1)
    first = jobs.access_dedupe(spark, inbox, f"{area}/out")
    assert sorted(r.request_id for r in first.collect()) == [1, 2]
    # a repeat delivered days later, a late row, and a new row
    _land(spark, inbox, "access_log", [_access(1, 3 * 24 * 60), _access(0, 5 * 24 * 60), _access(3)], 2)
    again = jobs.access_dedupe(spark, inbox, f"{area}/out")
    assert sorted(r.request_id for r in again.collect()) == [0, 1, 2, 3]
    rerun = jobs.access_dedupe(spark, inbox, f"{area}/out")
    assert rerun.count() == 4


def _event(eid, hours, etype, version=1, ingest_delay=0, table_id=7, part=None):
    t = T0 + dt.timedelta(hours=hours)
    return (eid, t, t + dt.timedelta(hours=ingest_delay), table_id, "hive_metastore.s.t", etype, version, part,
            "{}", "admin")


def test_catalog_state_does_not_depend_on_arrival_order(spark):
    events = [
        _event(1, 0, "CREATE_TABLE"),
        _event(2, 1, "ADD_PARTITION", part="dt=2026-03-01"),
        _event(3, 2, "ALTER_COLUMNS", version=2),
        _event(4, 3, "ADD_PARTITION", version=2, part="dt=2026-03-02"),
        _event(5, 4, "ADD_PARTITION", version=2, part="dt=2026-03-01"),
        _event(6, 0, "CREATE_TABLE", table_id=8),
        _event(7, 5, "DROP_TABLE", table_id=8),
    ]
    area = new_area(spark, "state-test")
    inbox = f"{area}/inbox"
    schema = unique_name("state")
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{area}/{schema}'")
    # arrival order: newest first, with the drop and a repeat arriving early
    batches = [[events[6], events[4]], [events[3], events[4], events[0]], [events[2], events[1], events[5]]]
    for n, batch in enumerate(batches):
        _land(spark, inbox, "catalog_events", batch, n)
        streamed = jobs.catalog_state(spark, inbox, f"{area}/state", schema)
    expected = apply_catalog_events_df(spark.createDataFrame(events, DDL["catalog_events"])).drop("created_at")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))
    (row,) = streamed.collect()
    assert (row.table_id, row.schema_version, row.partitions, row.last_event_type) == (7, 2, 2, "ADD_PARTITION")


def test_table_stored_as_a_folder_of_part_files(spark):
    area = new_area(spark, "folder-test")
    rows = [_access(i) for i in range(20)]
    spark.createDataFrame(rows, DDL["access_log"]).repartition(4).write.parquet(f"{area}/inbox/access_log.parquet")
    found = jobs.access_dedupe(spark, f"{area}/inbox", f"{area}/out")
    assert sorted(r.request_id for r in found.collect()) == list(range(20))
