"""Schema-version intervals from the change feed, checked against a plain walk of the ordered events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablemove.plans.changes import version_intervals
from tablemove.sources import schema_of

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _event(event_id, minutes, table_id, version, event_type="APPEND_FILES"):
    at = T0 + dt.timedelta(minutes=minutes)
    return (event_id, at, at, table_id, f"hive_metastore.s.t{table_id}", event_type, version, None, None, "etl")


def _walk(rows):
    """Intervals by visiting each table's events in (event_time, event_id) order."""
    out = []
    by_table = {}
    for r in {r[0]: r for r in rows}.values():
        by_table.setdefault(r[3], []).append(r)
    for table_id, events in by_table.items():
        events.sort(key=lambda r: (r[1], r[0]))
        starts = []
        prev = None
        for i, r in enumerate(events):
            if i == 0 or prev is None or prev != r[6]:
                starts.append(r)
            prev = r[6]
        for i, r in enumerate(starts):
            valid_to = starts[i + 1][1] if i + 1 < len(starts) else None
            out.append((table_id, r[6], r[1], valid_to))
    return sorted(out, key=repr)


def test_intervals_match_ordered_walk(spark):
    rows = [
        # table 1: a long run crossing several hours, then a rise, then a flip back
        *[_event(100 + i, 25 * i, 1, 1) for i in range(8)],
        _event(200, 200, 1, 2, "ALTER_COLUMNS"),
        _event(201, 200, 1, 2),
        _event(202, 260, 1, 2),
        _event(203, 261, 1, 1),
        _event(204, 400, 1, 3, "ALTER_COLUMNS"),
        # a repeat delivered twice and arriving late
        _event(202, 260, 1, 2),
        # table 2: same instant, ties decided by event_id; versions change at an hour boundary
        _event(300, 59, 2, 1),
        _event(302, 59, 2, 2, "ALTER_COLUMNS"),
        _event(301, 59, 2, 1),
        _event(303, 60, 2, 2),
        _event(304, 120, 2, 4, "ALTER_COLUMNS"),
        # table 3: one event only
        _event(400, 5, 3, 7, "CREATE_TABLE"),
    ]
    feed = spark.createDataFrame(rows, schema_of("catalog_events"))
    got = sorted(
        (tuple(r) for r in version_intervals(feed).select("iv_table_id", "iv_version", "valid_from", "valid_to").collect()),
        key=repr,
    )
    assert got == _walk(rows)


def test_intervals_of_a_hot_table_span_many_buckets(spark):
    """One table holds most events; its intervals still come out whole and in order."""
    feed = (
        spark.range(0, 20_000)
        .select(
            F.col("id").alias("event_id"),
            (F.lit(T0) + F.make_interval(mins=(F.col("id") * 7).cast("int"))).alias("event_time"),
        )
        .select(
            "event_id", "event_time", F.col("event_time").alias("ingested_at"),
            F.when(F.col("event_id") % 10 == 0, F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("table_id"),
            F.lit("hive_metastore.s.hot").alias("table_full_name"),
            F.lit("APPEND_FILES").alias("event_type"),
            (F.floor(F.col("event_id") / 1000) + 1).cast("int").alias("schema_version"),
            F.lit(None).cast("string").alias("partition_value"),
            F.lit(None).cast("string").alias("detail"),
            F.lit("etl").alias("actor"),
        )
    )
    got = version_intervals(feed).where("iv_table_id = 1").orderBy("valid_from").collect()
    assert [r["iv_version"] for r in got] == list(range(1, 21))
    assert all(a["valid_to"] == b["valid_from"] for a, b in zip(got, got[1:]))
    assert got[-1]["valid_to"] is None
