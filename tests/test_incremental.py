"""Repeated comparisons and profiles: right after every change, and without reading unchanged partitions."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemove.operators import recheck, reconcile
from tablemove.plans import profiles
from tablemove.workspace import new_area, unique_name

SCHEMA = "id int, note string, cost double, region string, day date"
DAYS = [dt.date(2026, 3, d) for d in range(1, 5)]


@pytest.fixture()
def place(spark):
    area, schema = new_area(spark, "test"), unique_name("incremental")
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{area}/{schema}'")
    return area, schema


def _table(spark, name, rows):
    spark.sql(f"CREATE TABLE {name} ({SCHEMA}) USING parquet PARTITIONED BY (region, day)")
    if rows:
        spark.createDataFrame(rows, SCHEMA).write.insertInto(name)
    return name


def _ruin(folder):
    """Overwrite the files of a partition, keeping size and time, so that reading any of them fails."""
    for path in glob.glob(f"{folder}/*.parquet"):
        seen = os.stat(path)
        with open(path, "r+b") as f:
            f.write(b"\0" * seen.st_size)
        os.utime(path, ns=(seen.st_atime_ns, seen.st_mtime_ns))


def _full(spark, source, copy):
    """The same report from a comparison of all rows."""
    sides = reconcile.row_difference(spark.table(source), spark.table(copy)).groupBy("region", "day").pivot("side", ["source_only", "destination_only"]).agg(F.sum("copies"))
    return sorted((str(r.region), str(r.day), r[2] or 0, r[3] or 0) for r in sides.collect())


def test_recheck_reads_only_what_changed(spark, place):
    area, schema = place
    rows = [(i, "x", float("nan") if i % 3 else None, f"r {i % 2}/1", DAYS[i % 4]) for i in range(40)] + [(99, None, 0.0, None, None)]
    source, copy = _table(spark, f"{schema}.a", rows + rows[:3]), _table(spark, f"{schema}.b", rows[1:] + [(1, "extra", 1.0, "r 1/1", DAYS[1]), (7, "new", 1.0, "only here", DAYS[0])])
    check = lambda: sorted((str(r.region), str(r.day), r.source_only, r.copy_only) for r in recheck.recheck_copy(spark, source, copy, f"{area}/memory").collect())
    expected = _full(spark, source, copy)
    assert len(expected) > 3 and check() == expected
    spark.sql(f"ALTER TABLE {copy} DROP PARTITION (region = 'only here', day = '2026-03-01')")
    spark.createDataFrame([(5, "late", 1.0, None, None)], SCHEMA).write.insertInto(copy)
    expected = _full(spark, source, copy)
    # Unchanged partitions are known to differ or not; their files could not be read any more.
    for name in "ab":
        _ruin(f"{area}/{schema}/{name}/region=r 0%2F1/day=2026-03-01")
    assert check() == expected == check()


def test_recheck_of_empty_tables(spark, place):
    area, schema = place
    assert recheck.recheck_copy(spark, _table(spark, f"{schema}.a", []), _table(spark, f"{schema}.b", []), f"{area}/memory").isEmpty()


def test_profile_follows_a_growing_table(spark, place):
    area, schema = place
    rng = np.random.default_rng(2)
    make = lambda n, day: [(int(i), f"note {i % 700}" if i % 5 else None, float(c) if i % 7 else float("nan"), "eu", day) for i, c in zip(rng.integers(0, 10**6, n), rng.lognormal(size=n))]
    rows = make(6000, DAYS[0])
    name = _table(spark, f"{schema}.t", rows)
    for more in ([], make(9000, None), make(100, DAYS[2])):
        if more:
            spark.createDataFrame(more, SCHEMA).write.insertInto(name)
            rows += more
        found = {r.column_name: r for r in profiles.update_profile(spark, name, f"{area}/memory").collect()}
        assert set(found) == {"id", "note", "cost"}
        for i, column in enumerate(("id", "note", "cost")):
            values = [r[i] for r in rows if r[i] is not None]
            assert (found[column].rows, found[column].nulls) == (len(rows), len(rows) - len(values))
            distinct = len({repr(v) for v in values})
            assert abs(found[column].distinct_estimate - distinct) <= 0.05 * distinct
            if column == "note":
                assert found[column].median_estimate is None
            else:
                numbers = np.array([v for v in values if v == v], float)
                assert (numbers <= found[column].median_estimate).mean() >= 0.48 <= (numbers >= found[column].median_estimate).mean()
        _ruin(f"{area}/{schema}/t/region=eu/day=2026-03-01")
