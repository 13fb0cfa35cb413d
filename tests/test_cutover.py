"""What readers lose at a cutover, and clone validation, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tablemove.plans.clones import bulk_clone_validation
from tablemove.plans.cutover import lost_access, performance_after_cutover
from tablemove.plans.ledger import entry_report
from tablemove.sources import schema_of

T0 = dt.datetime(2026, 3, 1)
SOURCE, COPY = "hive_metastore.s.t", "prod_main.s.t"


def _attempt(attempt, seq, status, start, end, destination=COPY, action="DEEP_CLONE", error=None, name=None):
    at = lambda hours: None if end is None else T0 + dt.timedelta(hours=hours)
    return (attempt, 1, seq, name, action, action, SOURCE, destination, status, None, None, error, None, T0 + dt.timedelta(hours=start), at(end))


def _request(number, hours, table, status="OK", ms=10, who="Ann "):
    at = T0 + dt.timedelta(hours=hours)
    return (number, at, at, who, "job", "SELECT", table, status, 1, 1, ms, None)


def test_reads_before_and_after_the_cutover(spark):
    ledger = spark.createDataFrame([_attempt(1, 1, "completed", 9, 10)], schema_of("run_ledger"))
    log = [
        *(_request(i, 1, " S.`t` ", ms=i) for i in range(1, 21)),
        _request(20, 1, " S.`t` ", ms=20),  # delivered twice
        _request(30, 10, COPY, ms=50), _request(31, 11, COPY, ms=70),
        _request(32, 9, COPY, ms=999), _request(33, 11, SOURCE, ms=999), _request(34, 11, None), _request(35, 11, COPY, ms=None),
    ]
    found = performance_after_cutover(spark.createDataFrame(log, schema_of("access_log")), ledger).collect()
    assert [tuple(r) for r in found] == [(COPY, SOURCE, 20, 2, 10, 50, 19, 70, 5.0)]


def test_lost_access_needs_earlier_access_and_a_denied_last_try(spark):
    ledger = spark.createDataFrame([_attempt(1, 1, "completed", 9, 10)], schema_of("run_ledger"))
    log = [
        _request(1, 1, SOURCE), _request(2, 11, COPY, "DENIED", who="ANN"), _request(3, 12, COPY, "DENIED"),
        _request(4, 1, SOURCE, who="bob"), _request(5, 11, COPY, "DENIED", who="bob"), _request(6, 12, COPY, who="bob"),
        _request(7, 11, COPY, "DENIED", who="new"),
    ]
    found = lost_access(spark.createDataFrame(log, schema_of("access_log")), ledger).collect()
    assert [tuple(r) for r in found] == [(COPY, "ann", SOURCE, 2, T0 + dt.timedelta(hours=12))]


def test_entry_report_takes_the_worst_table_by_its_last_attempt(spark):
    rows = [
        _attempt(1, 1, "failed", 1, 2, error="first"), _attempt(2, 1, "completed", 3, 4),
        _attempt(3, 2, "completed", 1, 2, name="two"), _attempt(4, 2, "failed", 1, 3, destination="prod_main.s.u", error="line one\nline two"),
        _attempt(5, 3, "validation_failed", 1, None),
    ]
    found = {r["seq"]: r for r in entry_report(spark.createDataFrame(rows, schema_of("run_ledger"))).collect()}
    assert tuple(found[1])[2:] == ("unnamed", "DEEP_CLONE", "completed", 1, 2, 7200.0, None)
    assert tuple(found[2])[2:] == ("two", "DEEP_CLONE", "failed", 2, 2, 10800.0, "line one\nline two")
    assert tuple(found[3])[2:] == ("unnamed", "DEEP_CLONE", "validation_failed", 1, 1, None, None)


def test_clone_validation_counts_repeats_and_ignores_column_order(spark):
    ledger = spark.createDataFrame(
        [_attempt(1, 1, "completed", 1, 2), _attempt(2, 2, "completed", 1, 2, destination="prod_main.s.empty")], schema_of("run_ledger")
    )
    row = lambda table, key, part, *fields: (table, key, part, list(fields))
    rows = [
        row(SOURCE, 1, None, ("a", "x"), ("b", None)), row(COPY, 1, None, ("b", None), ("a", "x")),
        row(SOURCE, 2, "p=1", ("a", "x")), row(SOURCE, 2, "p=1", ("a", "x")), row(COPY, 2, "p=1", ("a", "x")),
        row(SOURCE, 3, "p=2", ("a", "x")), row(COPY, 3, "p=2", ("a", "X")),
        row(SOURCE, 4, "p=3", ("a", "x")), row(COPY, 5, "p=4", ("a", "x")),
    ]
    found = {r["destination"]: tuple(r)[2:] for r in bulk_clone_validation(ledger, spark.createDataFrame(rows, schema_of("table_rows"))).collect()}
    assert found[COPY] == (5, 4, 4, 1, 1, 1, False)
    assert found["prod_main.s.empty"] == (5, 0, 4, 4, 0, 0, False)
