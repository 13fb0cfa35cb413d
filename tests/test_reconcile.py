"""Comparisons of a table with its copy: planted drift is found, identical copies are clean."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablemove.operators import reconcile

SCHEMA = "id bigint, name string, score double, tags array<string>, amount decimal(10,2), day date"
BASE = [
    (1, "a", 1.0, ["x"], decimal.Decimal("1.00"), dt.date(2026, 1, 1)),
    (1, "a", 1.0, ["x"], decimal.Decimal("1.00"), dt.date(2026, 1, 1)),
    (2, " b ", float("nan"), [], None, dt.date(2026, 1, 1)),
    (3, None, None, None, decimal.Decimal("-3.50"), None),
    (4, "Ünï", 0.0, ["y", None], decimal.Decimal("0.01"), dt.date(2026, 1, 2)),
]


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_identical_copy_reports_nothing(spark):
    src = _df(spark, BASE)
    dst = _df(spark, list(reversed(BASE))).select("day", "tags", "id", "score", "name", "amount")
    assert reconcile.row_difference(src, dst).count() == 0
    assert reconcile.partition_digest_difference(src, dst, ["day"]).count() == 0
    statuses = {r.status for r in reconcile.keyed_comparison(src, dst, ["id"]).collect()}
    assert statuses == {"same"}
    counts = reconcile.row_count_comparison(src, dst).first()
    assert counts.match and counts.source_rows == 5


def test_planted_drift_is_reported(spark):
    src = _df(spark, BASE)
    changed = list(BASE)
    changed[1] = None                                   # one repeat lost
    changed[2] = (2, "b", float("nan"), [], None, dt.date(2026, 1, 1))  # trimmed text
    changed.append((5, "new", 1.0, [], None, dt.date(2026, 1, 2)))       # extra row
    dst = _df(spark, [r for r in changed if r is not None])
    diff = {(r.id, r.side, r.copies) for r in reconcile.row_difference(src, dst).collect()}
    assert diff == {(1, "source_only", 1), (2, "source_only", 1), (2, "destination_only", 1),
                    (5, "destination_only", 1)}
    keyed = {r.id: (r.status, list(r.changed_columns)) for r in reconcile.keyed_comparison(src, dst, ["id"]).collect()}
    assert keyed[1] == ("same", []) and keyed[2] == ("changed", ["name"])
    assert keyed[3] == ("same", []) and keyed[5] == ("extra", [])
    parts = {r.day: r.differing_rows for r in reconcile.partition_digest_difference(src, dst, ["day"]).collect()}
    assert parts == {dt.date(2026, 1, 1): 3, dt.date(2026, 1, 2): 1}
    by_day = {r.day: r.status for r in reconcile.partition_comparison(src, dst, ["day"]).collect()}
    assert by_day[dt.date(2026, 1, 1)] == "different" and by_day[None] == "same"


def test_duplicate_keys_and_missing_keys(spark):
    src = _df(spark, BASE)
    dst = _df(spark, [BASE[0], (1, "other", 1.0, ["x"], decimal.Decimal("1.00"), dt.date(2026, 1, 1)), BASE[4]])
    keyed = {r.id: r.status for r in reconcile.keyed_comparison(src, dst, ["id"]).collect()}
    assert keyed == {1: "duplicate_key", 2: "missing", 3: "missing", 4: "same"}


def test_sample_is_repeatable_and_finds_changes(spark):
    src = _df(spark, BASE)
    dst = _df(spark, [BASE[0], (2, "changed", float("nan"), [], None, dt.date(2026, 1, 1))])
    first = sorted(tuple(r) for r in reconcile.sampled_comparison(src, dst, "id", 3).collect())
    again = sorted(tuple(r) for r in reconcile.sampled_comparison(src, dst, "id", 3).collect())
    assert first == again and len(first) == 3
    status = {r[0]: r[1] for r in first}
    assert all(s in ("same", "changed", "missing") for s in status.values())
    if 2 in status:
        assert status[2] == "changed"


ROW = st.tuples(
    st.integers(0, 5),
    st.one_of(st.none(), st.text(max_size=3)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=2)), max_size=2)),
    st.one_of(st.none(), st.decimals(min_value=-99, max_value=99, places=2)),
    st.one_of(st.none(), st.dates(dt.date(2026, 1, 1), dt.date(2026, 1, 3))),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, max_size=12), drop=st.integers(0, 11))
def test_copy_of_any_table_is_clean_and_a_dropped_row_is_found(spark, rows, drop):
    src = _df(spark, rows)
    assert reconcile.row_difference(src, _df(spark, list(rows))).count() == 0
    if rows:
        kept = rows[: drop % len(rows)] + rows[drop % len(rows) + 1:]
        diff = reconcile.row_difference(src, _df(spark, kept)).collect()
        assert [(r.side, r.copies) for r in diff] == [("source_only", 1)]
