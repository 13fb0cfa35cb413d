"""Estimates against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from tablemove.plans import usage, validation

RESOLVED = """
WITH access AS (
    SELECT * FROM read_parquet('{root}/access_log.parquet')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1
),
cat AS (
    SELECT catalog_name || '.' || schema_name || '.' || table_name AS full_name
    FROM read_parquet('{root}/catalog_tables.parquet')
),
named AS (
    SELECT *, lower(replace(regexp_replace(table_name, '^\\s+|\\s+$', '', 'g'), '`', '')) AS n FROM access
)
SELECT named.*, cat.full_name, lower(regexp_replace(principal, '^\\s+|\\s+$', '', 'g')) AS reader
FROM named JOIN cat
  ON cat.full_name = CASE WHEN len(string_split(n, '.')) = 2 THEN 'hive_metastore.' || n ELSE n END
"""


def _duck(sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(sql).fetchall()


@pytest.fixture(scope="module")
def resolved(medium):
    return RESOLVED.format(root=medium)


def test_distinct_readers_within_five_percent(spark, medium, resolved):
    exact = dict(_duck(f"SELECT full_name, count(DISTINCT reader) FROM ({resolved}) WHERE action = 'SELECT' GROUP BY 1"))
    got = {r.full_name: r.readers_estimate for r in usage.approx_distinct_readers_job(spark, medium).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_read_quantiles_within_rank_tolerance(spark, medium, resolved):
    durations = {}
    for name, d in _duck(f"SELECT full_name, list_sort(list(duration_ms)) FROM ({resolved}) "
                         "WHERE action = 'SELECT' AND status = 'OK' AND duration_ms IS NOT NULL GROUP BY 1"):
        durations[name] = d
    rows = usage.approx_read_quantiles_job(spark, medium).collect()
    assert {r.full_name for r in rows} == set(durations)
    for r in rows:
        values = durations[r.full_name]
        n = len(values)
        assert r.reads == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = math.floor(n * q - 0.01 * n), math.ceil(n * q + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(lo <= k <= hi for k in ranks), (r.full_name, q, v)


def test_top_tables_hold_every_clear_leader(spark, medium, resolved):
    exact = dict(_duck(f"SELECT full_name, count(*) FROM ({resolved}) WHERE action = 'SELECT' GROUP BY 1"))
    total = sum(exact.values())
    got = {r.full_name: r.reads_estimate for r in usage.approx_top_tables_job(spark, medium).collect()}
    assert len(got) <= 20
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    leaders = {k for k, v in exact.items() if v > twentieth + 0.002 * total}
    assert leaders <= set(got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)
    assert max(got, key=got.get) == "hive_metastore.shared.usage_facts"


def test_column_profile_within_five_percent(spark, medium):
    cols = ["log_id", "service", "host", "level", "message", "trace_id", "latency_ms", "log_date"]
    got = {(r.column_name, r.side): r for r in validation.approx_column_profile_job(spark, medium).collect()}
    for side, table in (("source", "app_logs"), ("destination", "app_logs_moved")):
        path = f"{medium}/{table}.parquet"
        for c in cols:
            ((rows, nulls, distinct),) = _duck(
                f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM read_parquet('{path}')")
            r = got[(c, side)]
            assert (r.rows, r.nulls) == (rows, nulls)
            assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct
