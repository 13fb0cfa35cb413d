"""Streaming jobs run over the given tables as their landing folder.

The folder holding ``access_log.parquet`` and ``catalog_events.parquet`` is
read as the stream's landing folder; each job runs until the available files
are consumed and is then started again on the same checkpoint, which must
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemove.sources import read_table
from tablemove.streaming import jobs
from tablemove.workspace import ensure_utc, new_area, unique_name


def _twice(run):
    run()
    return run()


def _schema(spark: SparkSession, area: str, purpose: str) -> str:
    name = unique_name(purpose)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{area}/{name}'")
    return name


def stream_access_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    area = new_area(spark, "stream_dedupe")
    return _twice(lambda: jobs.access_dedupe(spark, root, area))


def stream_catalog_state_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    area = new_area(spark, "stream_state")
    schema = _schema(spark, area, "stream_state")
    return _twice(lambda: jobs.catalog_state(spark, root, area, schema))


def stream_deprecated_usage_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    area = new_area(spark, "stream_usage")
    schema = _schema(spark, area, "stream_usage")
    tables = read_table(spark, root, "catalog_tables")
    return _twice(lambda: jobs.deprecated_usage(spark, root, area, schema, tables))


def stream_cutover_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    area = new_area(spark, "stream_alerts")
    schema = _schema(spark, area, "stream_alerts")
    tables = read_table(spark, root, "catalog_tables")
    return _twice(lambda: jobs.cutover_alerts(spark, root, area, schema, tables))


def stream_resync_triggers_job(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    area = new_area(spark, "stream_resync")
    return _twice(lambda: jobs.resync_triggers(spark, root, area, read_table(spark, root, "catalog_tables")))
