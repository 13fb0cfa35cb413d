"""Validate a migrated copy against its source: ``app_logs`` and its moved copy.

Each job reads both tables and calls one comparison from
``tablemove.operators.reconcile``.  Partition column and key are parameters
of the comparisons; these jobs fix them to ``log_date`` and ``log_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.operators import reconcile
from tablemove.sources import read_table

PARTITION_COLUMN = "log_date"
KEY = "log_id"
#: Columns profiled cheaply with estimates.
PROFILED_COLUMNS = ("log_id", "service", "host", "level", "message", "trace_id", "latency_ms", "log_date")


def _pair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "app_logs"), read_table(spark, root, "app_logs_moved")


def compare_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.row_count_comparison(*_pair(spark, root))


def compare_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.partition_comparison(*_pair(spark, root), [PARTITION_COLUMN])


def compare_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.row_difference(*_pair(spark, root))


def compare_rows_by_key_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.keyed_comparison(*_pair(spark, root), [KEY])


def compare_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.sampled_comparison(*_pair(spark, root), KEY, 1000)


def partition_digest_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.partition_digest_difference(*_pair(spark, root), [PARTITION_COLUMN])


def compare_column_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.column_statistics(*_pair(spark, root), exact=True)


def approx_column_profile(src: DataFrame, dst: DataFrame, columns=PROFILED_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Exact rows and nulls, estimated distinct counts, per (column, side).

    Each row is unpivoted into one (column, 64-bit value hash) item per
    profiled column, and a single HyperLogLog++ sketch is kept per (column,
    side) group.  The sketches are combined map-side, so a task ships one
    sketch per group, and one aggregate buffer holds one sketch instead of
    one per column (which makes the generated code small).  Hashing first
    keeps distinct values distinct (64-bit collisions aside) and gives every
    NaN the same hash.
    """

    def items(df: DataFrame, side: str) -> DataFrame:
        cells = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"),
            )
            for c in columns
        ]
        return df.select(F.lit(side).alias("side"), F.explode(F.array(*cells)).alias("cell"))

    both = items(src, "source").unionByName(items(dst, "destination"))
    return both.groupBy(F.col("cell.column_name").alias("column_name"), "side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cell.h").isNull(), 1)).alias("nulls"),
        F.approx_count_distinct("cell.h", rsd).alias("distinct_estimate"),
    )


def approx_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_column_profile(*_pair(spark, root))
