"""What changed for readers when a table moved: slower reads and lost permissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemove.functions.names import reader, resolve_logged_name
from tablemove.operators.listing import dedupe_requests
from tablemove.sources import read_table


def around_cutover(access_log: DataFrame, run_ledger: DataFrame, where: Column) -> DataFrame:
    """Requests on a source before its cutover and on the copy from then on.

    Adds ``destination``, ``source``, ``cutover`` and ``moved`` (whether the
    request went to the copy). A copy's cutover is the end of its earliest
    completed migration. A source with several copies counts for each.
    """
    first = F.min(F.struct("end_time", "attempt_id", "source"))
    cutovers = (
        run_ledger.where("status = 'completed' and action <> 'SYNC_SCHEMA' and end_time is not null")
        .groupBy("destination").agg(first.alias("f"))
        .select("destination", F.col("f.source").alias("source"), F.col("f.end_time").alias("cutover"))
    )
    names = cutovers.select(
        "*", F.inline(F.array(
            F.struct(F.col("source").alias("used_name"), F.lit(False).alias("moved")),
            F.struct(F.col("destination").alias("used_name"), F.lit(True).alias("moved")),
        ))
    )
    rows = dedupe_requests(access_log.where(where)).withColumn("used_name", resolve_logged_name(F.col("table_name")))
    return rows.join(names, "used_name").where((F.col("event_time") >= F.col("cutover")) == F.col("moved"))


def performance_after_cutover(access_log: DataFrame, run_ledger: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of read durations on each source before, and on its copy after the cutover.

    Reads are counted by duration first, so the ordered step sees each
    different duration of a table once, however hot the table is.
    """
    is_read = (F.col("action") == "SELECT") & (F.col("status") == "OK") & F.col("duration_ms").isNotNull()
    counts = around_cutover(access_log, run_ledger, is_read).groupBy("destination", "source", "moved", "duration_ms").agg(
        F.count(F.lit(1)).alias("n")
    )
    side = Window.partitionBy("destination", "source", "moved")
    counts = counts.withColumns({"total": F.sum("n").over(side), "upto": F.sum("n").over(side.orderBy("duration_ms"))})
    columns = []
    for name, on_side in (("before", ~F.col("moved")), ("after", F.col("moved"))):
        columns.append(F.sum(F.when(on_side, F.col("n"))).alias(f"reads_{name}"))
        for percent in (50, 95):
            reached = on_side & (100 * F.col("upto") >= percent * F.col("total"))
            columns.append(F.min(F.when(reached, F.col("duration_ms"))).alias(f"p{percent}_{name}"))
    both = counts.groupBy("destination", "source").agg(*columns).where("reads_before > 0 and reads_after > 0")
    return both.select(
        "destination", "source", "reads_before", "reads_after", "p50_before", "p50_after", "p95_before", "p95_after",
        F.when(F.col("p50_before") != 0, F.col("p50_after") / F.col("p50_before")).alias("slowdown"),
    )


def lost_access(access_log: DataFrame, run_ledger: DataFrame) -> DataFrame:
    """Readers who could use a source before its cutover and whose latest try on the copy was denied."""
    used = around_cutover(access_log, run_ledger, F.col("status").isin("OK", "DENIED"))
    denied = F.col("moved") & (F.col("status") == "DENIED")
    per_reader = used.groupBy("destination", reader(F.col("principal")).alias("reader"), "source").agg(
        F.max(~F.col("moved") & (F.col("status") == "OK")).alias("had_access"),
        F.max(F.when(F.col("moved"), F.struct("event_time", "request_id", "status"))).alias("latest"),
        F.count(F.when(denied, 1)).alias("denials"),
        F.max(F.when(denied, F.col("event_time"))).alias("last_denied"),
    )
    return per_reader.where("had_access and latest.status = 'DENIED'").select("destination", "reader", "source", "denials", "last_denied")


def performance_after_cutover_job(spark: SparkSession, root: str) -> DataFrame:
    return performance_after_cutover(read_table(spark, root, "access_log"), read_table(spark, root, "run_ledger"))


def lost_access_job(spark: SparkSession, root: str) -> DataFrame:
    return lost_access(read_table(spark, root, "access_log"), read_table(spark, root, "run_ledger"))
