"""Reports over the run ledger: one row per table-level migration attempt.

The ledger holds one row per attempt, so it grows with the number of tables
times retries, not with data volume.  Latest-attempt lookups use ``max`` over
a struct ordered (time, attempt_id): a bounded aggregation buffer instead of a
window that would hold a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.functions.names import full_name, trim_ws
from tablemove.functions.props import DEPRECATED_BY_KEY, OWNER_KEY, has_prop, prop
from tablemove.functions.times import seconds_between
from tablemove.operators.listing import catalog_entries, distinct_files, file_memberships
from tablemove.sources import read_table

#: Deprecation comment written on a migrated source table.
DEPRECATION_TEMPLATE = "This table is deprecated. Please use {destination} instead of {source}."

SCHEMA_SYNC = "SYNC_SCHEMA"


def _completed_table_level(run_ledger: DataFrame) -> DataFrame:
    return run_ledger.where((F.col("status") == "completed") & (F.col("action") != SCHEMA_SYNC))


def latest_completed_by_source(run_ledger: DataFrame) -> DataFrame:
    """Per source, the destination of its latest completed table-level attempt."""
    last = F.max(F.struct("end_time", "attempt_id", "destination"))
    return _completed_table_level(run_ledger).groupBy("source").agg(last.alias("_l")).select(
        "source", F.col("_l.destination").alias("destination"), F.col("_l.end_time").alias("end_time")
    )


def cutover_points(run_ledger: DataFrame) -> DataFrame:
    """Per source, the end of its earliest completed table-level attempt."""
    first = F.min(F.struct("end_time", "attempt_id", "destination"))
    done = _completed_table_level(run_ledger).where(F.col("end_time").isNotNull())
    return done.groupBy("source").agg(first.alias("_f")).select(
        "source",
        F.col("_f.end_time").alias("cutover"),
        F.col("_f.destination").alias("cut_destination"),
    )


def deprecation_comments(run_ledger: DataFrame, template: str = DEPRECATION_TEMPLATE) -> DataFrame:
    """The comment each migrated source should carry after its last migration."""
    latest = latest_completed_by_source(run_ledger)
    pieces = template.split("{destination}")
    parts = []
    for i, piece in enumerate(pieces):
        sub = piece.split("{source}")
        for j, text in enumerate(sub):
            if text:
                parts.append(F.lit(text))
            if j < len(sub) - 1:
                parts.append(F.col("source"))
        if i < len(pieces) - 1:
            parts.append(F.col("destination"))
    return latest.select("source", "destination", F.concat(*parts).alias("comment"))


def error_class(error: str = "error") -> F.Column:
    """``[CLASS] ...`` gives CLASS; else the first line up to its first ':'."""
    e = F.col(error)
    first_line = F.split(e, "\n", 2)[0]
    bracketed = F.regexp_extract(e, r"^\[([^\]]*)", 1)
    return (
        F.when(e.isNull(), F.lit("unknown"))
        .when(e.startswith("["), bracketed)
        .otherwise(F.split(first_line, ":", 2)[0])
    )


def error_breakdown(run_ledger: DataFrame) -> DataFrame:
    failed = run_ledger.where(F.col("status") == "failed").select(
        error_class("error").alias("error_class"),
        "action",
        "destination",
        "attempt_id",
        F.split(F.col("error"), "\n", 2)[0].alias("first_line"),
    )
    return failed.groupBy("error_class", "action").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("destination").alias("entries"),
        F.min(F.struct("attempt_id", "first_line"))["first_line"].alias("example"),
    )


def duration_stats(run_ledger: DataFrame) -> DataFrame:
    """Exact duration statistics per (action, status).

    The exact median keeps one group's durations in an aggregation buffer;
    groups are (action, status) over ledger rows, i.e. bounded by the number
    of migration attempts rather than by data volume.
    """
    d = run_ledger.where(F.col("end_time").isNotNull()).select(
        "action", "status", "rows_copied", seconds_between("start_time", "end_time").alias("dur")
    )
    copied = F.col("rows_copied") > 0
    return d.groupBy("action", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("dur").alias("mean_s"),
        F.max("dur").alias("max_s"),
        F.percentile("dur", 0.5).alias("median_s"),
        (
            F.sum(F.when(copied, F.col("dur")))
            / F.sum(F.when(copied, F.col("rows_copied")))
            * F.lit(1e6)
        ).alias("seconds_per_million_rows"),
    )


def _latest_attempt(run_ledger: DataFrame) -> F.Column:
    return F.max(F.struct("start_time", "attempt_id", "status", "action", "source", "run_id", "seq", "error"))


def latest_status(run_ledger: DataFrame) -> DataFrame:
    return run_ledger.groupBy("destination").agg(
        _latest_attempt(run_ledger).alias("l"),
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("status") == "completed").cast("int")).cast("boolean").alias("ever_completed"),
    ).select(
        "destination",
        F.col("l.status").alias("status"),
        F.col("l.action").alias("action"),
        F.col("l.source").alias("source"),
        F.col("l.run_id").alias("run_id"),
        F.col("l.attempt_id").alias("attempt_id"),
        "attempts",
        "ever_completed",
    )


def retry_candidates(run_ledger: DataFrame) -> DataFrame:
    failed = F.col("status") == "failed"
    per = run_ledger.groupBy("destination").agg(
        _latest_attempt(run_ledger).alias("l"),
        F.max((F.col("status") == "completed").cast("int")).alias("any_completed"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.min(F.when(failed, F.col("start_time"))).alias("first_failure"),
    )
    return per.where((F.col("any_completed") == 0) & (F.col("l.status") == "failed")).select(
        "destination",
        F.col("l.seq").alias("seq"),
        F.col("l.source").alias("source"),
        "failures",
        F.col("l.error").alias("last_error"),
        "first_failure",
    )


def migration_summary(run_ledger: DataFrame) -> DataFrame:
    """Attempts per status plus a total row; durations over rows with both times."""
    dur = F.when(
        F.col("end_time").isNotNull() & F.col("start_time").isNotNull(),
        seconds_between("start_time", "end_time"),
    )
    rolled = run_ledger.rollup("status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("seq").alias("entries"),
        F.sum(dur).alias("total_seconds"),
        F.max(dur).alias("max_seconds"),
        F.grouping("status").alias("_g"),
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("status")).alias("status"),
        "attempts",
        "entries",
        "total_seconds",
        "max_seconds",
    )


#: An entry's outcome is the first of these that one of its tables has.
OUTCOMES = ("failed", "validation_failed", "completed", "dry_run_success", "skipped")


def entry_report(run_ledger: DataFrame) -> DataFrame:
    """Outcome, duration and error of each manifest entry of each run.

    A table's last attempt decides for it; the worst table decides for the
    entry. Durations cover all attempts that ended.
    """
    micros = F.unix_micros("end_time") - F.unix_micros("start_time")
    per_table = run_ledger.groupBy("run_id", "seq", "destination").agg(
        F.max(F.struct("start_time", "attempt_id", "status", "error")).alias("last"),
        F.min(F.struct("attempt_id", "name", "migration_type")).alias("first"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum(micros).alias("micros"),
    )
    outcomes = F.array(*map(F.lit, OUTCOMES))
    failed = F.when(F.col("last.status") == "failed", F.struct("last.attempt_id", "last.error"))
    return per_table.groupBy("run_id", "seq").agg(
        F.min("first").alias("first"),
        F.min(F.array_position(outcomes, F.col("last.status"))).alias("outcome"),
        F.count(F.lit(1)).alias("tables"),
        F.sum("attempts").alias("attempts"),
        (F.sum("micros") / F.lit(1e6)).alias("duration_s"),
        F.min(failed).alias("failure"),
    ).select(
        "run_id", "seq",
        F.coalesce("first.name", F.lit("unnamed")).alias("name"),
        F.col("first.migration_type").alias("migration_type"),
        F.try_element_at(outcomes, F.col("outcome").cast("int")).alias("status"),
        "tables", "attempts", "duration_s",
        F.col("failure.error").alias("error"),
    )


def ledger_with_durations(run_ledger: DataFrame) -> DataFrame:
    return run_ledger.withColumn(
        "duration_seconds",
        F.when(F.col("end_time").isNotNull(), seconds_between("start_time", "end_time")),
    )


def check_deprecation_comments(catalog_tables: DataFrame, run_ledger: DataFrame) -> DataFrame:
    """Migrated sources missing the marking that points to their copy."""
    latest = latest_completed_by_source(run_ledger)
    cat = catalog_entries(catalog_tables).select(
        F.lower("full_name").alias("_k"), "comment", "properties", F.lit(True).alias("_found")
    )
    j = latest.join(cat, F.lower(latest["source"]) == cat["_k"], "left")
    problem = (
        F.when(F.col("_found").isNull(), F.lit("missing_table"))
        .when(
            ~F.coalesce(F.lower("comment").contains(F.lower(F.col("destination"))), F.lit(False)),
            F.lit("no_comment"),
        )
        .when(~has_prop("properties", DEPRECATED_BY_KEY), F.lit("no_property"))
    )
    return j.select("source", "destination", problem.alias("problem")).where(F.col("problem").isNotNull())


def verify_owners(
    catalog_tables: DataFrame, run_ledger: DataFrame, migration_manifest: DataFrame, principals: DataFrame
) -> DataFrame:
    """Every migrated copy carries the owner its manifest entry asked for."""
    last = F.max(F.struct("end_time", "attempt_id", "seq"))
    dests = _completed_table_level(run_ledger).groupBy("destination").agg(last.alias("_l")).select(
        "destination", F.col("_l.seq").alias("seq")
    )
    owners = (
        migration_manifest.dropDuplicates(["seq"])
        .select("seq", trim_ws(F.col("owner")).alias("expected_owner"))
        .where(F.length("expected_owner") > 0)
    )
    expected = dests.join(owners, "seq", "inner")
    cat = catalog_entries(catalog_tables).select(
        F.lower("full_name").alias("_k"), prop("properties", OWNER_KEY).alias("actual_owner")
    ).dropDuplicates(["_k"])
    active = principals.where("active").select(F.lower("principal_name").alias("_p")).distinct()
    j = (
        expected.join(cat, F.lower(expected["destination"]) == cat["_k"], "left")
        .join(active, F.lower(F.col("expected_owner")) == active["_p"], "left")
    )
    found = F.col("_k").isNotNull()
    problem = (
        F.when(~found, F.lit("missing_table"))
        .when(F.col("actual_owner").isNull(), F.lit("no_owner"))
        .when(F.col("actual_owner") != F.col("expected_owner"), F.lit("owner_mismatch"))
        .when(F.col("_p").isNull(), F.lit("unknown_principal"))
    )
    return j.select(
        "destination", "expected_owner", "actual_owner", found.alias("found"), problem.alias("problem")
    )


def _migration_marks(catalog_tables: DataFrame, run_ledger: DataFrame) -> DataFrame:
    """Source tables (hive_metastore, not views) with migrated / failed flags."""
    tables = catalog_entries(catalog_tables).where(
        (F.col("catalog_name") == "hive_metastore") & (F.col("table_type") != "VIEW")
    )
    done_tables = (
        _completed_table_level(run_ledger).select(F.lower("source").alias("_k")).distinct()
        .withColumn("_t_done", F.lit(True))
    )
    done_schemas = (
        run_ledger.where((F.col("status") == "completed") & (F.col("action") == SCHEMA_SYNC))
        .select(F.lower("source").alias("_s")).distinct().withColumn("_s_done", F.lit(True))
    )
    failed = (
        run_ledger.where(F.col("status") == "failed").select(F.lower("source").alias("_f")).distinct()
        .withColumn("_failed", F.lit(True))
    )
    t = tables.withColumn("_key", F.lower("full_name")).withColumn(
        "_schema_key", F.lower(F.concat(F.col("catalog_name"), F.lit("."), F.col("schema_name")))
    )
    t = (
        t.join(done_tables, t["_key"] == done_tables["_k"], "left")
        .join(done_schemas, t["_schema_key"] == done_schemas["_s"], "left")
        .join(failed, t["_key"] == failed["_f"], "left")
    )
    migrated = F.coalesce(F.col("_t_done"), F.lit(False)) | F.coalesce(F.col("_s_done"), F.lit(False))
    return t.withColumn("migrated", migrated).withColumn(
        "failed_only", (~migrated) & F.coalesce(F.col("_failed"), F.lit(False))
    )


def migration_progress_by_schema(catalog_tables: DataFrame, run_ledger: DataFrame) -> DataFrame:
    m = _migration_marks(catalog_tables, run_ledger)
    return m.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count(F.when(F.col("migrated"), 1)).alias("migrated"),
        F.count(F.when(F.col("failed_only"), 1)).alias("failed_only"),
    ).select(
        "schema_name", "tables", "migrated", (F.col("migrated") / F.col("tables")).alias("share"), "failed_only"
    )


def unmigrated_tables(catalog_tables: DataFrame, run_ledger: DataFrame, data_files: DataFrame) -> DataFrame:
    backlog = _migration_marks(catalog_tables, run_ledger).where(~F.col("migrated")).select(
        "table_id", "full_name", "table_type", "provider"
    )
    sizes = (
        file_memberships(data_files, catalog_tables)
        .join(backlog.select("table_id"), "table_id", "left_semi")
        .groupBy("table_id")
        .agg(F.sum("size_bytes").alias("bytes"))
    )
    return backlog.join(sizes, "table_id", "left").select(
        "full_name", "table_type", "provider", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes")
    )


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def deprecation_comments_job(spark: SparkSession, root: str) -> DataFrame:
    return deprecation_comments(*_t(spark, root, "run_ledger"))


def error_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return error_breakdown(*_t(spark, root, "run_ledger"))


def duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_stats(*_t(spark, root, "run_ledger"))


def latest_status_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_status(*_t(spark, root, "run_ledger"))


def retry_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return retry_candidates(*_t(spark, root, "run_ledger"))


def entry_report_job(spark: SparkSession, root: str) -> DataFrame:
    return entry_report(*_t(spark, root, "run_ledger"))


def migration_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return migration_summary(*_t(spark, root, "run_ledger"))


def check_deprecation_comments_job(spark: SparkSession, root: str) -> DataFrame:
    return check_deprecation_comments(*_t(spark, root, "catalog_tables", "run_ledger"))


def verify_owners_job(spark: SparkSession, root: str) -> DataFrame:
    return verify_owners(*_t(spark, root, "catalog_tables", "run_ledger", "migration_manifest", "principals"))


def migration_progress_by_schema_job(spark: SparkSession, root: str) -> DataFrame:
    return migration_progress_by_schema(*_t(spark, root, "catalog_tables", "run_ledger"))


def unmigrated_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return unmigrated_tables(*_t(spark, root, "catalog_tables", "run_ledger", "data_files"))
