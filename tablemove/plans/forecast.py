"""Learn from past migration attempts: which planned entries may fail, and
how long pending clones will take.

Both models train with Spark ML on the run ledger joined to per-table
features taken from the catalog and storage listings (bytes and files from
the listing, rows from file footers).  Training data is one row per attempt,
features are built by joins and aggregations, and scoring is a projection
over the planned entries, so no step gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.operators.listing import catalog_entries
from tablemove.plans.manifest import check_manifest_df, expand_schema_entries
from tablemove.plans.storage import _data_memberships, _file_totals
from tablemove.sources import read_table
from tablemove.workspace import new_area

CATEGORICAL = ("action", "table_type", "provider")
NUMERIC = ("log_bytes", "log_files", "partitioned")
#: Length of one maintenance window.
WINDOW_HOURS = 4.0


def table_features(catalog_tables: DataFrame, data_files: DataFrame) -> DataFrame:
    """Per catalog table: type, format, partitioning, bytes, files and footer rows."""
    totals = _file_totals(_data_memberships(data_files, catalog_tables))
    return catalog_entries(catalog_tables).join(totals, "table_id", "left").select(
        F.lower("full_name").alias("table_key"),
        "table_type",
        F.coalesce("provider", F.lit("none")).alias("provider"),
        F.coalesce("bytes", F.lit(0)).cast("double").alias("bytes"),
        F.coalesce("files", F.lit(0)).cast("double").alias("files"),
        F.col("rows").cast("double").alias("rows"),
        (F.size("partition_columns") > 0).cast("double").alias("partitioned"),
    ).dropDuplicates(["table_key"])


def _with_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    j = rows.join(features, F.lower(rows["source"]) == features["table_key"], "left")
    return j.withColumns({
        "table_type": F.coalesce("table_type", F.lit("unknown")),
        "provider": F.coalesce("provider", F.lit("unknown")),
        "bytes": F.coalesce("bytes", F.lit(0.0)),
        "files": F.coalesce("files", F.lit(0.0)),
        "partitioned": F.coalesce("partitioned", F.lit(0.0)),
        "log_bytes": F.log1p(F.coalesce("bytes", F.lit(0.0))),
        "log_files": F.log1p(F.coalesce("files", F.lit(0.0))),
    }).drop("table_key")


def failure_training_rows(run_ledger: DataFrame, features: DataFrame) -> DataFrame:
    """Completed and failed table-level attempts with features and a 0/1 label."""
    attempts = run_ledger.where(F.col("status").isin("completed", "failed")).select(
        "attempt_id", "source", "action", (F.col("status") == "failed").cast("double").alias("label")
    )
    return _with_features(attempts, features)


def fit_failure_model(training: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Logistic regression on one-hot action, type and format plus log size."""
    indexed = [f"{c}_ix" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    stages = [
        StringIndexer(inputCol=c, outputCol=i, handleInvalid="keep") for c, i in zip(CATEGORICAL, indexed)
    ] + [
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + list(NUMERIC), outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=reg, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(training)


def failure_probability(model: PipelineModel) -> Column:
    """The model's probability of a failure as a plain column expression over the feature columns.

    A value that was not in the training rows has a weight of its own, as in the
    model. The fitted model itself can't score once a copy has run in the same
    session: it refers to the session, whose record of observed row counts
    can't be sent to executors.
    """
    fitted = model.stages[-1]
    weights = [float(w) for w in fitted.coefficients.toArray()]
    terms, at = [F.lit(float(fitted.intercept))], 0
    for name, indexer, size in zip(CATEGORICAL, model.stages, model.stages[len(CATEGORICAL)].categorySizes):
        of_value = F.lit(weights[at + len(indexer.labels)]) if size > len(indexer.labels) else F.lit(0.0)
        for i, label in enumerate(indexer.labels):
            of_value = F.when(F.col(name) == label, F.lit(weights[at + i])).otherwise(of_value)
        terms.append(of_value)
        at += size
    terms += [F.col(name) * weight for name, weight in zip(NUMERIC, weights[at:], strict=True)]
    return 1 / (1 + F.exp(-sum(terms[1:], terms[0])))


def failure_auc(model: PipelineModel, held_out: DataFrame) -> float:
    """Area under the ROC curve of ``model`` on labelled rows it did not see."""
    scored = held_out.withColumn("rawPrediction", failure_probability(model))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)


def planned_entries(migration_manifest: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Valid manifest entries as table moves: (seq, source, destination, action).

    Schema-level syncs expand to the tables they would actually sync.
    """
    checked = check_manifest_df(migration_manifest).where("valid")
    action = (
        F.when(F.col("migration_type") == "DEEP_CLONE", F.lit("DEEP_CLONE"))
        .when(F.col("as_external"), F.lit("SYNC_TABLE_AS_EXTERNAL"))
        .otherwise(F.lit("SYNC_TABLE"))
    )
    tables = checked.where(F.col("level") == "table").select("seq", "source", "destination", action.alias("action"))
    schema_rows = (
        expand_schema_entries(migration_manifest, catalog_tables)
        .where(F.col("treatment") == "sync")
        .join(checked.select("seq", "as_external"), "seq")
        .select(
            "seq", "source", "destination",
            F.when(F.col("as_external"), F.lit("SYNC_TABLE_AS_EXTERNAL")).otherwise(F.lit("SYNC_TABLE")).alias("action"),
        )
    )
    return tables.unionByName(schema_rows)


def _completed_destinations(run_ledger: DataFrame) -> DataFrame:
    return (
        run_ledger.where(F.col("status") == "completed")
        .select(F.lower("destination").alias("_done"))
        .distinct()
    )


def predict_migration_failure(
    run_ledger: DataFrame, catalog_tables: DataFrame, data_files: DataFrame, migration_manifest: DataFrame
) -> DataFrame:
    """Failure probability of every planned table move not yet completed."""
    features = table_features(catalog_tables, data_files)
    # The rounds of the fit read the stored rows, not the joins behind them.
    path = f"{new_area(run_ledger.sparkSession, 'attempts')}/rows"
    failure_training_rows(run_ledger, features).write.parquet(path)
    model = fit_failure_model(run_ledger.sparkSession.read.parquet(path))
    done = _completed_destinations(run_ledger)
    pending = planned_entries(migration_manifest, catalog_tables)
    pending = pending.join(done, F.lower(pending["destination"]) == done["_done"], "left_anti")
    p = failure_probability(model)
    return _with_features(pending, features).select(
        "seq", "source", "destination", "action", "table_type", "provider",
        F.col("bytes").cast("bigint").alias("bytes"),
        F.col("files").cast("bigint").alias("files"),
        (F.col("partitioned") > 0).alias("partitioned"),
        p.alias("failure_probability"),
        (p >= 0.5).alias("likely_to_fail"),
    )


def clone_training_rows(run_ledger: DataFrame, features: DataFrame) -> DataFrame:
    """Completed deep clones: seconds taken, rows copied and source bytes."""
    clones = run_ledger.where(
        (F.col("status") == "completed") & (F.col("action") == "DEEP_CLONE")
        & F.col("end_time").isNotNull() & F.col("rows_copied").isNotNull()
    ).select(
        "source",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)).alias("label"),
        F.col("rows_copied").cast("double").alias("rows"),
    )
    j = clones.join(features.select("table_key", "bytes"), F.lower(clones["source"]) == features["table_key"], "left")
    return j.select("label", "rows", F.coalesce("bytes", F.lit(0.0)).alias("bytes"))


def fit_duration_model(training: DataFrame):
    """Least squares: seconds = a + b * rows + c * bytes."""
    assembled = VectorAssembler(inputCols=["rows", "bytes"], outputCol="features").transform(training)
    return LinearRegression(labelCol="label", featuresCol="features", regParam=0.0).fit(assembled)


def estimate_clone_duration(
    run_ledger: DataFrame, catalog_tables: DataFrame, data_files: DataFrame,
    migration_manifest: DataFrame | None = None, window_hours: float = WINDOW_HOURS,
) -> DataFrame:
    """Estimated seconds for each pending clone and whether it fits one window.

    Pending clones are the DEEP_CLONE entries of the manifest whose
    destination has no completed attempt; without a manifest, the ledger's
    clone destinations that never completed.  A source whose files carry no
    row counts (text formats) gets rows imputed from its bytes at the rows
    per byte seen in training.
    """
    features = table_features(catalog_tables, data_files)
    training = clone_training_rows(run_ledger, features)
    model = fit_duration_model(training)
    rows_per_byte = training.agg(F.sum("rows") / F.sum("bytes")).first()[0] or 0.0
    done = _completed_destinations(run_ledger)
    if migration_manifest is not None:
        pending = planned_entries(migration_manifest, catalog_tables).where(F.col("action") == "DEEP_CLONE")
    else:
        pending = (
            run_ledger.where(F.col("action") == "DEEP_CLONE")
            .select(F.col("seq"), "source", "destination")
            .dropDuplicates(["destination"])
        )
    pending = pending.join(done, F.lower(pending["destination"]) == done["_done"], "left_anti")
    j = pending.join(features, F.lower(pending["source"]) == features["table_key"], "left")
    bytes_ = F.coalesce("bytes", F.lit(0.0))
    rows = F.coalesce(F.col("rows"), bytes_ * F.lit(float(rows_per_byte)))
    c = model.coefficients.toArray()
    estimate = F.greatest(F.lit(float(model.intercept)) + F.lit(float(c[0])) * rows + F.lit(float(c[1])) * bytes_,
                          F.lit(0.0))
    return j.select(
        "seq", "source", "destination",
        rows.cast("bigint").alias("source_rows"),
        bytes_.cast("bigint").alias("source_bytes"),
        F.col("rows").isNull().alias("rows_imputed"),
        estimate.alias("estimated_seconds"),
        (estimate <= F.lit(window_hours * 3600.0)).alias("fits_window"),
    )


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def predict_migration_failure_job(spark: SparkSession, root: str) -> DataFrame:
    return predict_migration_failure(*_t(spark, root, "run_ledger", "catalog_tables", "data_files", "migration_manifest"))


def estimate_clone_duration_job(spark: SparkSession, root: str) -> DataFrame:
    return estimate_clone_duration(*_t(spark, root, "run_ledger", "catalog_tables", "data_files", "migration_manifest"))
