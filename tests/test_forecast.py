"""Models learned from past attempts: checked against least squares and held-out data."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablemove.plans import forecast
from tablemove.sources import DDL
from tablemove.workspace import new_area

T0 = dt.datetime(2026, 3, 1)


def test_duration_model_matches_least_squares(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(60):
        n, b = rng.randint(0, 5_000_000), rng.randint(0, 900_000_000)
        rows.append((3.0 + 2e-6 * n + 4e-9 * b + rng.uniform(-0.5, 0.5), float(n), float(b)))
    rows.append((1.0, 0.0, 0.0))  # an empty table
    df = spark.createDataFrame(rows, "label double, rows double, bytes double")
    model = forecast.fit_duration_model(df)
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    y = np.array([r[0] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert abs(model.intercept - coef[0]) < 1e-3
    assert np.allclose(model.coefficients.toArray(), coef[1:], rtol=1e-3, atol=1e-12)


def test_failure_model_ranks_held_out_attempts(spark):
    observed = Observation("a copy in the same session")
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    rng = random.Random(11)
    rows = []
    for i in range(2000):
        provider = rng.choice(["csv", "delta", "parquet", "json"])
        action = rng.choice(["DEEP_CLONE", "SYNC_TABLE"])
        risk = 0.85 if provider in ("csv", "json") else 0.1
        rows.append((i, f"hive_metastore.s.t{i}", action, float(rng.random() < risk),
                     "EXTERNAL", provider, float(rng.randint(1, 10**9)), float(rng.randint(1, 500)), 0.0))
    df = spark.createDataFrame(
        rows,
        "attempt_id long, source string, action string, label double, table_type string, provider string, "
        "bytes double, files double, partitioned double",
    )
    df = df.withColumns({"log_bytes": F.log1p("bytes"), "log_files": F.log1p("files")})
    train, held_out = df.randomSplit([0.75, 0.25], seed=3)
    model = forecast.fit_failure_model(train)
    assert forecast.failure_auc(model, held_out) > 0.8
    # Stored and read again, a model has no reference to the session any more.
    path = f"{new_area(spark, 'test')}/model"
    model.save(path)
    reread = PipelineModel.load(path)
    unseen = held_out.limit(3).withColumn("provider", F.lit("avro"))
    for rows in (held_out, unseen):
        both = reread.transform(rows).select(vector_to_array("probability")[1].alias("own"), forecast.failure_probability(model).alias("plain")).collect()
        assert both and all(abs(r.own - r.plain) < 1e-12 for r in both)


def test_pending_clone_estimates(spark):
    ledger = spark.createDataFrame(
        [
            (1, 1, 1, "a", "DEEP_CLONE", "DEEP_CLONE", "hive_metastore.s.a", "prod_main.s.a", "completed",
             1000, False, None, None, T0, T0 + dt.timedelta(seconds=11)),
            (2, 1, 2, "b", "DEEP_CLONE", "DEEP_CLONE", "hive_metastore.s.b", "prod_main.s.b", "completed",
             3000, False, None, None, T0, T0 + dt.timedelta(seconds=31)),
            (3, 1, 3, "c", "DEEP_CLONE", "DEEP_CLONE", "hive_metastore.s.c", "prod_main.s.c", "failed",
             None, None, "[BOOM] x", None, T0, T0 + dt.timedelta(seconds=2)),
        ],
        DDL["run_ledger"],
    )
    tables = spark.createDataFrame(
        [
            (i, "hive_metastore", "s", name, "MANAGED", provider, f"/lake/s/{name}", [], None, [], "o", None,
             [], None, [], T0, T0, T0)
            for i, (name, provider) in enumerate([("a", "parquet"), ("b", "parquet"), ("c", "csv")])
        ],
        DDL["catalog_tables"],
    )
    files = spark.createDataFrame(
        [
            ("/lake/s/a/part-0.parquet", 100, T0, 1000, T0),
            ("/lake/s/b/part-0.parquet", 300, T0, 3000, T0),
            ("/lake/s/c/part-0.csv", 200, T0, None, T0),
            ("/lake/s/c/part-0.csv", 200, T0, None, T0),  # listed twice
        ],
        DDL["data_files"],
    )
    out = forecast.estimate_clone_duration(ledger, tables, files).collect()
    assert [r.destination for r in out] == ["prod_main.s.c"]
    (r,) = out
    assert r.rows_imputed and r.source_rows == 2000 and r.source_bytes == 200
    assert abs(r.estimated_seconds - 21.0) < 1e-6 and r.fits_window
