"""Group vectors around centroids with lookup tables instead of vector arithmetic, exactly.

Every component is put on a grid of whole numbers, so each dimension holds few
different values. A round tabulates the squared difference of every value that
occurs in a dimension from every centroid. The distance of a vector is then a
sum of table entries, and all sums and means are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemove.llm.vectors import matrix
from tablemove.sources import read_table
from tablemove.workspace import new_area


def on_grid(column: pa.Array, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` finite components, and their components as ``floor(scale * x)``."""
    kept = np.array(column.value_lengths().fill_null(-1)) == size
    x = column.filter(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    finite = np.isfinite(x).all(axis=1)
    kept[kept] = finite
    cells = np.floor(x[finite] * scale)
    if np.abs(cells).max(initial=0) > math.isqrt(2**60 // size):
        raise ValueError("a vector has components too large for exact 64-bit distances; use a smaller scale")
    return kept, cells.astype(np.int64)


def nearest_centroids(cells: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smaller one of a tie) and the squared distance."""
    distances = np.zeros((len(cells), len(centroids)), np.int64)
    for dimension in range(cells.shape[1]):
        values, place = np.unique(cells[:, dimension], return_inverse=True)
        table = (values[:, None] - centroids[:, dimension]) ** 2
        distances += table[place]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(cells)), nearest]


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors; one without vectors stays where it is."""
    count, size = centroids.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            if batch.num_rows:
                cells = matrix(batch.column(0), np.int64)
                nearest, _ = nearest_centroids(cells, centroids)
                np.add.at(sums, nearest, cells)
                members += np.bincount(nearest, minlength=count)
        cluster, dimension = np.divmod(np.arange(count * size), size)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(dimension), pa.array(sums.ravel()), pa.array(members[cluster])], ["cluster", "dimension", "total", "members"])

    parts = rows.select("cells").mapInArrow(add_up, "cluster long, dimension long, total long, members long")
    exact = parts.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
    moved = centroids.copy()
    for cluster, dimension, total, members in exact.where("members > 0").collect():  # one row per component of a centroid
        moved[cluster, dimension] = int(total) // members
    return moved


def cluster_vectors(items: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64, seed: int = 1) -> DataFrame:
    """Assign every vector (``id``, ``vector``) to one of ``clusters`` centroids after ``rounds`` of moving them.

    Returns ``id``, ``cluster``, ``distance`` (squared, on the grid) and
    ``centroid``. Vectors that are null, have another length than ``size`` or
    hold null or non-finite components are left out. The first centroids are
    the vectors whose ids have the smallest hashes, so a rerun gives the same
    clusters; null ids come last there, and repeated rows count each time. With
    fewer vectors than clusters, every vector begins as a centroid.
    """
    spark = items.sparkSession
    area = new_area(spark, "centroids")
    id_type = items.schema["id"].dataType.simpleString()

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, cells = on_grid(batch.column(1), size, scale)
            ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), pa.ListArray.from_arrays(ends, pa.array(cells.ravel()))], ["id", "cells"])

    # Small whole numbers are stored in a byte or so, and every round reads them again.
    items.select("id", "vector").mapInArrow(convert, f"id {id_type}, cells array<long>").write.parquet(f"{area}/cells")
    rows = spark.read.parquet(f"{area}/cells")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "cells").limit(clusters).collect()
    centroids = np.array([r.cells for r in first], np.int64).reshape(len(first), size)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest, distance = nearest_centroids(matrix(batch.column(1), np.int64), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    rows.mapInArrow(assign, f"id {id_type}, cluster int, distance long").write.parquet(f"{area}/assigned")
    places = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return spark.read.parquet(f"{area}/assigned").join(F.broadcast(places), "cluster").select("id", "cluster", "distance", "centroid")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its squared distance, and how tight its cluster and the whole clustering are."""
    items = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = cluster_vectors(items)
    tightness = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("centroid"))
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    clusters = tightness.select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"), F.sha2(components, 256).alias("centroid_sha256")
    )
    return found.join(F.broadcast(clusters), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
