"""Approximate nearest neighbours with cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a fast Hadamard
transform) is applied to each vector's direction; its bucket is the nearest of
the signed coordinate axes. Several tables have rotations of their own. A
query looks into the buckets of its few nearest axes in every table, and the
vectors there are ranked by their exact distance.

How many axes to probe is measured: for a few queries, the true neighbours
are found by comparing with every vector, and the probes are the fewest that
would have reached the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemove.llm.vectors import dimensions, is_usable, matrix
from tablemove.sources import read_table
from tablemove.workspace import shared_dir

_TABLES = 8
#: Vectors of a bucket that one task compares with the bucket's queries.
_PART = 20_000


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each signed axis is to each vector after the table's rotation."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        x = x * flips
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), size)
            step *= 2
        x /= np.sqrt(size)
    return np.concatenate([x, -x], axis=1)


def nearest(queries: np.ndarray, query_ids, vectors: np.ndarray, ids, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest vectors by exact distance, ties to smaller ids, itself left out."""
    rough = (vectors**2).sum(axis=1) - 2 * queries @ vectors.T
    found = []
    for i, row in enumerate(rough):
        if len(row) > k + 1:
            edge = np.partition(row, k)[k]
            at = np.flatnonzero(row <= edge + 1e-9 * (1 + abs(edge) + (queries[i] ** 2).sum()))
        else:
            at = np.arange(len(row))
        at = at[ids[at] != query_ids[i]]
        exact = np.sqrt(((vectors[at] - queries[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[at], exact))[:k]
        found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at][order], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


_FOUND = "query_id long, vec_id long, score double"


def probes_needed(items: DataFrame, queries: DataFrame, k: int, recall: float, sample: int = 50) -> int:
    """The fewest axes per table with which ``sample`` queries find the wanted share of their true neighbours."""
    rows = queries.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if rows.empty:
        return 1
    asked = np.array(rows["vector"].tolist(), dtype=np.float64)
    asked_ids = rows["id"].to_numpy()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pandas(nearest(asked, asked_ids, matrix(batch.column(1)), batch.column(0).to_numpy(), k), preserve_index=False)

    true = _best(items.mapInArrow(compare, _FOUND), k).join(items.withColumnRenamed("id", "vec_id"), "vec_id").select("query_id", "vector").toPandas()
    if true.empty:
        return 1
    neighbours = np.array(true["vector"].tolist(), dtype=np.float64)
    at = pd.Series(np.arange(len(asked_ids)), index=asked_ids).loc[true["query_id"]].to_numpy()
    tries = []
    for table in range(_TABLES):
        scores = axis_scores(asked, table)[at]
        bucket = axis_scores(neighbours, table).argmax(axis=1)
        tries.append((scores > scores[np.arange(len(at)), bucket][:, None]).sum(axis=1))
    return int(np.quantile(np.min(tries, axis=0), recall, method="higher")) + 1


def nearest_neighbours(items: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """Search ``items`` for each of ``queries`` (both: ``id`` long, ``vector``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance. Ties go to the smaller id; an item with the query's own
    id is left out; a repeated item counts once. Vectors without a direction
    (null, zero, non-finite), null ids and vectors of another than the usual
    length take no part.
    """
    shared_dir(items.sparkSession)
    size = dimensions(items.where(is_usable(F.col("vector"))))
    usable = lambda rows: rows.where(F.col("id").isNotNull() & is_usable(F.col("vector")) & (F.size("vector") == size))
    items, queries = usable(items), usable(queries)
    probes = probes_needed(items, queries, k, recall)

    def buckets(count: int):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = matrix(batch.column(1))
                    near = [np.argsort(-axis_scores(vectors, t), axis=1, kind="stable")[:, :count] + t * 4 * vectors.shape[1] for t in range(_TABLES)]
                    rows = np.concatenate(near, axis=1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows.tolist(), pa.list_(pa.int64()))], ["id", "vector", "buckets"])

        return run

    schema = f"id long, vector {items.schema['vector'].dataType.simpleString()}, buckets array<long>"
    spread = lambda rows, count: rows.select("id", "vector").mapInArrow(buckets(count), schema).select("id", "vector", F.explode("buckets").alias("bucket"))
    indexed, asked = spread(items, 1), spread(queries, probes)
    parts = indexed.groupBy("bucket").agg(F.ceil(F.count("id") / _PART).cast("int").alias("parts"))
    indexed = indexed.join(parts.toDF("bucket", "parts"), "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = asked.join(parts.toDF("bucket", "parts"), "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(near: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        stack = lambda rows: np.array(rows["vector"].tolist(), dtype=np.float64).reshape(len(rows), -1)
        if near.empty or wanted.empty:
            return nearest(np.empty((0, 1)), [], np.empty((0, 1)), np.empty(0), k)
        return nearest(stack(wanted), wanted["id"].to_numpy(), stack(near), near["id"].to_numpy(), k)

    found = indexed.groupBy("bucket", "part").cogroup(asked.groupBy("bucket", "part")).applyInPandas(search, _FOUND)
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    items = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(items, items.where("id % 100 = 0"))
