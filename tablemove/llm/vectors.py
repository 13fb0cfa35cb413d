"""Shared handling of vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, no zero vector, no null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def dimensions(rows: DataFrame, vector_col: str = "vector") -> int:
    """The most frequent vector length (0 for an empty table)."""
    found = rows.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found["n"] if found else 0


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column with lists of one length as a matrix, in double precision unless told otherwise."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)
