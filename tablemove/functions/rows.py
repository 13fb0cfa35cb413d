"""Whole-row values that compare exactly and can be grouped or joined on.

Spark already compares null-safely in grouping, ``<=>`` treats NaN as equal
to NaN, and text compares byte for byte.  What it cannot group on are maps
and variants, so those become sorted entry arrays and JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def _needs_rewrite(t: DataType) -> bool:
    if isinstance(t, (MapType, VariantType)):
        return True
    if isinstance(t, ArrayType):
        return _needs_rewrite(t.elementType)
    if isinstance(t, StructType):
        return any(_needs_rewrite(f.dataType) for f in t.fields)
    return False


def _comparable(col: Column, t: DataType) -> Column:
    if isinstance(t, VariantType):
        return F.to_json(col)
    if isinstance(t, MapType):
        return F.array_sort(F.map_entries(col))
    if isinstance(t, ArrayType) and _needs_rewrite(t.elementType):
        return F.transform(col, lambda x: _comparable(x, t.elementType))
    if isinstance(t, StructType) and _needs_rewrite(t):
        return F.when(col.isNotNull(), F.struct(*[_comparable(col[f.name], f.dataType).alias(f.name) for f in t.fields]))
    return col


def comparable(df: DataFrame) -> DataFrame:
    """``df`` with map and variant columns turned into groupable values."""
    return df.select(*[_comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def aligned(src: DataFrame, dst: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the source's columns, matched by name, in source order."""
    missing = [c for c in src.columns if c not in dst.columns]
    if missing:
        raise ValueError(f"destination lacks columns {missing}")
    return comparable(src), comparable(dst.select(*[F.col(f"`{c}`") for c in src.columns]))
