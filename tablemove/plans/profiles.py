"""Keep the column profile of a large, growing table up to date without reading it whole.

Every partition has its own counts and sketches. They can be merged, so only
partitions with new files are read, and the profile of the table is put
together from all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablemove.operators.catalog import quote_name
from tablemove.operators.incremental import Memory, in_partitions, partition_versions, same_values
from tablemove.operators.reconcile import _distinct_text
from tablemove.workspace import new_area

_DISTINCT_BITS = 14  # a standard error of 0.8%
_MEDIAN_SIZE = 800  # a rank error below 0.5%


def _sketches(df: DataFrame, cols: list[str], columns: Sequence[str]) -> DataFrame:
    """Per partition and column: rows, nulls, and sketches of the distinct values and of the numbers."""
    types = {f.name: f.dataType for f in df.schema}

    def cell(name: str) -> Column:
        c, kind = F.col(quote_name(name)), types[name]
        number = c.cast("double") if isinstance(kind, NumericType) else F.lit(None).cast("double")
        return F.struct(F.lit(name).alias("column_name"), _distinct_text(c, kind).alias("text"), F.when(~F.isnan(number), number).alias("number"))

    cells = df.select(*[F.col(quote_name(c)) for c in cols], F.explode(F.array(*map(cell, columns))).alias("cell")).select(*map(quote_name, cols), "cell.*")
    return cells.groupBy(*map(quote_name, cols), "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("text").isNull()).alias("nulls"),
        F.hll_sketch_agg("text", _DISTINCT_BITS).alias("distinct_sketch"), F.kll_sketch_agg_double("number", F.lit(_MEDIAN_SIZE)).alias("number_sketch"),
        F.count("number").alias("numbers"),
    )


def update_profile(spark: SparkSession, table: str, memory: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The profile of a partitioned table, after reading the partitions that are new or have other files than last time.

    Columns: ``column_name``, ``rows``, ``nulls``, ``distinct_estimate`` (about
    1% off) and ``median_estimate`` (numbers only, without NaN; its rank is less
    than 1% off). ``memory`` is a folder for this table. Call it with the same
    ``columns`` each time; by default these are all but the partition columns.
    """
    area, known = new_area(spark, "profile"), Memory(spark, memory)
    rows = spark.table(quote_name(table))
    versions = partition_versions(spark, table, f"{area}/versions")
    cols = versions.columns[:-1]
    columns = list(columns or [c for c in rows.columns if c not in cols])
    last, changed = known.last(), versions
    if last is not None:
        unchanged = last.alias("l").join(versions.alias("v"), [*same_values("l", "v", cols), F.col("l.version") == F.col("v.version")], "left_semi")
        changed = versions.alias("v").join(last.alias("l"), [*same_values("l", "v", cols), F.col("l.version") == F.col("v.version")], "left_anti")
    found = _sketches(in_partitions(rows, changed, cols), cols, columns)
    fresh = found.alias("f").join(changed.alias("v"), same_values("f", "v", cols)).select("f.*", "v.version")
    kept = known.keep(fresh if last is None else unchanged.unionByName(fresh))
    merged = kept.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_estimate"),
        F.kll_merge_agg_double(F.when(F.col("numbers") > 0, F.col("number_sketch"))).alias("all_numbers"), F.sum("numbers").alias("numbers"),
    )
    median = F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("all_numbers", F.lit(0.5)))
    return merged.select("column_name", "rows", "nulls", "distinct_estimate", median.alias("median_estimate"))
