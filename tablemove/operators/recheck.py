"""Compare a copy with its source again and again, reading only what has changed.

The comparison goes down three steps. Partitions whose files are the same as
last time keep their result. The others are digested, and only where the
digests of both sides differ are single rows compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.operators.catalog import describe, quote_name
from tablemove.operators.incremental import Memory, in_partitions, partition_versions, same_values
from tablemove.operators.reconcile import partition_digests, unmatched_rows
from tablemove.workspace import new_area


def recheck_copy(spark: SparkSession, source: str, copy: str, memory: str) -> DataFrame:
    """Per partition that differs: ``source_only`` and ``copy_only``, the rows of one side without a counterpart on the other.

    ``memory`` is a folder for this pair of tables; the first call compares
    everything. Rows compare by column name, and repeated rows count each time.
    Both tables must have the same partition columns.
    """
    cols, area, known = describe(spark, source).partition_columns, new_area(spark, "recheck"), Memory(spark, memory)
    s, d = (partition_versions(spark, name, f"{area}/{side}").alias(side) for side, name in (("s", source), ("d", copy)))
    value = lambda c: F.coalesce(F.col(f"s.{quote_name(c)}"), F.col(f"d.{quote_name(c)}")).alias(c)
    now = s.join(d, same_values("s", "d", cols), "full").select(*map(value, cols), F.struct("s.version", F.col("d.version").alias("copy_version")).alias("versions"))
    last = known.last()
    if last is None:
        last = now.limit(0).select("*", F.lit(0).cast("long").alias("source_only"), F.lit(0).cast("long").alias("copy_only"))
    seen = now.alias("n").join(last.alias("l"), [*same_values("n", "l", cols), F.col("n.versions").eqNullSafe(F.col("l.versions"))], "left")
    seen.select(*[F.col(f"n.{quote_name(c)}").alias(c) for c in cols], "n.versions", "source_only", "copy_only").write.parquet(f"{area}/seen")
    seen = spark.read.parquet(f"{area}/seen")
    changed = seen.where("source_only IS NULL")

    left, right = (in_partitions(spark.table(quote_name(name)), changed, cols) for name in (source, copy))
    right = right.select(*left.columns)
    digests = partition_digests(left, cols).alias("s").join(partition_digests(right, cols).alias("d"), same_values("s", "d", cols), "full")
    digests.where("NOT (s.rows <=> d.rows AND s.digest <=> d.digest)").select(*map(value, cols)).write.parquet(f"{area}/differing")
    differing = spark.read.parquet(f"{area}/differing")
    unmatched = unmatched_rows(in_partitions(left, differing, cols), in_partitions(right, differing, cols), cols)
    count = lambda name: F.coalesce(F.col(f"c.{name}"), F.col(f"u.{name}"), F.lit(0)).alias(name)
    result = seen.alias("c").join(unmatched.alias("u"), same_values("c", "u", cols), "left")
    kept = known.keep(result.select(*[F.col(f"c.{quote_name(c)}").alias(c) for c in cols], "c.versions", count("source_only"), count("copy_only")))
    return kept.where("source_only > 0 OR copy_only > 0").drop("versions")
