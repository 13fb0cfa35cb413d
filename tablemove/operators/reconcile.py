"""Compare a source table with its copy, from cheap counts to exact diffs.

Every comparison aligns columns by name.  Exact multiset comparisons tag each
row with +1 (source) or -1 (destination) and aggregate by the whole row: one
shuffle, with map-side combining that collapses heavily repeated rows before
they move, so a hot row value cannot overload one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from tablemove.functions.rows import aligned, comparable

_SIDE = "__side"


def _tagged(src: DataFrame, dst: DataFrame) -> tuple[DataFrame, list[str]]:
    s, d = aligned(src, dst)
    cols = list(s.columns)
    return s.withColumn(_SIDE, F.lit(1)).unionByName(d.withColumn(_SIDE, F.lit(-1))), cols


def row_count_comparison(src: DataFrame, dst: DataFrame) -> DataFrame:
    """One row: source_rows, destination_rows, difference, match.

    Both scans feed one global aggregate (no cross join of two counts); the
    scans read no columns, only row counts from the files.
    """
    tagged = src.select(F.lit(1).alias("s")).unionByName(dst.select(F.lit(0).alias("s")))
    agg = tagged.agg(F.sum("s").alias("source_rows"), F.sum(1 - F.col("s")).alias("destination_rows"))
    return agg.select(
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("destination_rows", F.lit(0)).cast("bigint").alias("destination_rows"),
    ).select(
        "source_rows", "destination_rows",
        (F.col("destination_rows") - F.col("source_rows")).alias("difference"),
        (F.col("destination_rows") == F.col("source_rows")).alias("match"),
    )


def partition_comparison(src: DataFrame, dst: DataFrame, cols: list[str]) -> DataFrame:
    """Row counts per partition value on each side (null is its own value)."""
    tagged = src.select(*cols, F.lit(1).alias("s")).unionByName(dst.select(*cols, F.lit(0).alias("s")))
    agg = tagged.groupBy(*cols).agg(
        F.sum("s").cast("bigint").alias("source_rows"),
        F.sum(1 - F.col("s")).cast("bigint").alias("destination_rows"),
    )
    status = (
        F.when(F.col("source_rows") == F.col("destination_rows"), F.lit("same"))
        .when(F.col("destination_rows") == 0, F.lit("missing"))
        .when(F.col("source_rows") == 0, F.lit("extra"))
        .otherwise(F.lit("different"))
    )
    return agg.withColumn("status", status)


def row_difference(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Rows whose count differs between the sides, with side and copies."""
    tagged, cols = _tagged(src, dst)
    diff = tagged.groupBy(*cols).agg(F.sum(_SIDE).alias("_d")).where(F.col("_d") != 0)
    original = [F.col(c) for c in cols]
    out = diff.select(
        *original,
        F.when(F.col("_d") > 0, F.lit("source_only")).otherwise(F.lit("destination_only")).alias("side"),
        F.abs("_d").cast("bigint").alias("copies"),
    )
    return _restore_types(out, src, cols)


def _restore_types(out: DataFrame, src: DataFrame, cols: list[str]) -> DataFrame:
    """Map columns compared as entry arrays go back to maps in the output."""
    fixes = {
        f.name: F.map_from_entries(F.col(f"`{f.name}`"))
        for f in src.schema.fields
        if f.name in cols and isinstance(f.dataType, MapType)
    }
    return out.withColumns(fixes) if fixes else out


def _changed_columns(cols: list[str], left: str, right: str) -> F.Column:
    flags = [F.when(~F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")), F.lit(c)) for c in cols]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def keyed_comparison(src: DataFrame, dst: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: same, changed, missing, extra or duplicate_key.

    Exact repeats on one side count once.  First a distinct over (side, row),
    which spreads a hot key's distinct rows over many tasks, then a per-key
    aggregation with fixed-size buffers: the number of distinct rows per side
    and the largest row of each side.
    """
    tagged, cols = _tagged(src, dst)
    distinct = tagged.distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    per_key = distinct.groupBy(*keys).agg(
        F.count(F.when(F.col(_SIDE) == 1, 1)).alias("_ns"),
        F.count(F.when(F.col(_SIDE) == -1, 1)).alias("_nd"),
        F.max(F.when(F.col(_SIDE) == 1, row)).alias("_s"),
        F.max(F.when(F.col(_SIDE) == -1, row)).alias("_d"),
    )
    status = (
        F.when((F.col("_ns") > 1) | (F.col("_nd") > 1), F.lit("duplicate_key"))
        .when(F.col("_nd") == 0, F.lit("missing"))
        .when(F.col("_ns") == 0, F.lit("extra"))
        .when(F.col("_s").eqNullSafe(F.col("_d")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return per_key.withColumn("status", status).select(
        *keys, "status",
        F.when(F.col("status") == "changed", _changed_columns(cols, "_s", "_d")).otherwise(empty).alias(
            "changed_columns"
        ),
    )


def sampled_comparison(src: DataFrame, dst: DataFrame, key: str, n: int = 1000) -> DataFrame:
    """Look up a repeatable sample of ``n`` source keys in the destination.

    The sample is the n keys with the smallest MD5 of their decimal text (ties
    by key): a top-n that keeps n rows per task, then merges them in one task.  Only
    rows of sampled keys are shuffled afterwards; the n keys are a
    parameter-bounded broadcast.
    """
    s, d = aligned(src, dst)
    cols = list(s.columns)
    digest = F.md5(F.col(key).cast("string"))
    keys = (
        s.select(key).distinct()
        .orderBy(digest, F.col(key))
        .limit(n)
    )
    sample = F.broadcast(keys)
    ss = s.join(sample, key, "left_semi").distinct()
    dd = d.join(sample, key, "left_semi").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    matched = ss.join(dd, [ss[f"`{c}`"].eqNullSafe(dd[f"`{c}`"]) for c in cols], "left_semi").select(key).distinct()
    first_s = ss.groupBy(key).agg(F.min(row).alias("_s"))
    first_d = dd.groupBy(key).agg(F.min(row).alias("_d"))
    j = (
        keys.join(first_s, key, "left")
        .join(first_d, key, "left")
        .join(matched.withColumn("_m", F.lit(True)), key, "left")
    )
    status = (
        F.when(F.col("_d").isNull(), F.lit("missing"))
        .when(F.col("_m"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return j.select(
        key,
        status.alias("status"),
        F.when(status == "changed", _changed_columns(cols, "_s", "_d")).otherwise(empty).alias("changed_columns"),
    )


def partition_digest_difference(src: DataFrame, dst: DataFrame, cols: list[str]) -> DataFrame:
    """Partitions whose multiset of rows differs, with the count of unmatched rows."""
    tagged, all_cols = _tagged(src, dst)
    per_row = tagged.groupBy(*all_cols).agg(
        F.count(F.when(F.col(_SIDE) == 1, 1)).alias("_cs"),
        F.count(F.when(F.col(_SIDE) == -1, 1)).alias("_cd"),
    )
    per_part = per_row.groupBy(*cols).agg(
        F.sum("_cs").cast("bigint").alias("source_rows"),
        F.sum("_cd").cast("bigint").alias("destination_rows"),
        F.sum(F.abs(F.col("_cs") - F.col("_cd"))).cast("bigint").alias("differing_rows"),
    )
    return per_part.where(F.col("differing_rows") > 0)


def unmatched_rows(src: DataFrame, dst: DataFrame, cols: list[str]) -> DataFrame:
    """Per partition value, how many rows of each side have no counterpart on the other: ``source_only`` and ``copy_only``."""
    tagged, all_cols = _tagged(src, dst)
    more = F.sum(_SIDE).alias("_more")
    return tagged.groupBy(*all_cols).agg(more).groupBy(*cols).agg(
        F.sum(F.greatest("_more", F.lit(0))).alias("source_only"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("copy_only")
    )


def partition_digests(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per partition value the number of ``rows`` and a ``digest`` of them, whatever their order.

    The digest adds up two 64-bit hashes of every row, so only one row per
    partition and task is shuffled. Two partitions with different rows and equal
    digests are about as likely as two equal random 128-bit numbers.
    """
    plain = comparable(df)
    values = []
    for f in plain.schema.fields:
        if f.name not in cols:
            c = F.col(f"`{f.name}`")
            # Hashing passes over nulls, so which columns are null is hashed as well.
            values += [F.to_json(F.struct(c)) if isinstance(f.dataType, (ArrayType, StructType)) else c, c.isNull()]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return plain.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("rows"), F.struct(*hashes).alias("digest"))


def column_statistics(src: DataFrame, dst: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per (column, side): rows, nulls, distinct values, min and max as text.

    One aggregation pass per side computes every column's statistics; the
    per-column results are then unpivoted into rows.  With ``exact=False``
    distinct counts are HyperLogLog++ estimates (relative error ``rsd``).
    """
    s, d = aligned(src, dst)
    outs = []
    for side, df in (("source", s), ("destination", d)):
        exprs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            orderable = not isinstance(f.dataType, (ArrayType, MapType, StructType))
            exprs += [
                F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"),
                (F.min(c).cast("string") if orderable else F.lit(None).cast("string")).alias(f"{f.name}__min"),
                (F.max(c).cast("string") if orderable else F.lit(None).cast("string")).alias(f"{f.name}__max"),
            ]
        agg = df.agg(*exprs)
        rows = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`{f.name}__nulls`").alias("nulls"),
                F.col(f"`{f.name}__min`").alias("min_text"),
                F.col(f"`{f.name}__max`").alias("max_text"),
            )
            for f in df.schema.fields
        ]
        stats = agg.select(F.col("__rows").alias("rows"), F.explode(F.array(*rows)).alias("c")).select(
            "c.column_name", "rows", "c.nulls", "c.min_text", "c.max_text",
        )
        distinct = _distinct_counts(df, exact, rsd)
        outs.append(
            stats.join(distinct, "column_name", "left").select(
                "column_name", F.lit(side).alias("side"), "rows", "nulls",
                F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                "min_text", "max_text",
            )
        )
    return reduce(DataFrame.unionByName, outs)


def _distinct_text(c: F.Column, t) -> F.Column:
    """A text form in which two values are equal exactly when the values are
    (for doubles and floats -0.0 is 0.0 and every NaN is one value)."""
    if isinstance(t, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0).cast(t)).otherwise(c)
    if isinstance(t, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return c.cast("string")


def _distinct_counts(df: DataFrame, exact: bool, rsd: float) -> DataFrame:
    """Distinct non-null values per column, from one (column, value) stack.

    Every row becomes one item per column; distinct items are found with a
    single shuffle that deduplicates map-side, so a value repeated a billion
    times moves once per task.  With ``exact=False`` one HyperLogLog++ sketch
    per column replaces the deduplication.
    """
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), _distinct_text(F.col(f"`{f.name}`"), f.dataType).alias("v"))
        for f in df.schema.fields
    ]
    items = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where(F.col("v").isNotNull())
    if exact:
        return items.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return items.groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("distinct_values"))
