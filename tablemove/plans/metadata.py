"""Metadata drift between migrated copies and their sources, from the listings.

A copy is a table carrying ``migration.source``; its source is the listed
table of that full name.  Columns and properties of both sides meet in a
full outer join per pair, so every difference becomes one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.functions.props import SOURCE_KEY, prop
from tablemove.operators.listing import catalog_entries
from tablemove.sources import read_table


def copy_pairs(catalog_tables: DataFrame) -> DataFrame:
    """(d_id, destination, s_id, source) for every copy whose source is listed."""
    e = catalog_entries(catalog_tables)
    copies = e.where(prop("properties", SOURCE_KEY).isNotNull()).select(
        F.col("table_id").alias("d_id"), F.col("full_name").alias("destination"),
        prop("properties", SOURCE_KEY).alias("source"),
    )
    sources = e.select(F.col("table_id").alias("s_id"), F.col("full_name").alias("source"))
    return copies.join(sources, "source").select("d_id", "destination", "s_id", "source")


def _columns(table_columns: DataFrame) -> DataFrame:
    return table_columns.dropDuplicates(["table_id", "ordinal"]).select("table_id", "column_name", "data_type")


def _column_diff(pairs: DataFrame, table_columns: DataFrame) -> DataFrame:
    cols = _columns(table_columns)
    src = pairs.join(cols.withColumnRenamed("table_id", "s_id"), "s_id").select(
        "destination", "source", "column_name", F.col("data_type").alias("s_type"))
    dst = pairs.join(cols.withColumnRenamed("table_id", "d_id"), "d_id").select(
        "destination", "source", "column_name", F.col("data_type").alias("d_type"))
    return src.join(dst, ["destination", "source", "column_name"], "full")


def _properties(catalog_tables: DataFrame, id_name: str) -> DataFrame:
    return (
        catalog_tables.select(F.col("table_id").alias(id_name), F.explode("properties").alias("kv"))
        .select(id_name, F.col("kv.key").alias("key"), F.col("kv.value").alias("value"))
        .where(~F.col("key").startswith("migration."))
        .groupBy(id_name, "key").agg(F.first("value").alias("value"))
    )


def compare_metadata(catalog_tables: DataFrame, table_columns: DataFrame) -> DataFrame:
    pairs = copy_pairs(catalog_tables)
    cols = _column_diff(pairs, table_columns)
    col_rows = cols.where(
        F.col("s_type").isNull() | F.col("d_type").isNull() | (F.lower("s_type") != F.lower("d_type"))
    ).select(
        "destination", "source", F.lit("column").alias("section"), F.col("column_name").alias("item"),
        F.when(F.col("s_type").isNull() | F.col("d_type").isNull(), F.lit("presence")).otherwise(F.lit("type"))
        .alias("attribute"),
        F.col("s_type").alias("source_value"), F.col("d_type").alias("destination_value"),
    )
    sp = pairs.join(_properties(catalog_tables, "s_id"), "s_id").select(
        "destination", "source", "key", F.col("value").alias("s_value"), F.lit(True).alias("in_source"))
    dp = pairs.join(_properties(catalog_tables, "d_id"), "d_id").select(
        "destination", "source", "key", F.col("value").alias("d_value"), F.lit(True).alias("in_copy"))
    props = sp.join(dp, ["destination", "source", "key"], "full")
    both = F.col("in_source").isNotNull() & F.col("in_copy").isNotNull()
    prop_rows = props.where(~both | ~F.equal_null("s_value", "d_value")).select(
        "destination", "source", F.lit("property").alias("section"), F.col("key").alias("item"),
        F.when(both, F.lit("value")).otherwise(F.lit("presence")).alias("attribute"),
        F.col("s_value").alias("source_value"), F.col("d_value").alias("destination_value"),
    )
    return col_rows.unionByName(prop_rows)


def compare_schemas_bulk(catalog_tables: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Per copy: columns missing, extra and retyped against its source.

    The per-pair lists are bounded by the number of columns of one table.
    """
    pairs = copy_pairs(catalog_tables)
    cols = _column_diff(pairs, table_columns)
    per = cols.groupBy("destination", "source").agg(
        F.array_sort(F.collect_list(F.when(F.col("d_type").isNull(), F.col("column_name")))).alias("missing_columns"),
        F.array_sort(F.collect_list(F.when(F.col("s_type").isNull(), F.col("column_name")))).alias("extra_columns"),
        F.array_sort(F.collect_list(F.when(
            F.col("s_type").isNotNull() & F.col("d_type").isNotNull() & (F.lower("s_type") != F.lower("d_type")),
            F.col("column_name"),
        ))).alias("retyped_columns"),
    )
    empty = F.array().cast("array<string>")
    out = pairs.select("destination", "source").distinct().join(per, ["destination", "source"], "left").select(
        "destination", "source",
        F.coalesce("missing_columns", empty).alias("missing_columns"),
        F.coalesce("extra_columns", empty).alias("extra_columns"),
        F.coalesce("retyped_columns", empty).alias("retyped_columns"),
    )
    return out.withColumn(
        "same_schema",
        (F.size("missing_columns") == 0) & (F.size("extra_columns") == 0) & (F.size("retyped_columns") == 0),
    )


def compare_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_metadata(read_table(spark, root, "catalog_tables"), read_table(spark, root, "table_columns"))


def compare_schemas_bulk_job(spark: SparkSession, root: str) -> DataFrame:
    return compare_schemas_bulk(read_table(spark, root, "catalog_tables"), read_table(spark, root, "table_columns"))
