"""Migration order from view dependencies: views move after what they read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.operators.graph import dag_levels, reachability
from tablemove.operators.listing import catalog_entries
from tablemove.sources import read_table


def _view_edges(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("table_type") == "VIEW").select(
        F.lower("full_name").alias("src"), F.explode("depends_on").alias("dst")
    ).select("src", F.lower("dst").alias("dst")).where(F.col("dst").isNotNull())


def view_dependency_closure(catalog_tables: DataFrame) -> DataFrame:
    """Every table or view each view depends on, directly or not, with depth."""
    entries = catalog_entries(catalog_tables)
    reach = reachability(_view_edges(entries))
    known = entries.select(F.lower("full_name").alias("node"), F.lit(True).alias("_e")).distinct()
    return reach.join(known, "node", "left").select(
        F.col("start").alias("view_name"),
        F.col("node").alias("dependency"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce("_e", F.lit(False)).alias("exists"),
    )


def migration_levels(catalog_tables: DataFrame) -> DataFrame:
    """Level of each source table and view; null on or behind a cycle."""
    entries = catalog_entries(catalog_tables).where(F.col("catalog_name") == "hive_metastore")
    nodes = entries.select(F.lower("full_name").alias("node"), "table_type").dropDuplicates(["node"])
    edges = _view_edges(entries).join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")
    levels = dag_levels(nodes.select("node"), edges)
    return nodes.join(levels, "node").select(F.col("node").alias("full_name"), "table_type", "level")


def view_dependency_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return view_dependency_closure(read_table(spark, root, "catalog_tables"))


def migration_levels_job(spark: SparkSession, root: str) -> DataFrame:
    return migration_levels(read_table(spark, root, "catalog_tables"))
