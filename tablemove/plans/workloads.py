"""Point saved queries at the migrated tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.functions.names import DEFAULT_SOURCE_CATALOG, full_name
from tablemove.functions.sqltext import move_tables, table_names
from tablemove.operators.catalog import quote_name
from tablemove.plans.views import latest_copies
from tablemove.sources import read_table


def _names_in(text: Column) -> Column:
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [] if t is None else table_names(t))

    return F.pandas_udf(run, "array<string>")(text)


def _rewrite(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for query, text, tables in zip(frame["query_id"], frame["sql_text"], frame["tables"]):
            new_names = {t["old"]: t["new"] and quote_name(t["new"]) for t in (() if tables is None else tables)}
            new_text, used = (None, set()) if text is None else move_tables(text, new_names)
            rows.append((query, new_text, sorted(t for t in used if new_names[t]), sorted(t for t in used if not new_names[t])))
        yield pd.DataFrame(rows, columns=["query_id", "new_text", "replaced", "remaining"])


def rewrite_workloads(saved_queries: DataFrame, run_ledger: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Each query's text with migrated tables under their new names, and the old tables it reads.

    ``replaced`` lists the old tables that have a copy, ``remaining`` those that
    the query still needs. Names in strings and comments stay as they are. The
    names found in all texts are joined with the catalog, so no task holds the
    whole catalog, and each text is then rewritten with its own few names.
    """
    in_catalog = catalog_tables.where(F.lower("catalog_name") == DEFAULT_SOURCE_CATALOG).select(F.lower(full_name("catalog_name", "schema_name", "table_name")).alias("old"))
    copies = latest_copies(run_ledger).where(F.startswith("source", F.lit(f"{DEFAULT_SOURCE_CATALOG}."))).select(F.col("source").alias("old"), F.col("destination").alias("new"))
    old_tables = in_catalog.distinct().join(copies, "old", "full")
    queries = saved_queries.select("query_id", "sql_text").dropDuplicates(["query_id"])
    named = queries.select("query_id", F.explode(_names_in(F.col("sql_text"))).alias("old")).join(old_tables, "old")
    tables = named.groupBy("query_id").agg(F.collect_list(F.struct("old", "new")).alias("tables"))
    return queries.join(tables, "query_id", "left").mapInPandas(_rewrite, "query_id bigint, new_text string, replaced array<string>, remaining array<string>")


def rewrite_workloads_job(spark: SparkSession, root: str) -> DataFrame:
    return rewrite_workloads(*[read_table(spark, root, name) for name in ("saved_queries", "run_ledger", "catalog_tables")])
