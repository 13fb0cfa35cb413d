"""Bring a clone back in line with its source by replacing only the partitions that differ.

Both tables are read once, to give every partition its row count and a digest.
The new rows of a differing partition are written beside the old ones, and the
catalog then points the partition to them: readers find the old rows or the
new ones, never a part of either. Once no reader starts on the old folder any
more, it gets the new rows too and the partition moves back there. Each
partition therefore ends where the partition repair of Spark expects it.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemove.functions.paths import folder_of
from tablemove.operators.catalog import TableInfo, describe, quote_name, sql_string
from tablemove.operators.incremental import in_partitions, same_values
from tablemove.operators.reconcile import partition_digests
from tablemove.operators.transfer import MigrationError
from tablemove.workspace import new_area, remove_own

_STAGED = ".refresh-"


def partition_states(source: DataFrame, clone: DataFrame, cols: list[str]) -> DataFrame:
    """Per partition value on either side what a refresh does with it: ``kept``, ``added``, ``removed`` or ``rewritten``.

    ``staged`` says that the clone's rows are still where an interrupted
    refresh left them.
    """
    staged = F.col("_metadata.file_path").contains(f"/{_STAGED}")
    where = clone.groupBy(*cols).agg(F.max(staged).alias("staged"))
    s, d = partition_digests(source, cols).alias("s"), partition_digests(clone.select(*source.columns), cols).alias("d")
    both = s.join(d, same_values("s", "d", cols), "full").join(where.alias("w"), same_values("d", "w", cols), "left")
    action = (
        F.when(F.col("d.rows").isNull(), "added").when(F.col("s.rows").isNull(), "removed")
        .when((F.col("s.rows") == F.col("d.rows")) & (F.col("s.digest") == F.col("d.digest")), "kept").otherwise("rewritten")
    )
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    value = lambda c: F.when(F.col("s.rows").isNotNull(), F.col(f"s.{quote_name(c)}")).otherwise(F.col(f"d.{quote_name(c)}")).alias(c)
    return both.select(
        *map(value, cols), action.alias("action"), zero("d.rows").alias("rows_before"), zero("s.rows").alias("rows_after"), F.coalesce("w.staged", F.lit(False)).alias("staged")
    )


def _alter_partition(spark: SparkSession, table: str, values: dict, change: str) -> None:
    """Run ``ALTER TABLE``; ``{}`` in ``change`` stands for the partition."""
    spec = ", ".join(f"{quote_name(c)} = {'null' if v is None else sql_string(v)}" for c, v in values.items())
    spark.sql(f"ALTER TABLE {quote_name(table)} " + change.replace("{}", f"PARTITION ({spec})"))


def _replace_partitions(spark: SparkSession, rows: DataFrame, clone: str, info: TableInfo) -> None:
    cols, fmt, root = info.partition_columns, info.provider or "parquet", info.location.rstrip("/")
    staged = f"{root}/{_STAGED}{uuid.uuid4().hex[:12]}"
    write = lambda df, path, **options: df.write.format(fmt).options(**{**info.options, **options}).partitionBy(*cols).mode("overwrite").save(path)
    write(rows, staged)
    fresh = spark.read.format(fmt).options(**info.options).schema(info.schema).load(staged)
    folders = fresh.select(*[F.col(quote_name(c)).cast("string").alias(c) for c in cols], folder_of("_metadata.file_path").alias("__folder")).distinct().collect()
    places = []
    for found in folders:  # one statement per changed partition: the catalog knows no other way
        relative = unquote(found["__folder"]).partition(staged.rpartition("/")[2])[2]
        places.append(({c: found[c] for c in cols}, relative))
    for values, relative in places:
        _alter_partition(spark, clone, values, f"ADD IF NOT EXISTS {{}} LOCATION {sql_string(staged + relative)}")
        _alter_partition(spark, clone, values, f"{{}} SET LOCATION {sql_string(staged + relative)}")
    write(fresh, root, partitionOverwriteMode="dynamic")
    for values, relative in places:
        _alter_partition(spark, clone, values, f"{{}} SET LOCATION {sql_string(root + relative)}")
    spark.catalog.refreshTable(quote_name(clone))
    remove_own(spark, staged)


def refresh_clone(spark: SparkSession, source: str, clone: str) -> DataFrame:
    """Make the managed, partitioned table ``clone`` equal to ``source`` again; one row per partition says what was done.

    Columns: the partition columns, ``action`` (``kept``, ``added``, ``removed``
    or ``rewritten``), ``rows_before`` and ``rows_after``. Files of kept
    partitions aren't touched. After a failure every partition can be read, old
    or new; another call finishes the work.
    """
    info = describe(spark, clone)
    cols = info.partition_columns
    if not info.is_managed or not cols or info.num_buckets:
        raise MigrationError("only managed, partitioned tables without buckets can be refreshed by partition; clone the table again")
    rows = spark.table(quote_name(source))
    if {(f.name, f.dataType) for f in rows.schema} != {(f.name, f.dataType) for f in info.schema}:
        raise MigrationError("source and clone have different columns; clone the table again")
    rows = rows.select(*[F.col(quote_name(f.name)) for f in info.schema])
    # What is to be done is decided once, before anything changes.
    path = f"{new_area(spark, 'refresh')}/states"
    partition_states(rows, spark.table(quote_name(clone)), cols).write.parquet(path)
    states = spark.read.parquet(path)
    changed = states.where("action IN ('added', 'rewritten') OR (action = 'kept' AND staged)").select(*cols)
    if changed.take(1):
        _replace_partitions(spark, in_partitions(rows, changed, cols), clone, info)
    for gone in states.where("action = 'removed'").select(*[F.col(quote_name(c)).cast("string").alias(c) for c in cols]).collect():
        _alter_partition(spark, clone, gone.asDict(), "DROP IF EXISTS {}")
    return states.drop("staged")
