"""Table metadata from the Spark catalog, and name handling.

Metadata comes from ``DESCRIBE TABLE EXTENDED ... AS JSON``: one small row
per table, read on the driver.  No table rows are read here.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def split_name(name: str) -> list[str]:
    """Parts of a dotted name; backtick-quoted parts may contain dots."""
    parts, cur, quoted, i = [], "", False, 0
    while i < len(name):
        ch = name[i]
        if ch == "`":
            if quoted and i + 1 < len(name) and name[i + 1] == "`":
                cur += "`"
                i += 2
                continue
            quoted = not quoted
        elif ch == "." and not quoted:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    parts.append(cur)
    return [p.strip() for p in parts]


def quote_name(name: str) -> str:
    """``a.b.c`` as a backtick-quoted identifier safe to put in SQL text."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in split_name(name))


def parent_of(name: str) -> str:
    return ".".join(quote_name(p) for p in split_name(name)[:-1])


def leaf_of(name: str) -> str:
    return split_name(name)[-1]


@dataclass
class TableInfo:
    """What the catalog says about one table."""

    name: str
    table_type: str
    provider: str | None
    location: str | None
    schema: StructType
    partition_columns: list[str] = field(default_factory=list)
    num_buckets: int | None = None
    bucket_columns: list[str] = field(default_factory=list)
    sort_columns: list[str] = field(default_factory=list)
    comment: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    options: dict[str, str] = field(default_factory=dict)
    view_text: str | None = None
    owner: str | None = None
    created: str | None = None

    @property
    def is_view(self) -> bool:
        return self.table_type.upper() == "VIEW"

    @property
    def is_managed(self) -> bool:
        return self.table_type.upper() == "MANAGED"


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the table or view exists; only 'not found' is false."""
    parts = split_name(name)
    if len(parts) == 3 and parts[0] != "spark_catalog":
        try:
            spark.sql("DESCRIBE TABLE IDENTIFIER(:t)", args={"t": quote_name(name)}).limit(1).collect()
            return True
        except AnalysisException as e:
            if "NOT_FOUND" in str(e):
                return False
            raise
    return spark.catalog.tableExists(quote_name(name))


def schema_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(quote_name(name))


def describe(spark: SparkSession, name: str) -> TableInfo:
    """Metadata of ``name``; raises ``AnalysisException`` if it does not exist."""
    raw = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t) AS JSON", args={"t": quote_name(name)}).collect()[0][0]
    meta = json.loads(raw)
    schema = spark.table(quote_name(name)).schema
    return TableInfo(
        name=name,
        table_type=meta.get("type", "MANAGED"),
        provider=meta.get("provider"),
        location=meta.get("location"),
        schema=schema,
        partition_columns=list(meta.get("partition_columns") or []),
        num_buckets=meta.get("num_buckets"),
        bucket_columns=list(meta.get("bucket_columns") or []),
        sort_columns=list(meta.get("sort_columns") or []),
        comment=meta.get("comment"),
        properties=dict(meta.get("table_properties") or {}),
        options=dict(meta.get("storage_properties") or {}),
        view_text=meta.get("view_text"),
        owner=meta.get("owner"),
        created=meta.get("created_time"),
    )


def column_ddl(schema: StructType) -> str:
    """Column list for CREATE TABLE, keeping types, NOT NULL and comments."""
    cols = []
    for f in schema.fields:
        text = f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}"
        if not f.nullable:
            text += " NOT NULL"
        comment = (f.metadata or {}).get("comment")
        if comment:
            text += " COMMENT " + sql_string(comment)
        cols.append(text)
    return ", ".join(cols)


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_profile(spark: SparkSession, name: str) -> DataFrame:
    """Describe a table as (section, item, attribute, value) text rows.

    Metadata rows come from the catalog; row and null counts come from one
    aggregation over the table, unpivoted into rows.
    """
    info = describe(spark, name)
    df = spark.table(quote_name(name))
    meta: list[tuple[str, str, str, str | None]] = []
    for pos, f in enumerate(info.schema.fields, start=1):
        meta += [
            ("column", f.name, "type", f.dataType.simpleString().lower()),
            ("column", f.name, "position", str(pos)),
            ("column", f.name, "nullable", str(f.nullable).lower()),
        ]
    for pos, c in enumerate(info.partition_columns, start=1):
        meta.append(("partitioning", c, "position", str(pos)))
    for pos, c in enumerate(info.bucket_columns, start=1):
        meta.append(("bucketing", c, "position", str(pos)))
    leaf = leaf_of(name)
    meta += [
        ("table", leaf, "type", info.table_type),
        ("table", leaf, "provider", info.provider),
        ("table", leaf, "comment", info.comment),
    ]
    for k, v in sorted(info.properties.items()):
        meta.append(("property", k, "value", v))
    static = df.sparkSession.createDataFrame(meta, "section string, item string, attribute string, value string")
    counts = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"n{i}") for i, f in enumerate(info.schema.fields)
    ]
    agg = df.agg(*counts)
    rows = [F.struct(F.lit("table").alias("section"), F.lit(leaf).alias("item"), F.lit("rows").alias("attribute"),
                     F.col("__rows").cast("string").alias("value"))]
    rows += [
        F.struct(F.lit("column").alias("section"), F.lit(f.name).alias("item"), F.lit("nulls").alias("attribute"),
                 F.col(f"n{i}").cast("string").alias("value"))
        for i, f in enumerate(info.schema.fields)
    ]
    measured = agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return static.unionByName(measured)
