"""Move tables between schemas and catalogs with Spark's own DDL and writers.

* ``sync_table``     registers the source's files under a new name (no copy);
* ``deep_clone``     copies rows and metadata into an independent managed
                     table, staged and swapped in so a failure keeps the old
                     destination readable;
* ``convert_format`` rewrites a table in another file format;
* ``resync_table``   brings a synced table up to date with its files;
* ``compact_table``  rewrites a table into one file per partition;
* ``deprecate``      marks a migrated source with a comment and properties.

Every call returns a ``LedgerEntry`` describing what happened; failures are
recorded, not raised, by ``run_step``.  Copies are single distributed jobs
(scan -> write) with no shuffle; syncs write no data file at all.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType, VariantType

from tablemove.functions.props import (
    DEPRECATED_BY_KEY,
    OWNER_KEY,
    PREVIOUS_COMMENT_KEY,
    SOURCE_KEY,
)
from tablemove.operators.catalog import (
    TableInfo,
    column_ddl,
    describe,
    leaf_of,
    parent_of,
    quote_name,
    schema_exists,
    split_name,
    table_exists,
)

#: File formats a copy can be written in without extra packages.
WRITABLE_FORMATS = ("parquet", "orc", "json", "csv")

#: Writer and reader options that keep every value through text formats:
#: microsecond timestamps, exact text, and a null marker distinct from "".
TEXT_FORMAT_OPTIONS = {
    "json": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    },
    "csv": {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "multiLine": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "header": "true",
    },
}


class MigrationError(RuntimeError):
    """A migration step refused or failed; the message is the ledger error."""


@dataclass
class LedgerEntry:
    action: str
    source: str
    destination: str
    status: str = "pending"
    rows_copied: int | None = None
    shares_storage: bool | None = None
    error: str | None = None
    warning: str | None = None
    start_time: dt.datetime | None = None
    end_time: dt.datetime | None = None

    def as_dict(self) -> dict:
        return asdict(self)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def error_text(exc: BaseException) -> str:
    """The whole text of an error, without the Python-to-JVM wrapper."""
    lines = [ln.strip().lstrip(":").strip() for ln in str(exc).splitlines() if ln.strip()]
    lines = [ln for ln in lines if not ln.startswith("An error occurred while calling")]
    text = "\n".join(lines) or type(exc).__name__
    if isinstance(exc, MigrationError):
        text = f"MigrationError: {text}"
    return text


def run_step(entry: LedgerEntry, step) -> LedgerEntry:
    """Run ``step(entry)``; record completion or the error, never raise."""
    entry.start_time = entry.start_time or _now()
    try:
        step(entry)
        entry.status = "completed"
    except Exception as exc:  # the ledger records every failure
        entry.status = "failed"
        entry.error = error_text(exc)
    entry.end_time = _now()
    return entry


def _check_target(spark: SparkSession, source: str, destination: str) -> None:
    if [p.lower() for p in split_name(source)] == [p.lower() for p in split_name(destination)]:
        raise MigrationError("destination is the same as the source")
    if len(split_name(destination)) > 1 and not schema_exists(spark, parent_of(destination)):
        raise MigrationError(f"target schema {parent_of(destination)} does not exist")


def _unsupported_columns(schema: StructType, fmt: str) -> list[str]:
    """Columns whose type the file format cannot hold."""
    bad = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, VariantType) and fmt != "parquet":
            bad.append(f.name)
        elif fmt == "csv" and isinstance(t, (ArrayType, MapType, StructType, BinaryType)):
            bad.append(f.name)
    return bad


def _properties_clause(props: dict[str, str], args: dict) -> str:
    if not props:
        return ""
    items = []
    for i, (k, v) in enumerate(sorted(props.items())):
        args[f"pk{i}"] = k
        args[f"pv{i}"] = v
        items.append(f"{_lit_key(k)} = :pv{i}")
    return " TBLPROPERTIES (" + ", ".join(items) + ")"


def _lit_key(key: str) -> str:
    return "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_table(
    spark: SparkSession,
    name: str,
    info: TableInfo,
    provider: str,
    *,
    location: str | None,
    properties: dict[str, str],
    comment: str | None,
    options: dict[str, str] | None = None,
) -> None:
    """CREATE TABLE with the source's columns, partitioning and bucketing."""
    args: dict = {"t": quote_name(name)}
    sql = f"CREATE TABLE IDENTIFIER(:t) ({column_ddl(info.schema)}) USING {provider}"
    opts = dict(options or {})
    if opts:
        parts = []
        for i, (k, v) in enumerate(sorted(opts.items())):
            args[f"ov{i}"] = v
            parts.append(f"{_lit_key(k)} = :ov{i}")
        sql += " OPTIONS (" + ", ".join(parts) + ")"
    if info.partition_columns:
        sql += " PARTITIONED BY (" + ", ".join(quote_name(c) for c in info.partition_columns) + ")"
    if info.num_buckets and info.bucket_columns:
        sql += " CLUSTERED BY (" + ", ".join(quote_name(c) for c in info.bucket_columns) + ")"
        if info.sort_columns:
            sql += " SORTED BY (" + ", ".join(quote_name(c) for c in info.sort_columns) + ")"
        sql += f" INTO {int(info.num_buckets)} BUCKETS"
    if location:
        args["loc"] = location
        sql += " LOCATION :loc"
    if comment is not None:
        args["c"] = comment
        sql += " COMMENT :c"
    sql += _properties_clause(properties, args)
    spark.sql(sql, args={k: v for k, v in args.items() if not k.startswith("pk")})


def repair_partitions(spark: SparkSession, name: str, info: TableInfo | None = None) -> None:
    """Register partition folders present on storage and forget vanished ones."""
    info = info or describe(spark, name)
    if info.partition_columns:
        spark.sql("MSCK REPAIR TABLE IDENTIFIER(:t) SYNC PARTITIONS", args={"t": quote_name(name)})


def set_owner(spark: SparkSession, name: str, owner: str) -> None:
    """Record the owner as the ``migration.owner`` table property."""
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:t) SET TBLPROPERTIES ({_lit_key(OWNER_KEY)} = :o)",
        args={"t": quote_name(name), "o": owner},
    )


def set_schema_owner(spark: SparkSession, schema: str, owner: str) -> None:
    spark.sql(
        f"ALTER DATABASE IDENTIFIER(:t) SET DBPROPERTIES ({_lit_key(OWNER_KEY)} = :o)",
        args={"t": quote_name(schema), "o": owner},
    )


def own_comment(info: TableInfo) -> str | None:
    """The comment a table had before it was marked deprecated, which is the one its copies get."""
    return info.properties.get(PREVIOUS_COMMENT_KEY) if DEPRECATED_BY_KEY in info.properties else info.comment


def _shares_files(info: TableInfo, source: TableInfo) -> bool:
    """Whether a table is a registration of the source's files rather than a copy with files of its own."""
    return not info.is_managed and bool(info.location) and info.location.rstrip("/") == (source.location or "").rstrip("/")


# --------------------------------------------------------------------- sync
def sync_table(
    spark: SparkSession,
    source: str,
    destination: str,
    owner: str,
    as_external: bool = False,
    *,
    replace: bool = False,
) -> LedgerEntry:
    """Register the source's files as an external table named ``destination``.

    Same columns, format, options and partitioning; partitions present on
    storage are registered; no data file is written.  A managed source needs
    ``as_external`` and then shares its storage with the destination (dropping
    the source would empty the copy, so the ledger flags ``shares_storage``).
    Syncing onto a destination that already registers the same files refreshes
    it; any other destination, a clone of the same source too, is refused
    unless ``replace``, in which case the new registration is staged and
    swapped in.
    """
    action = "SYNC_TABLE_AS_EXTERNAL" if as_external else "SYNC_TABLE"
    entry = LedgerEntry(action, source, destination)

    def step(e: LedgerEntry) -> None:
        info = describe(spark, source)
        if info.is_view:
            raise MigrationError("cannot sync a view")
        if info.is_managed and not as_external:
            raise MigrationError("managed table needs as_external to be synced")
        if not info.location:
            raise MigrationError("source has no storage location")
        _check_target(spark, source, destination)
        props = {SOURCE_KEY: source, OWNER_KEY: owner}
        exists = table_exists(spark, destination)
        current = describe(spark, destination) if exists else None
        if current and current.properties.get(SOURCE_KEY) == source and _shares_files(current, info):
            resync_table(spark, destination, source)
            set_owner(spark, destination, owner)
            e.warning = "destination existed; refreshed"
        elif exists and not replace:
            raise MigrationError(f"destination exists and was not synced from {source}")
        else:
            target = _staging_name(destination, "stage") if exists else destination
            _create_table(
                spark, target, info, info.provider or "parquet",
                location=info.location, properties=props, comment=own_comment(info), options=info.options,
            )
            repair_partitions(spark, target, info)
            if exists:
                swap_in(spark, target, destination, None, info)
                e.warning = "replaced an existing destination"
        e.rows_copied = 0
        e.shares_storage = True

    return run_step(entry, step)


def resync_table(spark: SparkSession, destination: str, source: str | None = None) -> None:
    """Bring a synced table up to date with the files under its location.

    Registers new partitions, forgets removed ones and refreshes cached file
    listings.  If the source's columns changed, the destination (an external
    table, so no data is touched) is registered again with the new columns; if
    that fails, the old registration stays.
    """
    info = describe(spark, destination)
    source = source or info.properties.get(SOURCE_KEY)
    if source and table_exists(spark, source):
        src = describe(spark, source)
        if [(f.name, f.dataType) for f in src.schema.fields] != [(f.name, f.dataType) for f in info.schema.fields]:
            if info.is_managed:
                raise MigrationError("cannot re-register a managed destination")
            staged = _staging_name(destination, "stage")
            _create_table(spark, staged, src, src.provider or "parquet", location=src.location,
                          properties=dict(info.properties), comment=info.comment, options=src.options)
            repair_partitions(spark, staged, src)
            swap_in(spark, staged, destination, None)
            info = describe(spark, destination)
    repair_partitions(spark, destination, info)
    spark.catalog.refreshTable(quote_name(destination))


def sync_schema(
    spark: SparkSession,
    source_schema: str,
    destination_schema: str,
    owner: str,
    as_external: bool = False,
    *,
    replace: bool = False,
) -> list[LedgerEntry]:
    """Sync every eligible table of a schema; one ledger entry per table.

    Views are skipped, and so are managed tables unless ``as_external``.
    Temporary views are not part of any schema and are ignored.
    """
    entries = []
    set_schema_owner(spark, destination_schema, owner)
    for t in spark.catalog.listTables(quote_name(source_schema)):
        if t.isTemporary:
            continue
        src = f"{source_schema}.{t.name}"
        dst = f"{destination_schema}.{t.name}"
        if t.tableType == "VIEW" or (t.tableType == "MANAGED" and not as_external):
            e = LedgerEntry("SYNC_TABLE_AS_EXTERNAL" if as_external else "SYNC_TABLE", src, dst, status="skipped",
                            warning="view" if t.tableType == "VIEW" else "managed table needs as_external")
            e.start_time = e.end_time = _now()
            entries.append(e)
            continue
        e = sync_table(spark, src, dst, owner, as_external=as_external, replace=replace)
        if e.status == "completed":
            e.shares_storage = t.tableType == "MANAGED"
        entries.append(e)
    return entries


# -------------------------------------------------------------------- clone
def _write_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` (columns already in table order) into ``table``."""
    df.write.insertInto(quote_name(table))


def _staging_name(destination: str, tag: str) -> str:
    parts = split_name(destination)
    parts[-1] = f"{parts[-1]}__{tag}_{uuid.uuid4().hex[:10]}"
    return ".".join(quote_name(p) for p in parts)


def _rename(spark: SparkSession, old: str, new_leaf: str) -> str:
    spark.sql(f"ALTER TABLE {quote_name(old)} RENAME TO {parent_of(old)}.{quote_name(new_leaf)}"
              if parent_of(old) else f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(new_leaf)}")
    return f"{parent_of(old)}.{quote_name(new_leaf)}" if parent_of(old) else quote_name(new_leaf)


def swap_in(spark: SparkSession, staged: str, target: str, expected_rows: int | None, info: TableInfo | None = None) -> None:
    """Replace ``target`` by the fully written ``staged`` table.

    The old target is renamed to a backup first and dropped only after the new
    one answers with the expected row count; on any failure the new table is
    dropped and the backup renamed back.  Partitioned tables are repaired
    after each rename so their partitions point at the moved folders.
    ``info`` describes a table partitioned like ``staged``, if the caller has one.
    """
    target_leaf = leaf_of(target)
    if not table_exists(spark, target):
        moved = _rename(spark, staged, target_leaf)
        try:
            repair_partitions(spark, moved, info)
            _verify_count(spark, moved, expected_rows)
        except Exception:
            spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": moved})
            raise
        return
    backup_leaf = leaf_of(_staging_name(target, "backup"))
    backup = _rename(spark, target, backup_leaf)
    try:
        repair_partitions(spark, backup)
        moved = _rename(spark, staged, target_leaf)
        repair_partitions(spark, moved, info)
        _verify_count(spark, moved, expected_rows)
    except Exception:
        if table_exists(spark, target):
            spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": quote_name(target)})
        restored = _rename(spark, backup, target_leaf)
        repair_partitions(spark, restored)
        raise
    spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": backup})


def _verify_count(spark: SparkSession, table: str, expected: int | None) -> None:
    spark.catalog.refreshTable(table)
    if expected is None:
        return
    got = spark.table(table).count()
    if got != expected:
        raise MigrationError(f"{table} holds {got} rows after the swap, expected {expected}")


def deep_clone(
    spark: SparkSession, source: str, destination: str, owner: str, *, provider: str | None = None
) -> LedgerEntry:
    """Copy rows and metadata of ``source`` into a managed table ``destination``.

    The copy keeps columns, types, partitioning, bucketing, comment and
    properties (without ``migration.*`` keys) and adds ``migration.owner`` and
    ``migration.source``.  The source is scanned once; the row count is
    observed during that scan.  The copy is written to a staging table in the
    destination schema and swapped in, so an existing destination is replaced
    entirely and survives a failure unchanged.
    """
    entry = LedgerEntry("DEEP_CLONE", source, destination)

    def step(e: LedgerEntry) -> None:
        info = describe(spark, source)
        if info.is_view:
            raise MigrationError("cannot clone a view")
        _check_target(spark, source, destination)
        fmt = (provider or info.provider or "parquet").lower()
        warnings = []
        if fmt not in WRITABLE_FORMATS:
            warnings.append(f"format {fmt} not available; copied as parquet")
            fmt = "parquet"
        bad = _unsupported_columns(info.schema, fmt)
        if bad:
            raise MigrationError(f"format {fmt} cannot hold columns {bad}")
        props = {k: v for k, v in info.properties.items() if not k.startswith("migration.")}
        props[OWNER_KEY] = owner
        props[SOURCE_KEY] = source
        comment = own_comment(info)
        options = dict(info.options)
        options.update(TEXT_FORMAT_OPTIONS.get(fmt, {}))
        staged = _staging_name(destination, "stage")
        _create_table(spark, staged, info, fmt, location=None, properties=props, comment=comment, options=options)
        try:
            obs = Observation("clone")
            cols = [F.col(quote_name(f.name)) for f in spark.table(staged).schema.fields]
            _write_rows(spark.table(quote_name(source)).observe(obs, F.count(F.lit(1)).alias("rows")).select(*cols),
                        staged)
            rows = int(obs.get["rows"])
            swap_in(spark, staged, destination, rows, info)
        except Exception:
            if table_exists(spark, staged):
                spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": staged})
            raise
        e.rows_copied = rows
        e.shares_storage = False
        e.warning = "; ".join(warnings) or None

    return run_step(entry, step)


def convert_format(
    spark: SparkSession, source: str, destination: str, fmt: str, owner: str | None = None
) -> LedgerEntry:
    """Rewrite ``source`` as a new table in file format ``fmt``.

    Refused, with nothing created, when the format cannot hold a column type
    (CSV and nested or binary columns).  Text formats are written with
    options that keep microsecond timestamps and exact strings.
    """
    fmt = fmt.lower()
    entry = LedgerEntry("CONVERT_FORMAT", source, destination)

    def step(e: LedgerEntry) -> None:
        if fmt not in WRITABLE_FORMATS:
            raise MigrationError(f"unsupported format {fmt}")
        info = describe(spark, source)
        bad = _unsupported_columns(info.schema, fmt)
        if bad:
            raise MigrationError(f"format {fmt} cannot hold columns {bad}")
        _check_target(spark, source, destination)
        if table_exists(spark, destination):
            raise MigrationError("destination already exists")
        props = {k: v for k, v in info.properties.items() if not k.startswith("migration.")}
        props[SOURCE_KEY] = source
        if owner:
            props[OWNER_KEY] = owner
        options = dict(TEXT_FORMAT_OPTIONS.get(fmt, {}))
        staged = _staging_name(destination, "stage")
        _create_table(spark, staged, info, fmt, location=None, properties=props, comment=own_comment(info),
                      options=options)
        try:
            obs = Observation("convert")
            cols = [F.col(quote_name(f.name)) for f in spark.table(staged).schema.fields]
            _write_rows(spark.table(quote_name(source)).observe(obs, F.count(F.lit(1)).alias("rows")).select(*cols),
                        staged)
            rows = int(obs.get["rows"])
            swap_in(spark, staged, destination, rows, info)
        except Exception:
            if table_exists(spark, staged):
                spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": staged})
            raise
        e.rows_copied = rows
        e.shares_storage = False

    return run_step(entry, step)


def compact_table(spark: SparkSession, name: str, *, max_file_bytes: int | None = None) -> LedgerEntry:
    """Rewrite ``name`` into fewer, larger files, rows unchanged.

    By default each partition value (the whole table when unpartitioned) is
    written by one task as one file.  With ``max_file_bytes`` the rows go
    through a rebalance on the partition columns instead: adaptive execution
    splits a hot partition over several tasks and merges small ones, giving
    files of about that size, so no single task writes a huge partition.  The
    rewrite goes to a staged table that is swapped in by name: readers see
    the old table or the new one, never a mix of old and new files.
    """
    entry = LedgerEntry("COMPACT", name, name)

    def step(e: LedgerEntry) -> None:
        info = describe(spark, name)
        if info.is_view:
            raise MigrationError("cannot compact a view")
        if info.num_buckets:
            raise MigrationError("bucketed tables keep one file per bucket; not compacted")
        fmt = (info.provider or "parquet").lower()
        staged = _staging_name(name, "compact")
        location = None
        if not info.is_managed:
            location = info.location.rstrip("/") + f"__compact_{uuid.uuid4().hex[:10]}"
        _create_table(spark, staged, info, fmt, location=location, properties=dict(info.properties),
                      comment=info.comment, options=info.options)
        try:
            obs = Observation("compact")
            df = spark.table(quote_name(name)).observe(obs, F.count(F.lit(1)).alias("rows"))
            parts = [F.col(quote_name(c)) for c in info.partition_columns]
            cols = [F.col(quote_name(f.name)) for f in describe(spark, staged).schema.fields]
            if max_file_bytes:
                with _session_conf(spark, {
                    "spark.sql.adaptive.enabled": "true",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(max_file_bytes),
                }):
                    _write_rows(df.hint("rebalance", *parts).select(*cols), staged)
            else:
                df = df.repartition(*parts) if parts else df.coalesce(1)
                _write_rows(df.select(*cols), staged)
            swap_in(spark, staged, name, int(obs.get["rows"]))
            e.rows_copied = int(obs.get["rows"])
        except Exception:
            if table_exists(spark, staged):
                spark.sql("DROP TABLE IDENTIFIER(:t)", args={"t": staged})
            raise

    return run_step(entry, step)


@contextlib.contextmanager
def _session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# -------------------------------------------------------------- deprecation
def deprecate(spark: SparkSession, source: str, destination: str, comment: str) -> None:
    """Mark ``source`` as replaced by ``destination``.

    The previous comment is kept once in ``migration.previous_comment``, the
    replacement in ``migration.deprecated_by``, and the comment is set.
    """
    info = describe(spark, source)
    props = {DEPRECATED_BY_KEY: destination}
    if PREVIOUS_COMMENT_KEY not in info.properties:
        props[PREVIOUS_COMMENT_KEY] = info.comment or ""
    args = {"t": quote_name(source)}
    items = []
    for i, (k, v) in enumerate(sorted(props.items())):
        args[f"v{i}"] = v
        items.append(f"{_lit_key(k)} = :v{i}")
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET TBLPROPERTIES ({', '.join(items)})", args=args)
    spark.sql("COMMENT ON TABLE IDENTIFIER(:t) IS :c", args={"t": quote_name(source), "c": comment})
