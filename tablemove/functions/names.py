"""Table names as written by users, and as the catalog spells them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Catalog a two-part name belongs to when the writer left the catalog out.
DEFAULT_SOURCE_CATALOG = "hive_metastore"


def trim_ws(col: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    """Null when the value is null or only white space, else the trimmed value."""
    t = trim_ws(col)
    return F.when(F.length(t) > 0, t)


def norm_name(col: Column) -> Column:
    """A name part as the catalog compares it: trimmed and lower-cased; blank is null."""
    return F.lower(blank_to_null(col))


def resolve_logged_name(col: Column) -> Column:
    """Full name for a table name as logged in a query.

    Trims outer white space, removes backticks and lower-cases; a two-part
    ``schema.table`` gets the default source catalog.
    """
    cleaned = F.lower(F.regexp_replace(trim_ws(col), "`", ""))
    two_part = F.size(F.split(cleaned, r"\.")) == 2
    return F.when(two_part, F.concat(F.lit(DEFAULT_SOURCE_CATALOG + "."), cleaned)).otherwise(
        cleaned
    )


def full_name(catalog: Column | str, schema: Column | str, table: Column | str) -> Column:
    """``catalog.schema.table``; null when any part is null."""
    return F.concat(F.col(catalog) if isinstance(catalog, str) else catalog, F.lit("."),
                    F.col(schema) if isinstance(schema, str) else schema, F.lit("."),
                    F.col(table) if isinstance(table, str) else table)


def reader(principal: Column) -> Column:
    """A principal as one reader: trimmed and lower-cased."""
    return F.lower(trim_ws(principal))
