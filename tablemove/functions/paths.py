"""Storage paths: folder prefixes, table locations and data-file tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_slash(location: Column | str) -> Column:
    """A location without its trailing '/'."""
    col = F.col(location) if isinstance(location, str) else location
    return F.regexp_replace(col, "/$", "")


def ancestor_folders(path: Column | str) -> Column:
    """Every prefix of ``path`` that ends just before one of its '/' characters.

    A location ``L`` contains the file when ``L + '/'`` prefixes the path,
    which is exactly when ``L`` is one of these prefixes.  Turning the prefix
    test into this short array lets membership be an equi-join.
    """
    col = F.col(path) if isinstance(path, str) else path
    parts = F.split(col, "/")
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(
            F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/")
        ),
    ).otherwise(F.array().cast("array<string>"))


def is_data_file(path: Column | str) -> Column:
    """Neither the file name nor any folder of its path starts with '_'."""
    col = F.col(path) if isinstance(path, str) else path
    return ~F.exists(F.split(col, "/"), lambda part: part.startswith("_"))


def folder_of(path: Column | str) -> Column:
    """The path up to (not including) its last '/'."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"^(.*)/[^/]*$", 1)
