"""Reading table properties stored as ``array<struct<key, value>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_KEY = "migration.source"
OWNER_KEY = "migration.owner"
DEPRECATED_BY_KEY = "migration.deprecated_by"
PREVIOUS_COMMENT_KEY = "migration.previous_comment"


def prop(props: Column | str, key: str) -> Column:
    """Value of property ``key`` (the first one if repeated), else null."""
    col = F.col(props) if isinstance(props, str) else props
    return F.get(F.filter(col, lambda kv: kv["key"] == F.lit(key)), 0)["value"]


def has_prop(props: Column | str, key: str) -> Column:
    col = F.col(props) if isinstance(props, str) else props
    return F.coalesce(F.exists(col, lambda kv: kv["key"] == F.lit(key)), F.lit(False))


def is_deprecated(props: Column | str = "properties", comment: Column | str = "comment") -> Column:
    """Deprecated: carries ``migration.deprecated_by`` or a comment saying so."""
    c = F.col(comment) if isinstance(comment, str) else comment
    return has_prop(props, DEPRECATED_BY_KEY) | F.coalesce(
        F.lower(c).contains("deprecated"), F.lit(False)
    )


def effective_owner(owner: Column | str = "owner", props: Column | str = "properties") -> Column:
    """The owner column, else the ``migration.owner`` property."""
    o = F.col(owner) if isinstance(owner, str) else owner
    return F.coalesce(o, prop(props, OWNER_KEY))
