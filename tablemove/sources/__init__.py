"""Readers for the control tables, always with a declared schema."""

from tablemove.sources.tables import DDL, as_struct, read_table, schema_of

__all__ = ["DDL", "as_struct", "read_table", "schema_of"]
