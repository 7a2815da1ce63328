"""Readers and writers with declared schemas."""

from slotbreak.sources.tables import Tables, read_table, read_with_schema, nan_to_null

__all__ = ["Tables", "read_table", "read_with_schema", "nan_to_null"]
