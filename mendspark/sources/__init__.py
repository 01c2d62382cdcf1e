"""Readers, extracts and writers for the raw tables and the published masters."""

from mendspark.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
