"""Readers and writers: raw tables, files of many formats, databases, REST sources."""

from basketlens.sources.tables import RawTables, read_raw, table_path

__all__ = ["RawTables", "read_raw", "table_path"]
