"""Readers and writers: parquet tables, fixed-schema CSV and JSON files, file streams."""

from velomon.sources.tables import conform, read_table, table_path

__all__ = ["conform", "read_table", "table_path"]
