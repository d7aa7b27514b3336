"""Typed scans of the farm tables, pass-through source queries and report sinks."""

from furrow.sources.tables import FarmTables, JdbcSource, ParquetSource, scan_query, scan_table, scan_tables

__all__ = ["FarmTables", "JdbcSource", "ParquetSource", "scan_query", "scan_table", "scan_tables"]
