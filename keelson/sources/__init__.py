"""Sources and sinks: declared schemas, Parquet tables, CSV folders, JSON replies."""

from keelson.sources.tables import nan_to_null, read_table, table_path

__all__ = ["read_table", "table_path", "nan_to_null"]
