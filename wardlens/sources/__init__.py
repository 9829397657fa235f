"""Sources and sinks: Parquet tables under declared schemas, JDBC, JSON export."""

from wardlens.sources.tables import Tables, read_declared, read_table
from wardlens.sources.workspace import work_dir

__all__ = ["Tables", "read_declared", "read_table", "work_dir"]
