"""Sources and sinks: stored tables, uploaded sheets, CSV and Parquet outputs."""

from cohortspark.sources.sinks import keep_rows, write_csv, write_parquet, write_summary
from cohortspark.sources.tables import (
    SHEET_SCHEMA,
    STORED_SCHEMAS,
    STORED_TABLES,
    StudyTables,
    read_sheet,
    read_sheet_csv,
    read_table,
    store_versions,
    table_path,
)

__all__ = [
    "SHEET_SCHEMA",
    "STORED_SCHEMAS",
    "STORED_TABLES",
    "StudyTables",
    "keep_rows",
    "read_sheet",
    "read_sheet_csv",
    "read_table",
    "store_versions",
    "table_path",
    "write_csv",
    "write_parquet",
    "write_summary",
]
