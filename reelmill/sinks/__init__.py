"""Parquet and SQL database sinks, with full, chunked and versioned writes."""

from reelmill.sinks.database import Database, DatabaseTable
from reelmill.sinks.loads import (
    LoadReport,
    append_table,
    audit_of,
    audit_rows,
    load_audit,
    replace_table,
    set_aside,
    write_table,
)
from reelmill.sinks.parquet import ParquetFolder, ParquetTable
from reelmill.sinks.targets import Table, TableStore, as_store, as_table
from reelmill.sinks.versioned import KeyedTable, VersionedTable

__all__ = [
    "Database",
    "DatabaseTable",
    "KeyedTable",
    "LoadReport",
    "ParquetFolder",
    "ParquetTable",
    "Table",
    "TableStore",
    "VersionedTable",
    "append_table",
    "as_store",
    "as_table",
    "audit_of",
    "audit_rows",
    "load_audit",
    "replace_table",
    "set_aside",
    "write_table",
]
