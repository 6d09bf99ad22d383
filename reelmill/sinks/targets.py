"""Output target types for jobs. A plain string is treated as a Parquet path."""

from reelmill.sinks.database import Database, DatabaseTable
from reelmill.sinks.parquet import ParquetFolder, ParquetTable

Table = ParquetTable | DatabaseTable
TableStore = ParquetFolder | Database


def as_table(target: Table | str) -> Table:
    """Resolve ``target`` to a single table."""
    return ParquetTable(target) if isinstance(target, str) else target


def as_store(target: TableStore | str) -> TableStore:
    """Resolve ``target`` to a store of named tables."""
    return ParquetFolder(target) if isinstance(target, str) else target
