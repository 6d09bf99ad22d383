"""Resolve query output targets, defaulting to a scratch path in the shared directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmill.sinks import (
    Database,
    LoadReport,
    Table,
    TableStore,
    as_store,
    as_table,
    replace_table,
)
from reelmill.workspace import scratch_path

Target = Table | str | None
Store = TableStore | str | None


def resolve_table(spark: SparkSession, target: Target, name: str) -> Table:
    """Return the target table, defaulting to a scratch table called ``name``."""
    return as_table(target or scratch_path(spark, name))


def resolve_store(spark: SparkSession, target: Store, name: str) -> TableStore:
    """Return the target table store, defaulting to a scratch directory called ``name``."""
    return as_store(target or scratch_path(spark, name))


def resolve_database(spark: SparkSession, database: Database | None) -> Database:
    """Return the given database, or the one configured in the ``spark.reelmill.jdbc`` settings.

    If neither is set, a single-process session falls back to an embedded database.
    """
    return database or Database.from_settings(spark) or Database.embedded(spark)


def write_and_read_back(
    df: DataFrame,
    target: Target,
    name: str,
    write: Callable[[DataFrame, Table], LoadReport] = replace_table,
) -> DataFrame:
    """Write ``df`` to the target table, then read the table back and return it."""
    table = resolve_table(df.sparkSession, target, name)
    write(df, table)
    return table.read(df.sparkSession, df.schema)
