"""Create, overwrite and append to tables, logging each load's row count and duration."""

import logging
import time
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.literals import create_literal_df
from reelmill.sinks.targets import Table, as_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. Rows are counted during the write, without an extra scan."""

    table_name: str
    rows_loaded: int
    seconds: float


def _load(df: DataFrame, target: Table | str, mode: str) -> LoadReport:
    table = as_table(target)
    start_time = time.monotonic()
    row_count = table.save(df, mode)
    report = LoadReport(table.name, row_count, time.monotonic() - start_time)
    log.info(
        "loaded %d rows into %s in %.1f seconds", row_count, table.name, report.seconds
    )
    return report


def write_table(df: DataFrame, target: Table | str) -> LoadReport:
    """Create the table; if it exists, fail and leave it unchanged."""
    return _load(df, target, "errorifexists")


def replace_table(df: DataFrame, target: Table | str) -> LoadReport:
    """Create or overwrite the table. Safe to rerun after an interruption."""
    return _load(df, target, "overwrite")


def append_table(df: DataFrame, target: Table | str) -> LoadReport:
    """Append rows to the table, creating it if needed."""
    return _load(df, target, "append")


def audit_rows(spark: SparkSession, reports: Iterable[LoadReport]) -> DataFrame:
    """Convert load reports to a DataFrame of ``table_name``, ``rows_loaded`` and ``seconds``."""
    schema = "table_name string, rows_loaded bigint, seconds double"
    return create_literal_df(spark, [asdict(report) for report in reports], schema)


def load_audit(df: DataFrame, target: Table | str) -> DataFrame:
    """Overwrite the table, and return the load's audit row (see ``audit_rows``).

    The row is also written to the audit table returned by ``audit_of``.
    """
    audit = audit_rows(df.sparkSession, [replace_table(df, target)])
    audit_of(target).save(audit, "overwrite")
    return audit


def audit_of(target: Table | str) -> Table:
    """Return the audit table with the row count and duration of the target's last load."""
    return as_table(target).side_table("audit")


def set_aside(problems: DataFrame, target: Table | str) -> LoadReport:
    """Overwrite a quarantine table with rejected records, and log a warning if there are any."""
    report = replace_table(problems, target)
    if report.rows_loaded:
        log.warning(
            "found %d problems in the input; see %s", report.rows_loaded, target
        )
    return report
