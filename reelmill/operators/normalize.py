"""Operators that parse free-text columns into typed columns. Rows are never dropped.

Each operator accepts a column of strings, arrays or cell structs that hold either. It writes
to ``out``, or overwrites the input column if ``out`` is not given.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, StructType

from reelmill.functions import cells, dates, durations, money, patterns
from reelmill.functions.names import to_name_list, named


def _text(df: DataFrame, column: str) -> Column:
    data_type = df.schema[column].dataType
    if isinstance(data_type, StructType):
        return cells.join_entries(named(column)["entries"])
    if isinstance(data_type, ArrayType):
        return cells.join_entries(named(column))
    return named(column)


def flatten_list_cells(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """Convert columns to strings, joining list entries with a single space."""
    return df.withColumns({name: _text(df, name) for name in to_name_list(columns)})


def extract_id(
    df: DataFrame, column: str, pattern: str, out: str | None = None
) -> DataFrame:
    """Extract the first match of ``pattern``, or null if there is none."""
    return df.withColumn(
        out or column, patterns.first_match(_text(df, column), pattern)
    )


def extract_groups(
    df: DataFrame,
    column: str,
    pattern: str,
    names: Sequence[str],
    ignore_case: bool = False,
) -> DataFrame:
    """Add the first match's capture groups as columns; an empty or missing group is null."""
    text = _text(df, column)
    return df.withColumns(
        {
            name: patterns.first_match(text, pattern, group, ignore_case)
            for group, name in enumerate(names, start=1)
        }
    )


def collapse_ranges(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Replace dollar ranges with their upper bound."""
    return df.withColumn(out or column, money.keep_range_upper_bound(_text(df, column)))


def strip_citations(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Remove citation markers such as ``[3]``."""
    return df.withColumn(out or column, money.remove_citations(_text(df, column)))


def normalize_money(
    df: DataFrame, column: str, out: str | None = None, drop_citations: bool = False
) -> DataFrame:
    """Parse dollar amounts, using the upper bound of a range; null if no amount is recognised.

    ``drop_citations`` also recovers amounts split by a citation marker, as in ``$20[1] million``.
    """
    text = money.keep_range_upper_bound(_text(df, column))
    if drop_citations:
        text = money.remove_citations(text)
    return df.withColumn(out or column, money.parse_dollars(text))


def normalize_dates(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse the first date; null if it is missing or invalid."""
    return df.withColumn(out or column, dates.parse_first_date(_text(df, column)))


def normalize_duration(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Parse a running time into minutes; unparseable text becomes 0 and nulls are preserved."""
    return df.withColumn(out or column, durations.parse_minutes(_text(df, column)))
