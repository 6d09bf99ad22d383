"""Lenient and strict casts for string columns.

``types`` maps column names to ``bigint``, ``double`` or ``date``.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, isnotnull, lit, struct, when

from reelmill.functions.casts import epoch_timestamp, safe_cast
from reelmill.functions.names import to_name_list, named
from reelmill.operators.columns import fill_nulls

_MAX_ERROR_EXAMPLES = 5


class CastError(ValueError):
    """Raised when a strict cast finds an unparseable value or a null in a required column."""


def flag_to_boolean(df: DataFrame, column: str, true_value: str = "True") -> DataFrame:
    """Convert a string flag to true if it equals ``true_value`` and false otherwise or if null."""
    return df.withColumn(column, named(column).eqNullSafe(true_value))


def cast_or_null(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns to ``types``; unparseable values become null."""
    return df.withColumns(
        {name: safe_cast(named(name), dtype) for name, dtype in types.items()}
    )


def cast_lenient(
    df: DataFrame, columns: str | Iterable[str], default: float = 0
) -> DataFrame:
    """Cast the columns to double, replacing unparseable or null values with ``default``."""
    names = to_name_list(columns)
    return fill_nulls(cast_or_null(df, dict.fromkeys(names, "double")), names, default)


def _cast_failure_reason(name: str, dtype: str, required: Collection[str]) -> Column:
    text = named(name)
    null_reason = "missing" if name in required else None
    return when(text.isNull(), null_reason).when(
        safe_cast(text, dtype).isNull(), "unreadable"
    )


def cast_violations(
    df: DataFrame,
    types: Mapping[str, str],
    required: Collection[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per value that would fail ``cast_strict``, with its row's ``keep`` columns."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            named(name).alias("raw_text"),
            _cast_failure_reason(name, dtype, required).alias("problem"),
        )
        for name, dtype in types.items()
    ]
    return df.select(*keep, inline(array(*checks))).filter(isnotnull("problem"))


def drop_cast_violations(
    df: DataFrame, types: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Drop the rows that would fail ``cast_strict``."""
    failure_reasons = (
        _cast_failure_reason(name, dtype, required) for name, dtype in types.items()
    )
    return df.filter(coalesce(*failure_reasons).isNull())


def cast_strict(
    df: DataFrame, types: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Cast the columns, raising ``CastError`` for an unparseable value or a null in ``required``.

    Validation scans these columns eagerly. A lazy check in the query plan would be pruned whenever
    the column is unused, or could fail partway through a write.
    """
    examples = cast_violations(df, types, required).take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{row.problem} {row.column_name} {row.raw_text!r}" for row in examples
        )
        raise CastError(f"strict conversion failed, for example on: {details}")
    return cast_or_null(df, types)


def cast_dates(df: DataFrame, column: str) -> DataFrame:
    """Parse yyyy-MM-dd strings as dates, preserving nulls; any other value raises ``CastError``."""
    return cast_strict(df, {column: "date"})


def epoch_to_timestamp(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Convert epoch seconds to timezone-naive UTC timestamps, renaming to ``out`` if given."""
    converted = df.withColumn(column, epoch_timestamp(named(column)))
    return converted.withColumnRenamed(column, out or column)
