"""Select, rename and fill columns.

Column names are matched literally and case-sensitively. These operators raise an error where Spark
would silently ignore a misspelt name or match it case-insensitively.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nvl, when

from reelmill.functions.names import to_name_list, named, quoted


def require_columns(df: DataFrame, columns: str | Iterable[str]) -> list[str]:
    """Return the column names as a list, raising ``ValueError`` if any are missing from ``df``."""
    names = to_name_list(columns)
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"no such columns: {missing}; the table has {df.columns}")
    return names


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in the order listed."""
    return df.selectExpr(*map(quoted, require_columns(df, columns)))


def drop_columns(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """Drop the given columns."""
    return df.drop(*require_columns(df, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two can swap names."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def prefix_columns(df: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    """Prepend ``prefix`` to the names of the given columns."""
    return rename_columns(df, {name: prefix + name for name in to_name_list(columns)})


def fill_nulls(df: DataFrame, columns: Iterable[str], value: object = 0) -> DataFrame:
    """Replace nulls in the given columns with a constant."""
    fill_value = lit(value)
    names = require_columns(df, columns)
    return df.withColumns({name: nvl(quoted(name), fill_value) for name in names})


def replace_zero(primary: str, fallback: str) -> Column:
    """Replace zeros in ``primary`` with ``fallback``, even if null. A null primary stays null."""
    value = named(primary)
    return when(value == 0, named(fallback)).otherwise(value)


def fill_zero_from(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Fill zeros (meaning "unknown") in ``primary`` from ``fallback``, then drop ``fallback``."""
    return drop_columns(
        df.withColumn(primary, replace_zero(primary, fallback)), fallback
    )
