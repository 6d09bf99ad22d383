"""Row filters for cleaning and inspection. Each documents its null handling."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame

from reelmill.functions.names import named
from reelmill.functions.patterns import contains, combine_patterns


def _exclude_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows for which the condition is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``; nulls are dropped."""
    return df.filter(named(column) == value)


def domain_violations(
    df: DataFrame, column: str, allowed: Iterable[object]
) -> DataFrame:
    """Keep rows whose value is not in ``allowed``; null counts as a violation."""
    return _exclude_where(df, named(column).isin(list(allowed)))


def filter_present(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is non-null, including empty strings and arrays."""
    return df.filter(named(column).isNotNull())


def filter_missing(df: DataFrame, column: str, blank: bool = False) -> DataFrame:
    """Keep rows where ``column`` is null or, if ``blank`` is set, an empty string."""
    value = named(column)
    return df.filter(value.isNull() | (value == "") if blank else value.isNull())


def filter_range(
    df: DataFrame, column: str, upper: object, lower: object = None
) -> DataFrame:
    """Keep rows below ``upper`` and, if given, at or above ``lower``; nulls are dropped."""
    filtered = df.filter(named(column) < upper)
    return filtered if lower is None else filtered.filter(named(column) >= lower)


def non_string_cells(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where the mixed-type ``column`` holds a non-string value; nulls are dropped."""
    return df.filter(~named(column)["kind"].isin("string", "null"))


def unmatched_rows(
    df: DataFrame, column: str, patterns: Iterable[str], ignore_case: bool = True
) -> DataFrame:
    """Keep rows whose text matches none of the patterns; nulls are dropped."""
    return df.filter(~contains(named(column), combine_patterns(patterns), ignore_case))


def column_mismatches(df: DataFrame, left: str, right: str) -> DataFrame:
    """Keep rows where two columns differ; a null on either or both sides counts as a mismatch."""
    return _exclude_where(df, named(left) == named(right))


def is_date_conflict(late: str, after: date, early: str, before: date) -> Column:
    """Return a predicate for column ``late`` > ``after`` and column ``early`` < ``before``."""
    return (named(late) > after) & (named(early) < before)


def date_conflicts(
    df: DataFrame, late: str, after: date, early: str, before: date
) -> DataFrame:
    """Keep rows whose dates are too far apart to refer to the same entity; nulls never conflict."""
    return df.filter(is_date_conflict(late, after, early, before))


def drop_date_conflicts(
    df: DataFrame, late: str, after: date, early: str, before: date
) -> DataFrame:
    """Drop the rows matched by ``date_conflicts``; rows with a null date are kept."""
    return _exclude_where(df, is_date_conflict(late, after, early, before))
