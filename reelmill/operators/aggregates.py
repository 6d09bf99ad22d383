"""Counts and pivots. Every count uses map-side partial aggregation, so hot keys are cheap."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, when, xxhash64

from reelmill.functions.names import to_name_list, named, quoted, format_pivot_label


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with the column ``row_count``."""
    return df.agg(count("*").alias("row_count"))


def group_count(
    df: DataFrame, keys: Iterable[str], column: str, out: str = "count"
) -> DataFrame:
    """Count the non-null values of ``column`` per key, excluding rows with a null key."""
    group_cols = [quoted(key) for key in to_name_list(keys)]
    return (
        df.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(count(quoted(column)).alias(out))
    )


def checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum over all columns of ``df``, independent of row order."""
    null_flags = (named(name).isNull() for name in df.columns)
    return xxhash64(
        F.sum(xxhash64(*map(named, df.columns), *null_flags).cast("decimal(28,0)"))
    )


def frequencies(
    df: DataFrame, columns: str | Iterable[str], out: str = "count"
) -> DataFrame:
    """Return unsorted row counts per distinct value, including null. Arrays are not exploded."""
    return df.groupBy(*map(quoted, to_name_list(columns))).agg(count("*").alias(out))


def value_counts(
    df: DataFrame, columns: str | Iterable[str], dropna: bool = True, out: str = "count"
) -> DataFrame:
    """Return a frequency table sorted by descending count; ``dropna=False`` includes nulls."""
    names = to_name_list(columns)
    value_cols = [quoted(name) for name in names]
    counts = frequencies(df.dropna(subset=value_cols) if dropna else df, names, out)
    return counts.orderBy(desc(out), *value_cols)


def collect_pivot_values(df: DataFrame, column: str) -> list:
    """Collect a column's distinct non-null values in ascending order, for use as pivot columns.

    Raises ``ValueError`` if there are more than ``spark.sql.pivotMaxValues``: the result would be
    too wide, and truncating the list would lose data.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_df = df.select(named(column).alias("value")).dropna().distinct()
    values = [
        row.value
        for row in distinct_df.orderBy("value").limit(max_values + 1).collect()
    ]
    if len(values) > max_values:
        raise ValueError(
            f"{column!r} has over {max_values} distinct values; name the ones wanted, or raise "
            "spark.sql.pivotMaxValues"
        )
    return values


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    values: Sequence[object] | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Count rows per ``index`` value, pivoting the given ``values`` of ``column`` into columns.

    ``values`` defaults to the distinct values in ascending order. If ``counted`` is given, only
    rows where that column is non-null are counted. Cells with no matching rows are null. Uses
    conditional sums, which need one shuffle where ``pivot`` needs two and also support streaming.
    """
    non_null_df = df.filter(named(index).isNotNull() & named(column).isNotNull())
    if values is None:
        values = collect_pivot_values(non_null_df, column)
    if not values:
        return non_null_df.select(quoted(index)).distinct()
    pivot_col = named(column)
    weight = lit(1) if counted is None else named(counted).isNotNull().cast("int")
    counts = (
        F.sum(when(pivot_col == value, weight)).alias(format_pivot_label(value))
        for value in values
    )
    return non_null_df.groupBy(quoted(index)).agg(*counts)
