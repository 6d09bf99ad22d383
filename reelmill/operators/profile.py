"""Single-pass column profiling, and pruning of sparse or constant columns."""

from collections.abc import Callable, Collection, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    length,
    map_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from reelmill.functions.literals import create_literal_df, nested_literal
from reelmill.functions.names import named, quoted
from reelmill.functions.patterns import contains, combine_patterns
from reelmill.operators.columns import drop_columns


def _aggregate_per_column(df: DataFrame, agg_fn: Callable[[str], Column]) -> DataFrame:
    """Return one row per column, with its metadata and its aggregate ``value``."""
    column_info = nested_literal(
        [
            {"column_name": name, "type_name": type_name}
            for name, type_name in df.dtypes
        ],
        "array<struct<column_name string, type_name string>>",
    )
    agg_df = df.agg(
        count("*").alias("rows"), array(*map(agg_fn, df.columns)).alias("values")
    )
    return (
        agg_df.select("rows", posexplode("values").alias("position", "value"))
        .withColumn("column", get(column_info, "position"))
        .select("column.*", "position", "rows", "value")
    )


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type, non-null count and null count."""
    return _aggregate_per_column(df, lambda name: count(quoted(name))).select(
        "column_name",
        "position",
        "type_name",
        col("value").alias("non_null_count"),
        (col("rows") - col("value")).alias("null_count"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count along with the table's row count."""
    row_count = col("null_count") + col("non_null_count")
    return table_info(df).select(
        "column_name", "null_count", row_count.alias("row_count")
    )


def is_dense(null_count: Column, row_count: Column, max_null_frac: float) -> Column:
    """Check whether the null fraction is strictly below ``max_null_frac``, in exact arithmetic."""
    threshold = Fraction(max_null_frac).limit_denominator(10_000)
    return null_count * threshold.denominator < row_count * threshold.numerator


def prune_sparse_columns(
    df: DataFrame, max_null_frac: float = 0.9, protect: Collection[str] = ()
) -> DataFrame:
    """Drop columns with a null fraction of ``max_null_frac`` or more, unless in ``protect``."""
    dense_condition = is_dense(col("null_count"), col("row_count"), max_null_frac)
    sparse_df = null_profile(df.drop(*protect)).filter(~dense_condition)
    return drop_columns(df, [row.column_name for row in sparse_df.collect()])


def _to_orderable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps, which Spark cannot order, to sorted arrays of entries."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        values = transform_values(
            value, lambda _, item: _to_orderable(item, data_type.valueType)
        )
        return sort_array(map_entries(values))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: _to_orderable(item, data_type.elementType))
    fields = (_to_orderable(value[field.name], field.dataType) for field in data_type)
    return when(value.isNotNull(), struct(*fields))


def constant_columns(df: DataFrame) -> DataFrame:
    """List the columns that have the same value in every row, treating null as a value.

    Compares each column's min and max to avoid shuffling the values. An empty table has no
    constant columns.
    """
    row_count = count("*")

    def is_constant(name: str) -> Column:
        value = _to_orderable(named(name), df.schema[name].dataType)
        non_null_count = count(value)
        return (non_null_count == 0) | (
            (non_null_count == row_count) & (F.min(value) == F.max(value))
        )

    flags_df = _aggregate_per_column(df, is_constant)
    return flags_df.filter(col("value") & (col("rows") > 0)).select("column_name")


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop the columns reported by ``constant_columns``."""
    return drop_columns(df, [row.column_name for row in constant_columns(df).collect()])


def text_profile(df: DataFrame) -> DataFrame:
    """Count null, empty and distinct values per column. All columns must be strings."""
    placeholders = [
        {"column_name": name, "text": None, "rows": 0} for name in df.columns
    ]
    # Zero-count placeholder rows keep every column in the profile when the table is empty.
    placeholder_df = create_literal_df(
        df.sparkSession, placeholders, "column_name string, text string, rows bigint"
    )
    value_counts_df = (
        df.unpivot([], None, "column_name", "text")
        .groupBy("column_name", "text")
        .agg(count("*").alias("rows"))
    )
    text, row_count = col("text"), col("rows")
    null_count = F.sum(when(text.isNull(), row_count))
    return (
        value_counts_df.unionByName(placeholder_df)
        .groupBy("column_name")
        .agg(
            null_count.alias("null_count"),
            F.sum(when(text == "", row_count).otherwise(0)).alias("empty_count"),
            count(text).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
            try_divide(null_count, F.sum(row_count)).alias("null_share"),
        )
    )


def coverage_counts(
    text: Column, patterns: Mapping[str, str], ignore_case: bool = True
) -> list[Column]:
    """Build the ``pattern_coverage`` aggregates, for profiling several columns in one pass."""
    matches_any = contains(text, combine_patterns(patterns.values()), ignore_case)
    return [
        count(text).alias("value_count"),
        *(
            count_if(contains(text, pattern, ignore_case)).alias(f"{name}_count")
            for name, pattern in patterns.items()
        ),
        count_if(~matches_any).alias("unmatched_count"),
    ]


def pattern_coverage(
    df: DataFrame, column: str, patterns: Mapping[str, str], ignore_case: bool = True
) -> DataFrame:
    """Count a column's non-null values, matches per named pattern, and unmatched values."""
    return df.agg(*coverage_counts(named(column), patterns, ignore_case))
