"""Schema inference that scans all rows to find the narrowest lossless type.

Both type profiles have one row per ``field``, with its ``type_name`` and its count of numeric
values, ``number_count``. A field with no values defaults to ``string``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from reelmill.functions import cells
from reelmill.functions.casts import safe_cast
from reelmill.functions.names import named
from reelmill.operators.records import column_keys, record_cells, records_to_table


def key_types(records_df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Infer each key's type: list if any value is a list, ``bigint`` if all fit, else string."""
    is_number = col("cell.kind") == "number"
    is_integer = is_number & get("cell.entries", 0).try_cast("bigint").isNotNull()
    type_name = (
        when(bool_or(col("cell.kind") == "list"), cells.LIST_TYPE)
        .when(bool_and(when(col("cell.kind") != "null", is_integer)), "bigint")
        .otherwise("string")
    )
    by_key = record_cells(records_df, keys).groupBy("field")
    return by_key.agg(
        type_name.alias("type_name"), count_if(is_number).alias("number_count")
    )


def records_to_typed_table(
    records_df: DataFrame,
    keys: Sequence[str] | None = None,
    types: DataFrame | None = None,
) -> DataFrame:
    """Apply ``records_to_table`` and cast each column to the type inferred by ``key_types``.

    Pass a precomputed ``key_types`` profile as ``types`` to skip inference.
    """
    arrays_df = records_to_table(records_df, keys, cells.decode_entries)
    names = {key: name for name, key in column_keys(arrays_df).items()}
    types = key_types(records_df, list(names)) if types is None else types
    scalar_types_df = types.filter(
        col("field").isin(*names) & (col("type_name") != cells.LIST_TYPE)
    )
    scalar_cols = {
        names[key]: get(named(names[key]), 0)
        .cast(dtype)
        .alias(names[key], metadata={"key": key})
        for key, dtype in scalar_types_df.select("field", "type_name").collect()
    }
    return arrays_df.select(
        *(scalar_cols.get(name, named(name)) for name in arrays_df.columns)
    )


def text_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each string column's type, trying ``boolean``, ``bigint`` and ``double`` in order."""

    def profile_column(name: str) -> Column:
        text = named(name)
        value_count = count(text)
        number_count = count(safe_cast(text, "double"))
        type_name = (
            when(value_count == 0, "string")
            .when(count_if(text.isin("True", "False")) == value_count, "boolean")
            .when(count(safe_cast(text, "bigint")) == value_count, "bigint")
            .when(number_count == value_count, "double")
            .otherwise("string")
        )
        return struct(
            lit(name).alias("field"),
            type_name.alias("type_name"),
            number_count.alias("number_count"),
        )

    return df.agg(array(*map(profile_column, columns)).alias("profiles")).select(
        inline("profiles")
    )
