"""Helpers for attaching results to documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from reelmill.llm.tasks import text_or_empty


def row_key(id_column: str = "doc_id") -> Column:
    """Build a join key from a row's ``id`` and a ``digest`` of its text.

    The struct key is null-safe in joins, and the digest reduces skew from duplicate ids.
    """
    return F.struct(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(text_or_empty()).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: dict[str, str]
) -> DataFrame:
    """Evaluate a struct once and add columns from it; ``fields`` maps column to field name."""
    temp_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_column, struct)
    new_columns = {
        column: with_struct[temp_column][field] for column, field in fields.items()
    }
    return with_struct.withColumns(new_columns).drop(temp_column)


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialised table with one row per ``row`` key.

    Both sides come directly from a shuffle, so Spark can split partitions skewed by duplicate rows.
    """
    join_key = unique_column_name(docs, "row")
    keyed = docs.withColumn(join_key, row_key())
    return keyed.join(results.withColumnRenamed("row", join_key), join_key, how).drop(
        join_key
    )
