"""Infer the data type of every field in the wiki and metadata sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at

from reelmill import operators as ops
from reelmill.functions.literals import nested_literal
from reelmill.queries import inputs
from reelmill.queries.outputs import Store, resolve_store, write_and_read_back
from reelmill.session import run_concurrently
from reelmill.sources.metadata_csv import METADATA_COLUMNS
from reelmill.workspace import materialize


def _describe_columns(
    source: str, df: DataFrame, column_to_field: dict, field_types: DataFrame
) -> DataFrame:
    """Report each column's type and its non-null and numeric counts, by source field name."""
    field = try_element_at(
        nested_literal(column_to_field, "map<string,string>"), "column_name"
    )
    column_info = ops.table_info(df).withColumn("field", field)
    return column_info.join(field_types.drop("type_name"), "field").select(
        lit(source).alias("source"),
        "field",
        "type_name",
        col("non_null_count").alias("value_count"),
        "number_count",
    )


def infer_column_types(
    spark: SparkSession, data_dir: str, target: Store = None
) -> DataFrame:
    """Write both sources with the narrowest types that fit all values, and profile the fields."""
    store = resolve_store(spark, target, "typed")

    def write_and_profile_wiki() -> DataFrame:
        records = materialize(inputs.wiki_records(spark, data_dir))
        field_types = materialize(ops.key_types(records))
        typed_df = ops.records_to_typed_table(records, types=field_types)
        stored_df = write_and_read_back(typed_df, store.table("wiki"), "wiki")
        return _describe_columns(
            "wiki", stored_df, ops.column_keys(stored_df), field_types
        )

    def write_and_profile_metadata() -> DataFrame:
        raw_df = inputs.read_raw_metadata(spark, data_dir)
        field_types = materialize(ops.text_types(raw_df, METADATA_COLUMNS))
        casts = {
            row.field: col(row.field).cast(row.type_name)
            for row in field_types.collect()
        }
        stored_df = write_and_read_back(
            raw_df.withColumns(casts), store.table("metadata"), "metadata"
        )
        return _describe_columns(
            "metadata", stored_df, {name: name for name in casts}, field_types
        )

    return DataFrame.union(
        *run_concurrently(spark, write_and_profile_wiki, write_and_profile_metadata)
    )
