"""Profile the metadata export and detect changes between exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    desc,
    equal_null,
    inline,
    lit,
    when,
)

from reelmill import operators as ops
from reelmill.plans import metadata
from reelmill.queries import inputs
from reelmill.sources.datasets import read_dataset
from reelmill.sources.metadata_csv import METADATA_COLUMNS


def metadata_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and distinct values in every column."""
    return ops.text_profile(
        inputs.read_raw_metadata(spark, data_dir).select(*METADATA_COLUMNS)
    )


def flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw ``adult`` and ``video`` flag values by frequency.

    ``video`` is counted only for rows that pass the metadata filter.
    """
    video = when(metadata.passes_metadata_filter(), col("video")).alias("video")
    flags = inputs.read_raw_metadata(spark, data_dir).select("adult", video)
    flag_values = flags.unpivot([], None, "column_name", "raw_text")
    counts = ops.value_counts(flag_values, flag_values.columns, out="row_count")
    ranked_df = ops.with_places(
        counts, [desc("row_count"), "raw_text"], by=["column_name"]
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each cell that a later export changes for existing films."""
    old_df, new_df = (
        metadata.get_latest_metadata(read_dataset(spark, data_dir, name)).alias(side)
        for side, name in (("old", "movie_metadata"), ("new", "metadata_updates"))
    )
    compared_columns = [name for name in METADATA_COLUMNS if name != "id"]
    value_arrays = (
        array(*(f"{side}.{name}" for name in compared_columns))
        for side in ("old", "new")
    )
    cells = inline(arrays_zip(lit(compared_columns), *value_arrays))
    return (
        old_df.join(new_df, "kaggle_id")
        .select("kaggle_id", cells.alias("column_name", "old_text", "new_text"))
        .filter(~equal_null("old_text", "new_text"))
    )
