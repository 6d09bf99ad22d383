"""Read, validate and cast the metadata export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill import operators as ops
from reelmill import sinks
from reelmill.plans import metadata
from reelmill.queries import inputs
from reelmill.queries.outputs import Target, resolve_table
from reelmill.sources import delivery, metadata_csv
from reelmill.sources.datasets import read_dataset
from reelmill.workspace import scratch_path


def read_metadata_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files as strings, tolerating quoted line breaks and malformed rows."""
    files = read_dataset(spark, data_dir, "metadata_files")
    csv_dir = delivery.unpack_files(files, scratch_path(spark, "metadata"))
    raw_df = metadata_csv.read_metadata_csv(
        spark, csv_dir, line_separator=delivery.LINE_SEPARATOR
    )
    file_id = delivery.unpacked_file_id(col("file_path")).alias("file_id")
    return raw_df.select(file_id, *metadata_csv.METADATA_COLUMNS)


def adult_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupt rows whose ``adult`` flag is neither True nor False."""
    allowed_values = (metadata.TRUE, metadata.FALSE)
    return ops.domain_violations(
        inputs.read_raw_metadata(spark, data_dir), "adult", allowed_values
    )


def metadata_cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell that would fail a strict load."""
    return metadata.find_metadata_violations(
        inputs.read_raw_metadata(spark, data_dir), "row_no"
    )


def clean_metadata(
    spark: SparkSession, data_dir: str, strict: bool = False, report: Target = None
) -> DataFrame:
    """Drop adult and corrupt rows, and cast the boolean, numeric and date columns.

    Missing budgets and unparseable values are written to ``report``. With ``strict``, they also
    fail the job.
    """
    sinks.set_aside(
        metadata_cast_violations(spark, data_dir),
        resolve_table(spark, report, "metadata_violations"),
    )
    return metadata.clean_metadata(inputs.read_raw_metadata(spark, data_dir), strict)


def valid_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that pass strict casting, for consumers that require valid values."""
    raw_df = inputs.read_raw_metadata(spark, data_dir)
    valid_df = ops.drop_cast_violations(
        raw_df, metadata.CHECKED_TYPES, metadata.REQUIRED_COLUMNS
    )
    return metadata.clean_metadata(valid_df, strict=True)


def repair_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble rows split in two by an unquoted line break in the overview."""
    return metadata.repair_split_rows(inputs.read_raw_metadata(spark, data_dir))
