"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.session import get_size_in_bytes
from reelmill.sources.metadata_csv import METADATA_COLUMNS
from reelmill.sources.ratings_csv import RATINGS_SCHEMA

_SPLITS_PER_CORE = 4
# By default, a file stream ignores files more than a week older than its newest file.
_MAX_FILE_AGE = "36500d"
_EXPORT_SCHEMA = ", ".join(
    ["row_no bigint", *(f"{name} string" for name in METADATA_COLUMNS)]
)
_FILES_SCHEMA = "file_id bigint, file_name string, file_text string"

SCHEMAS = {
    "wiki_records": "seq bigint, record_json string",
    "movie_metadata": _EXPORT_SCHEMA,
    "metadata_updates": _EXPORT_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_batches": f"batch_day date, {RATINGS_SCHEMA}",
    "wiki_files": _FILES_SCHEMA,
    "metadata_files": _FILES_SCHEMA,
    "rating_lines": "line_id bigint, file_name string, line_text string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a single Parquet file or a directory, using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, in micro-batches of a few input splits per core."""
    split_bytes = get_size_in_bytes(spark, "spark.sql.files.maxPartitionBytes")
    batch_bytes = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism * split_bytes
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Spark treats a plain path as a directory, whereas a glob can also match a single file.
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
