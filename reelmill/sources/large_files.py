"""Read a large JSON array or multi-line CSV file in parallel.

Spark reads such a file in a single task, because a task that starts mid-file cannot tell whether
it is inside a quoted string. This module splits the file into *fragments* at every separator, then
uses running counts to find the record boundaries and reassemble the records.

This requires shuffling the text, so a file known to be small is read as one row instead.
Both paths use the same record parser and produce the same result.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from reelmill.session import get_size_in_bytes
from reelmill.workspace import materialize

# File extensions that Spark treats as compressed. The uncompressed size of these files is unknown.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
# A file read as one row uses several times its size in memory once parsed.
_WHOLE_FILES_PER_SPLIT = 4
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_SPLIT_KEYS = ["file_path", "split"]
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def _is_compressed() -> Column:
    return col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)


def _is_large(spark: SparkSession) -> Column:
    max_bytes = (
        get_size_in_bytes(spark, "spark.sql.files.maxPartitionBytes")
        // _WHOLE_FILES_PER_SPLIT
    )
    return (col("_metadata.file_size") > max_bytes) | _is_compressed()


def _read_fragments(spark: SparkSession, path: str, separator: str) -> DataFrame:
    raw_df = spark.read.text(path, lineSep=separator, recursiveFileLookup=True)
    return materialize(
        raw_df.filter(_is_large(spark)).select(
            "_metadata.file_path",
            when(~_is_compressed(), col("_metadata.file_size")).alias("file_length"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("text"),
        )
    )


def read_texts(
    spark: SparkSession, path: str, separator: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the full ``text`` of small files and the fragments of other files, if any."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    value = col("value")
    text = when(value.startswith(_BYTE_ORDER_MARK), substr(value, lit(2))).otherwise(
        value
    )
    small_files_df = files_df.filter(~_is_large(spark)).select(
        "_metadata.file_path", text.alias("text")
    )
    has_large_files = files_df.filter(_is_large(spark)).rdd.getNumPartitions() > 0
    return small_files_df, (
        _read_fragments(spark, path, separator) if has_large_files else None
    )


def _with_preceding_aggregate(
    fragments_df: DataFrame,
    name: str,
    agg_expr: Column,
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate preceding rows in each input split and merge in the file's earlier splits."""
    split_window = (
        Window.partitionBy("file_path").orderBy("split").rowsBetween(*_PRECEDING_ROWS)
    )
    fragment_window = (
        Window.partitionBy(*_SPLIT_KEYS).orderBy("place").rowsBetween(*_PRECEDING_ROWS)
    )
    split_agg_df = fragments_df.groupBy(*_SPLIT_KEYS).agg(agg_expr.alias(name))
    prefix_df = split_agg_df.select(
        *_SPLIT_KEYS, zeroifnull(agg_expr.over(split_window)).alias("carried")
    )
    running_agg = merge(col("carried"), zeroifnull(agg_expr.over(fragment_window)))
    return (
        fragments_df.join(materialize(prefix_df), _SPLIT_KEYS)
        .withColumn(name, running_agg)
        .drop("carried")
    )


def with_preceding_sum(fragments_df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the sum of ``value`` over the file's preceding fragments."""
    return _with_preceding_aggregate(
        fragments_df.withColumn(name, value), name, F.sum(name), add
    )


def with_preceding_max(fragments_df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the maximum ``value`` over the file's preceding fragments, with a lower bound of 0."""
    return _with_preceding_aggregate(
        fragments_df.withColumn(name, value), name, F.max(name), greatest
    )


def reassemble_records(
    fragments_df: DataFrame, separator: str, *extra_columns: str
) -> DataFrame:
    """Concatenate fragments in source order into one ``text`` per file and ``record`` number."""
    ordered_texts = sort_array(collect_list(struct("split", "place", "text")))["text"]
    grouped = fragments_df.groupBy("file_path", "record", *extra_columns)
    return grouped.agg(array_join(ordered_texts, separator).alias("text"))


def last_fragment_value(value: Column | str) -> Column:
    """Return an aggregate expression that selects ``value`` from a file's last fragment."""
    return max_by(value, struct("split", "place"))


def files_ending_with_separator(
    fragments_df: DataFrame, path: str, alt_separator: str
) -> DataFrame:
    """Return the files that end with the separator, which the text reader strips from fragments.

    Only for these files does the total fragment size, with one separator per fragment, equal the
    file length. Compressed files are measured by rereading them split on ``alt_separator``, which
    should be a different, frequently occurring byte.
    """
    resplit_df = fragments_df.sparkSession.read.text(
        path, lineSep=alt_separator, recursiveFileLookup=True
    )
    resplit_df = resplit_df.filter(_is_compressed()).selectExpr(
        "_metadata.file_path", "value AS text"
    )
    total_bytes = F.sum(octet_length("text") + 1)
    uncompressed_sizes_df = resplit_df.groupBy("file_path").agg(
        (total_bytes - 1).alias("unpacked")
    )
    files_df = fragments_df.groupBy("file_path", "file_length").agg(
        total_bytes.alias("spanned")
    )
    sizes_df = files_df.join(uncompressed_sizes_df, "file_path", "left")
    return sizes_df.filter("spanned = coalesce(file_length, unpacked)").select(
        "file_path"
    )
