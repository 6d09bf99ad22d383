"""Extract a delivery archived as tables (one row per file or per line) into text files."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lpad,
    regexp_extract,
    regexp_substr,
    substring_index,
)

LINE_SEPARATOR = "\n"

# Offset file IDs so their zero-padded 20-digit strings sort in numeric order, even if negative.
_ID_OFFSET = Decimal(10**19)
# File systems limit entries per directory, and Spark runs one listing task per path above 32 paths.
_FILES_PER_SUBFOLDER = 32


def unpack_files(files_df: DataFrame, output_dir: str) -> str:
    """Write each ``file_text`` as a file under a new ``output_dir`` and return the directory.

    Each output path includes the ``file_name``, and paths sort in ``file_id`` order.
    """
    offset_id = col("file_id") + _ID_OFFSET
    bucket, padded_id = (
        lpad(n, 20, "0")
        for n in (offset_id - offset_id % _FILES_PER_SUBFOLDER, offset_id)
    )
    safe_name = regexp_substr("file_name", lit(r"[\w.-]{1,200}\z"))
    output_name = concat_ws("-", padded_id, safe_name)
    output_df = files_df.select(
        bucket.alias("shelf"), output_name.alias("file"), "file_text"
    )
    # Creating files costs more than shuffling their text, so repartition to use every core.
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if output_df.rdd.getNumPartitions() < parallelism:
        output_df = output_df.repartition(parallelism, "file")
    output_df.write.partitionBy("shelf", "file").text(
        output_dir, lineSep=LINE_SEPARATOR
    )
    return output_dir


def unpacked_file_id(file_path: Column) -> Column:
    """Extract ``file_id`` from the path of a file written by ``unpack_files``."""
    padded_id = regexp_extract(
        substring_index(file_path, "/", -2), r"\Afile=(\d{20})", 1
    )
    return (padded_id.cast("decimal(20,0)") - _ID_OFFSET).cast("bigint")


def unpack_lines(lines_df: DataFrame, output_dir: str) -> str:
    """Write the ``line_text`` values as files under a new ``output_dir`` and return the directory.

    Lines are not regrouped by source file, so a very large file is split across output files.
    """
    lines_df.select("line_text").write.text(output_dir, lineSep=LINE_SEPARATOR)
    return output_dir
