"""Read JSON files of semi-structured records.

Schema inference would merge keys that differ only by case and turn lists into strings, so files
are read as text and parsed into maps (see ``reelmill.functions.cells``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    struct,
    trim,
    when,
)

from reelmill.functions.cells import parse_record_array
from reelmill.functions.reuse import evaluate_once, with_computed_column
from reelmill.operators.skew import skew_join
from reelmill.sources import large_files
from reelmill.workspace import materialize

# Outside string literals, JSON allows only punctuation, numbers, true, false and null.
_INVALID_UNQUOTED_CHAR = r"[^\s\[\]{},:0-9.+\-Eaeflnrstu]"


def _select_scan_columns(
    df: DataFrame, block: Column, start: Column, records: Column
) -> DataFrame:
    """Project to the scan schema: ``records`` at position ``start`` of a file's ``block``."""
    indexed_df = df.withColumns(
        {"block": block.cast("bigint"), "start": start.cast("bigint")}
    )
    parsed_df = with_computed_column(indexed_df, "records", records)
    return parsed_df.select("file_path", "block", "start", "records")


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        trim("value") != ""
    )
    objects = parse_record_array(concat(lit("["), "value", lit("]")))
    return _select_scan_columns(
        lines_df.select("_metadata.file_path", "_metadata.file_block_start", "value"),
        block=col("file_block_start"),
        start=monotonically_increasing_id(),
        records=evaluate_once(objects, lambda parsed: when(size(parsed) == 1, parsed)),
    )


def _assign_record_numbers(fragments_df: DataFrame) -> DataFrame:
    """Assign each fragment (split on a closing brace) the index of its top-level JSON object."""
    without_escapes = regexp_replace("text", r"\\.", "")
    quotes_df = large_files.with_preceding_sum(
        fragments_df, "quotes", regexp_count(without_escapes, lit('"'))
    )
    delimited_text = concat(
        when(col("quotes") % 2 == 1, '"').otherwise(""), without_escapes, lit("}")
    )
    stripped_df = quotes_df.withColumn(
        "bare", regexp_replace(delimited_text, r'"[^"]*+(?:"|\z)', "")
    )
    depth_delta = regexp_count("bare", lit(r"\{")) - regexp_count("bare", lit(r"\}"))
    depth_df = large_files.with_preceding_sum(stripped_df, "depth", depth_delta)
    ends_object = col("bare").endswith("}") & (col("depth") + depth_delta <= 0)
    return large_files.with_preceding_sum(depth_df, "record", ends_object.cast("int"))


def _scan_large_arrays(fragments_df: DataFrame, path: str) -> DataFrame:
    """Split JSON arrays after each top-level object and parse each part as a standalone array."""
    numbered_df = _assign_record_numbers(fragments_df)
    # Skip reassembly if a quote or brace is missing: the rest of the file would become one record.
    is_unterminated = large_files.last_fragment_value(
        (col("quotes") % 2 == 1) | (col("depth") != 0)
    )
    is_malformed = is_unterminated | bool_or(col("bare").rlike(_INVALID_UNQUOTED_CHAR))
    files_df = numbered_df.groupBy("file_path").agg(
        when(~is_malformed, F.max("record")).alias("last")
    )
    truncated_df = large_files.files_ending_with_separator(
        fragments_df, path, ","
    ).withColumn("is_cut", lit(True))
    last_index = when(isnull("is_cut"), col("last")).alias("last")
    files_df = materialize(
        files_df.join(truncated_df, "file_path", "left").select("file_path", last_index)
    )

    splits_df = materialize(
        fragments_df.select("file_path", "split").distinct().join(files_df, "file_path")
    )
    valid_fragments_df = numbered_df.join(splits_df.dropna(), ["file_path", "split"])
    objects_df = large_files.reassemble_records(valid_fragments_df, "}", "last")
    is_first = col("record") == 0
    suffix = when(col("record") == col("last"), "").otherwise("}]")
    array_text = concat(when(is_first, "").otherwise("[{}"), "text", suffix)
    records = F.slice(parse_record_array(array_text), when(is_first, 1).otherwise(2), 1)
    parsed_df = materialize(
        _select_scan_columns(objects_df, lit(0), col("record"), records)
    )

    malformed_df = unreadable_files(parsed_df).union(
        files_df.filter(isnull("last")).select("file_path")
    )
    malformed_df = materialize(malformed_df)
    valid_df = skew_join(parsed_df, malformed_df, "file_path", "left_anti")
    return valid_df.unionByName(malformed_df, allowMissingColumns=True)


def scan_json(spark: SparkSession, path: str, json_lines: bool = False) -> DataFrame:
    """Parse the files under ``path`` into a ``records`` column, which is null for malformed input.

    Each file must contain exactly one JSON array of objects. Large files are read in parallel with
    the same parsing rules. With ``json_lines``, each line must be one object instead.
    """
    if json_lines:
        return _scan_lines(spark, path)
    small_files_df, fragments_df = large_files.read_texts(spark, path, "}")
    scan_df = _select_scan_columns(
        small_files_df, lit(0), lit(0), parse_record_array(col("text"))
    )
    return (
        scan_df
        if fragments_df is None
        else scan_df.unionByName(_scan_large_arrays(fragments_df, path))
    )


def explode_json_records(scan_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode a scan into one row per ``record``, retaining its file's ``extra_columns``.

    ``seq`` sorts in source order: by file path, then by position in the file. For a JSON array,
    ``seq.position`` is the zero-based array index.
    """
    exploded_df = scan_df.select("*", posexplode("records").alias("step", "record"))
    position = (col("start") + col("step")).alias("position")
    seq = struct("file_path", "block", position).alias("seq")
    return exploded_df.select(*extra_columns, seq, "record")


def unreadable_files(scan_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct files in a scan that failed to parse or contain malformed lines."""
    return (
        scan_df.filter(isnull("records")).select(*extra_columns, "file_path").distinct()
    )


def read_json_records(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read ``seq`` and ``record`` from JSON files, skipping malformed files or lines."""
    return explode_json_records(scan_json(spark, path, json_lines))
