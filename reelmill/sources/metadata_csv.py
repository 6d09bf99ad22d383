"""Read the metadata export: CSV with headers, free text, multi-line fields and malformed rows."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from reelmill.functions import patterns
from reelmill.functions.literals import nested_literal
from reelmill.functions.names import quoted
from reelmill.functions.reuse import evaluate_once, with_computed_column
from reelmill.sources import large_files

METADATA_COLUMNS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

# Field values that are read as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null")

# A quote opens only at the start of a field. An escaped quote ("") matches as close and reopen.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'


def read_header_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the header columns of the CSV files under ``path``, or ``[]`` if all are empty."""
    lines_df = spark.read.option("recursiveFileLookup", True).text(path)
    header_row = lines_df.filter(col("_metadata.file_block_start") == 0).first()
    return next(csv.reader([header_row.value])) if header_row else []


def _record_pattern(separator: str) -> str:
    """Return a regex that matches a CSV record with no unclosed quote."""
    field_pattern = f'{_QUOTED_PATTERN}(?!")[^,{separator}]*+'
    return f"{field_pattern}(?:,{field_pattern})*+"


def _unclosed_quote_error() -> Column:
    return raise_error(format_string("a quote is never closed in %s", "file_path"))


def _split_files_into_records(files_df: DataFrame, separator: str) -> DataFrame:
    terminated_text = concat("text", lit(separator))
    matches = regexp_extract_all(
        terminated_text, lit(rf"\G({_record_pattern(separator)}){separator}")
    )

    def require_full_match(records: Column) -> Column:
        matched_bytes = octet_length(array_join(records, separator))
        return when(matched_bytes == octet_length("text"), records).otherwise(
            _unclosed_quote_error()
        )

    return files_df.select(
        "file_path",
        posexplode(evaluate_once(matches, require_full_match)).alias("record", "text"),
    )


def _merge_lines_into_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Merge lines that end inside a quoted field into complete records.

    Each line preserves, toggles or resets the quote state. A reset ends in the same state whatever
    the incoming state was. A quote is therefore open after a line if an odd number of lines have
    opened one, counting from the most recent reset.
    """
    opens_quote, stays_open = (
        ~concat(lit(prefix), "text").rlike(
            patterns.anchor_pattern(_record_pattern(separator))
        )
        for prefix in ("", '"')
    )
    lines_df = lines_df.withColumns(
        {"opens": opens_quote.cast("int"), "settles": opens_quote == stays_open}
    )
    lines_df = large_files.with_preceding_sum(lines_df, "opened", col("opens"))
    count_at_reset = when(col("settles"), col("opened"))
    lines_df = large_files.with_preceding_max(lines_df, "settled", count_at_reset)
    is_open = (
        col("opened") + col("opens") - coalesce(count_at_reset, "settled")
    ) % 2 == 1
    lines_df = large_files.with_preceding_sum(
        lines_df, "record", (~is_open).cast("int")
    )

    # Fail fast on an unclosed quote, before the rest of the file is aggregated into one record.
    files_df = lines_df.groupBy("file_path").agg(
        large_files.last_fragment_value(is_open).alias("is_open")
    )
    files_df.filter("is_open").select(_unclosed_quote_error()).collect()
    return large_files.reassemble_records(lines_df, separator)


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text = regexp_replace(field, r'(?s)\A"((?:[^"]++|"")*+)".*+', "$1")
        suffix = regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
        content = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), content).otherwise(field)

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_QUOTED_PATTERN}[^,]*+),")
    )
    return transform(fields, unquote)


def read_metadata_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = METADATA_COLUMNS,
    line_separator: str | None = None,
) -> DataFrame:
    r"""Read the files under ``path`` as ``file_path`` plus untrimmed string columns.

    ``columns`` must match the header of every file (see ``read_header_columns``). Short records are
    padded with nulls and long ones are truncated, so malformed rows can be inspected. A quote in an
    unquoted field is literal text; an unclosed quoted field fails the job. Records end in ``\n`` or
    ``\r\n`` unless ``line_separator`` is given, and line endings inside quotes are preserved.
    Large files are read in parallel with the same parsing rules.
    """
    separator = (line_separator or "\n")[-1]
    small_files_df, lines_df = large_files.read_texts(spark, path, separator)
    records_df = _split_files_into_records(small_files_df, separator)
    if lines_df is not None:
        records_df = records_df.unionByName(
            _merge_lines_into_records(lines_df, separator)
        )
    if line_separator != separator:
        records_df = records_df.withColumn("text", regexp_replace("text", r"\r\z", ""))
    parsed_df = with_computed_column(records_df, "fields", _fields(col("text")))

    header, null_markers = (
        nested_literal(list(v), "array<string>") for v in (columns, NULL_MARKERS)
    )
    header_error = raise_error(format_string("unexpected header in %s", "file_path"))
    is_data_row = (
        when(col("record") > 0, col("text") != "")
        .when(col("fields") != header, header_error)
        .otherwise(False)
    )
    values = transform(
        "fields", lambda field: when(~array_contains(null_markers, field), field)
    )
    rows_df = with_computed_column(parsed_df.filter(is_data_row), "fields", values)
    column_exprs = (
        f"get(fields, {index}) AS {quoted(name)}" for index, name in enumerate(columns)
    )
    return rows_df.selectExpr("file_path", *column_exprs)
