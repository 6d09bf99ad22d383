"""Read the ratings log: large CSV files of ``userId,movieId,rating,timestamp``.

Files are split into lines first and parsed as CSV second, so that every line is accounted for.
Spark's file-level CSV reader would silently drop blank lines and a first line that is not a header,
and would accept ``NaN`` or ``1e3`` as a rating.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, when

from reelmill.functions import patterns
from reelmill.functions.reuse import with_computed_column

HEADER = "userId,movieId,rating,timestamp"
RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_epoch": "bigint",
}
RATING_COLUMNS = tuple(RATING_TYPES)
RATINGS_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in RATING_TYPES.items()
)

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"

_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "columnNameOfCorruptRecord": "out_of_range",
}


def _has_four_numbers(text: Column, integer_pattern: str) -> Column:
    type_patterns = {"bigint": integer_pattern, "double": r"-?\d+(?:\.\d+)?"}
    line_pattern = ",".join(
        f" *(?:{type_patterns[type_name]} *)?" for type_name in RATING_TYPES.values()
    )
    return patterns.contains(text, patterns.anchor_pattern(line_pattern))


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding a ``status`` column and the typed fields of loaded lines.

    Empty lines and headers are ``skipped`` at any position. A line is ``loaded`` if it has four
    fields that are each blank or a plain number within range; otherwise it is ``rejected``.
    Supports both batch and streaming DataFrames.
    """
    text = col("line_text")
    fields = from_csv(text, f"{RATINGS_SCHEMA}, out_of_range string", _CSV_OPTIONS)
    # Up to 18 digits always fit in a bigint, so most lines get their status without CSV parsing.
    status = (
        when(_has_four_numbers(text, r"-?\d{1,18}"), LOADED)
        .when(text.isin("", HEADER), SKIPPED)
        .when(
            _has_four_numbers(text, r"-?\d+") & fields["out_of_range"].isNull(), LOADED
        )
        .otherwise(REJECTED)
    )
    return (
        with_computed_column(lines_df, "status", status)
        .withColumn("fields", when(col("status") == LOADED, fields))
        .select(
            *lines_df.columns, "status", *(f"fields.{name}" for name in RATING_COLUMNS)
        )
    )


def scan_ratings_csv(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Parse every line of the files under ``path``. Large files are split across tasks.

    Any line ending is accepted unless ``line_separator`` is given.
    """
    lines_df = spark.read.text(path, lineSep=line_separator, recursiveFileLookup=True)
    return parse_rating_lines(
        lines_df.selectExpr("_metadata.file_path", "value AS line_text")
    )


def prune_parsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Drop skipped lines and set ``line_text`` to null for all but rejected lines."""
    status = col("status")
    rejected_text = when(status == REJECTED, col("line_text"))
    return parsed_df.filter(status != SKIPPED).withColumn("line_text", rejected_text)


def select_valid_ratings(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the typed rating fields from loaded lines."""
    return parsed_df.filter(col("status") == LOADED).select(
        *extra_columns, *RATING_COLUMNS
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Select the rejected lines with their raw text and source metadata columns."""
    return parsed_df.filter(col("status") == REJECTED).drop("status", *RATING_COLUMNS)


def read_ratings_csv(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the valid lines of the files under ``path`` as typed ratings."""
    return select_valid_ratings(scan_ratings_csv(spark, path, line_separator))
