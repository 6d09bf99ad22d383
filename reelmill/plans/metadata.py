"""Clean the metadata export and cast its string columns to typed film records.

``raw_df`` holds the export's columns as strings. Functions that depend on row order also require
``row_no``, the row's position in the export.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit, struct, when

from reelmill import operators as ops
from reelmill.functions.casts import safe_cast
from reelmill.sources.metadata_csv import METADATA_COLUMNS
from reelmill.workspace import materialize

COLUMN_TYPES = {
    "budget": "bigint",
    "id": "bigint",
    "popularity": "double",
    "release_date": "date",
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}

# The validated columns, and the subset that must not be null.
CHECKED_TYPES = {
    name: COLUMN_TYPES[name] for name in ("budget", "id", "popularity", "release_date")
}
REQUIRED_COLUMNS = ("budget",)

TRUE, FALSE = "True", "False"


def film_id() -> Column:
    """Cast the string column ``id`` to the numeric film id used by ratings; null if invalid."""
    return safe_cast(col("id"), COLUMN_TYPES["id"])


def passes_metadata_filter() -> Column:
    """Return whether ``filter_metadata`` keeps the row. Never null."""
    return col("adult").eqNullSafe(FALSE)


def filter_metadata(raw_df: DataFrame) -> DataFrame:
    """Keep rows explicitly flagged as non-adult. This also drops rows with shifted fields."""
    return ops.filter_equals(raw_df, "adult", FALSE)


def cast_metadata(raw_df: DataFrame) -> DataFrame:
    """Cast the ``video`` flag and the numeric and date columns; invalid values become null."""
    return ops.cast_or_null(ops.flag_to_boolean(raw_df, "video", TRUE), COLUMN_TYPES)


def clean_metadata(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Filter and cast the export. Duplicate rows and ids are kept.

    With ``strict``, any value reported by ``find_metadata_violations`` raises ``CastError``.
    """
    filtered = ops.drop_columns(filter_metadata(raw_df), "adult")
    if not strict:
        return cast_metadata(filtered)
    other_types = {
        name: dtype for name, dtype in COLUMN_TYPES.items() if name not in CHECKED_TYPES
    }
    validated = ops.cast_strict(filtered, CHECKED_TYPES, REQUIRED_COLUMNS)
    return ops.cast_or_null(ops.flag_to_boolean(validated, "video", TRUE), other_types)


def find_metadata_violations(raw_df: DataFrame, *id_columns: str) -> DataFrame:
    """Return the missing and malformed values in the filtered rows, with their ``id_columns``."""
    return ops.cast_violations(
        filter_metadata(raw_df), CHECKED_TYPES, REQUIRED_COLUMNS, id_columns
    )


def build_catalogue(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the typed ``columns`` of the first row per ``kaggle_id`` that passes the filter."""
    films = clean_metadata(raw_df).select(
        col("id").alias("kaggle_id"), "row_no", *columns
    )
    deduped = ops.dedup_keep_first(
        ops.filter_present(films, "kaggle_id"), "kaggle_id", "row_no"
    )
    return deduped.drop("row_no")


def get_latest_metadata(raw_df: DataFrame) -> DataFrame:
    """Return the last row per ``kaggle_id``, without applying the metadata filter or casts."""
    with_id = ops.filter_present(raw_df.withColumn("kaggle_id", film_id()), "kaggle_id")
    return ops.dedup_keep_last(with_id, "kaggle_id", "row_no").drop("row_no")


def repair_split_rows(raw_df: DataFrame) -> DataFrame:
    """Merge rows split by an unquoted line break in the overview, and add ``is_repaired``.

    The first fragment (*head*) ends at the overview. The next row (*tail*) holds the rest of the
    overview and the remaining values, shifted into the leading columns. Pairing the fragments
    sorts only row numbers, not full rows.
    """
    trailing_columns = METADATA_COLUMNS[METADATA_COLUMNS.index("overview") + 1 :]
    overflow_column, *shifted_columns = METADATA_COLUMNS[: len(trailing_columns) + 1]
    has_flag = col("adult").isin(TRUE, FALSE).eqNullSafe(True)
    is_head = has_flag & coalesce(*trailing_columns).isNull()
    is_tail = (
        ~has_flag & coalesce(*METADATA_COLUMNS[len(trailing_columns) + 1 :]).isNull()
    )

    flagged = raw_df.select(
        "row_no", is_head.alias("is_head"), is_tail.alias("is_tail")
    )
    fragments = materialize(
        ops.with_places(flagged, ["row_no"]).filter("is_head OR is_tail")
    )
    heads = fragments.filter("is_head").selectExpr(
        "row_no AS head_no", "place + 1 AS place"
    )
    pairs = fragments.filter("is_tail").join(heads, "place").select("row_no", "head_no")
    tails = raw_df.filter(is_tail).select(
        "row_no", struct(overflow_column, *shifted_columns).alias("tail")
    )
    tails = materialize(tails.join(pairs, "row_no"))

    tail = col("tail")
    is_repaired = isnotnull("tail")
    parts = (
        coalesce(part, lit("")) for part in (col("overview"), tail[overflow_column])
    )
    fixes = {"overview": concat_ws("\n", *parts)}
    fixes |= {
        name: tail[source] for name, source in zip(trailing_columns, shifted_columns)
    }
    return (
        raw_df.join(tails, "row_no", "left_anti")
        .join(tails.selectExpr("head_no AS row_no", "tail"), "row_no", "left")
        .withColumns(
            {c: when(is_repaired, fix).otherwise(col(c)) for c, fix in fixes.items()}
        )
        .select("row_no", is_repaired.alias("is_repaired"), *METADATA_COLUMNS)
    )
