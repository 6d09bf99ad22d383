"""Parse dates from free text, such as ``May 23, 2013 ( 2013-05-23 )``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    find_in_set,
    greatest,
    lit,
    lpad,
    substring,
    when,
)

from reelmill.functions import patterns
from reelmill.functions.casts import safe_cast
from reelmill.functions.reuse import evaluate_once

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# Supported date formats, most precise first. Days 1 to 9 match neither full-date pattern, so only
# the year is parsed from "July 4, 1990".
DATE_PATTERNS = {
    "written": rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}",
    "numeric": r"\d{4}.[01]\d.[123]\d",
    "month": rf"(?:{MONTHS})\s\d{{4}}",
    "year": r"\d{4}",
}


def _extract_date_text(text: Column) -> Column:
    return patterns.extract_group(
        text, patterns.combine_patterns(DATE_PATTERNS.values())
    )


def _matches_format(mention: Column, format_name: str) -> Column:
    return patterns.contains(
        mention, patterns.anchor_pattern(DATE_PATTERNS[format_name])
    )


def _get_format_index(mention: Column) -> Column:
    indexed_formats = enumerate(DATE_PATTERNS, start=1)
    return coalesce(
        *(when(_matches_format(mention, name), i) for i, name in indexed_formats)
    )


def _to_iso_string(mention: Column) -> Column:
    numeric_parts = [
        substring(mention, start, width) for start, width in ((1, 4), (6, 2), (9, 2))
    ]
    month = find_in_set(
        patterns.extract_group(mention, MONTHS), lit(MONTHS.replace("|", ","))
    )
    written_parts = [
        substring(mention, -4, 4),
        lpad(greatest(month, lit(1)), 2, "0"),
        when(mention.contains(","), substring(mention, -8, 2)).otherwise("01"),
    ]
    parts = when(_matches_format(mention, "numeric"), array(*numeric_parts)).otherwise(
        array(*written_parts)
    )
    return array_join(parts, "-")


def detect_date_format(text: Column) -> Column:
    """Return the 1-based ``DATE_PATTERNS`` index for the first date; null if none is found."""
    return evaluate_once(_extract_date_text(text), _get_format_index)


def parse_first_date(text: Column) -> Column:
    """Parse the first date in the text, defaulting a missing month or day to 1; null if invalid."""
    return evaluate_once(
        evaluate_once(_extract_date_text(text), _to_iso_string),
        lambda iso_text: safe_cast(iso_text, "date"),
    )
