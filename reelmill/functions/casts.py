"""Cast values to numbers, dates and timestamps independently of the session configuration.

Spark's built-in casts accept ``12.5`` as an integer, ``NaN`` as a number and ``1990`` as a date,
which hides malformed rows. The string casts here validate the format first.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, expr, floor, when

from reelmill.functions import patterns

# Valid string format for each type, excluding leading and trailing spaces.
TYPE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
    "date": r"(?!0000)\d{4}-\d{2}-\d{2}",
}

# Inclusive range of Unix epoch seconds for years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_SECONDS_PER_DAY = 86_400


def safe_cast(text: Column, type_name: str) -> Column:
    """Cast a string to a 64-bit ``bigint``, finite ``double`` or ``date``; null if invalid."""
    if type_name not in TYPE_PATTERNS:
        raise ValueError(
            f"cannot read text as {type_name!r}; choose from {sorted(TYPE_PATTERNS)}"
        )
    is_valid = patterns.contains(
        text, patterns.anchor_pattern(f" *{TYPE_PATTERNS[type_name]} *")
    )
    value = text.try_cast(type_name)
    if type_name == "double":
        is_valid &= F.abs(value) <= sys.float_info.max
    return when(is_valid, value)


def epoch_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC; null outside years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(
        seconds.between(*_EPOCH_RANGE), epoch + seconds * expr("INTERVAL 1 SECOND")
    )


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside years 1 to 9999."""
    utc_date = date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).try_cast("int"))
    return when(seconds.between(*_EPOCH_RANGE), utc_date)
