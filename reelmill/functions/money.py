"""Dollar amounts in free text, such as ``US$10–20 million[3]``."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from reelmill.functions import patterns
from reelmill.functions.reuse import evaluate_once

# Supported amount formats, matched case-insensitively: "$12.5 million" and "$4,500,000".
AMOUNT_PATTERNS = {
    "scaled": r"\$\s*\d+\.?\d*\s*[mb]illi?on",
    "grouped": r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)",
}
# Strict variants that reject extra spaces, misspellings and periods as thousands separators.
STRICT_AMOUNT_PATTERNS = {
    "scaled": r"\$\d+\.?\d*\s*[mb]illion",
    "grouped": r"\$\d{1,3}(?:,\d{3})+",
}
# Patterns for a range's lower bound and dash, a citation marker, and a full range with its unit.
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
CITATION_PATTERN = r"\[\d+\]\s*"
SCALED_RANGE_PATTERN = r"\$\s*(\d+\.?\d*)\s*[-—–]\s*\$?(\d+\.?\d*)\s*([mb])illi?on"


def keep_range_upper_bound(text: Column) -> Column:
    """Shorten a range to its upper end: ``$10–20 million`` becomes ``$20 million``.

    The rule reaches to the line's last dash, so it also erases the amount in
    ``$5 million (1990–91)``. The ``money_unmatched`` query lists such losses.
    """
    return patterns.replace_all(text, RANGE_START_PATTERN, "$")


def remove_citations(text: Column) -> Column:
    """Remove citation markers such as ``[3]`` and any whitespace after them."""
    return patterns.replace_all(text, CITATION_PATTERN, "")


def get_unit_multiplier(amount: Column) -> Column:
    """Return the multiplier for an amount's unit (million/m or billion/b); 1 if it has no unit."""
    return (
        when(amount.rlike("[mM]"), 1e6).when(amount.rlike("[bB]"), 1e9).otherwise(1.0)
    )


def _parse_amount(amount: Column) -> Column:
    return patterns.replace_all(amount, r"[^\d.]+", "").try_cast(
        "double"
    ) * get_unit_multiplier(amount)


def parse_dollars(text: Column) -> Column:
    """Parse the first dollar amount; null if none is found or it has multiple decimal points."""
    amount = patterns.extract_group(
        text, patterns.combine_patterns(AMOUNT_PATTERNS.values()), ignore_case=True
    )
    return evaluate_once(amount, _parse_amount)
