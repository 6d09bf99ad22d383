"""Parse durations from free text, such as ``102 minutes`` or ``1h 42m``."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from reelmill.functions import patterns

# Matches hours with optional minutes, or minutes alone. DURATION_PARTS names the capture groups.
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
DURATION_PARTS = ("hours", "extra_minutes", "plain_minutes")

# The most common duration formats, most specific first. Matched case-insensitively.
MINUTES_PATTERNS = {"minutes": r"\A\d*\s*minutes\z", "prefix": r"\A\d*\s*m"}


def extract_duration_parts(text: Column) -> dict[str, Column]:
    """Extract the first duration's numeric parts by name, defaulting missing parts to 0."""
    return {
        name: concat(
            lit("0"), patterns.extract_group(text, DURATION_PATTERN, group)
        ).cast("double")
        for group, name in enumerate(DURATION_PARTS, start=1)
    }


def parse_minutes(text: Column) -> Column:
    """Parse the first duration into minutes; 0 if none is found."""
    hours, extra_minutes, plain_minutes = extract_duration_parts(text).values()
    return hours * 60 + extra_minutes + plain_minutes
