r"""Regex helpers that implement the dialect used throughout the library.

``\d`` matches 0-9, ``\s`` matches any Unicode whitespace (scraped pages often contain non-breaking
spaces) and ``.`` matches anything except a line feed. Everything else follows Java regex syntax.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

_UNICODE_CLASSES = {r"\s": r"\p{IsWhite_Space}", r"\S": r"\P{IsWhite_Space}"}


def _to_java_regex(pattern: str, ignore_case: bool = False) -> str:
    body = re.sub(
        r"\\.", lambda match: _UNICODE_CLASSES.get(match[0], match[0]), pattern
    )
    return ("(?diu)" if ignore_case else "(?d)") + body


def combine_patterns(patterns: Iterable[str]) -> str:
    """Combine patterns into an alternation; earlier ones take precedence at the same position."""
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to both ends of the text."""
    return rf"\A(?:{pattern})\z"


def contains(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Return whether the pattern matches anywhere in the text."""
    return text.rlike(_to_java_regex(pattern, ignore_case))


def extract_group(
    text: Column, pattern: str, group: int = 0, ignore_case: bool = False
) -> Column:
    """Return a capture group from the first match, or an empty string if there is none."""
    return regexp_extract(text, _to_java_regex(pattern, ignore_case), group)


def first_match(
    text: Column, pattern: str, group: int = 0, ignore_case: bool = False
) -> Column:
    """Return a capture group from the first match, or null if it is missing or empty."""
    return nullif(extract_group(text, pattern, group, ignore_case), lit(""))


def replace_all(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match with a literal string."""
    return regexp_replace(
        text, _to_java_regex(pattern), re.sub(r"[\\$]", r"\\\g<0>", replacement)
    )


def all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return an array of the given capture group from every match, in order."""
    return regexp_extract_all(text, lit(_to_java_regex(pattern)), group)
