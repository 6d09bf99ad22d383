"""Quote and sanitize column names derived from keys and values in the data."""

import re
import unicodedata
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_name_list(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return expr(quoted(name))


def sanitize_column_names(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a snake_case column name that is safe for file formats and databases.

    Keys that differ only in case, spacing or punctuation get numeric suffixes in input order. The
    resulting names never collide with each other or with ``taken``, even case-insensitively.
    """
    used_names = {name.lower() for name in taken}
    name_by_key = {}
    for key in keys:
        chars = (
            c
            for c in unicodedata.normalize("NFKD", key)
            if not unicodedata.combining(c)
        )
        base_name = "_".join(re.findall("[a-z0-9]+", "".join(chars).lower())) or "key"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name_by_key[key] = next(name for name in candidates if name not in used_names)
        used_names.add(name_by_key[key])
    return name_by_key


def format_pivot_label(value: object) -> str:
    """Format a pivot value as a column name: 0.5 becomes ``0_5`` and -1 becomes ``minus_1``."""
    if isinstance(value, str):
        return value
    return str(value).replace(".", "_").replace("-", "minus_").replace("+", "")
