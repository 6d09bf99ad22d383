"""Parse the Python ``repr`` of flat dicts and lists of flat dicts."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from reelmill.functions import patterns
from reelmill.functions.literals import nested_literal

_HEX = "[0-9A-Fa-f]"
_ESCAPE = (
    rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}|[0-7]{{1,3}}|[^xuU])"
)
_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\n]++|{_ESCAPE})*+{quote}" for quote in "'\""
)
_ENTRY = rf"({_STRING})\s*+:\s*+({_STRING}|-?\d++|None)"
# Single-character escape sequences and their values. Unrecognized escapes keep their backslash.
_LETTER_ESCAPES = dict(zip("\\'\"abfnrtv", "\\'\"\a\b\f\n\r\t\v"))


def _build_sequence_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening}\s*+(?:{item}\s*+(?:,\s*+|(?=\{closing})))*+\{closing}"


_DICTIONARY = _build_sequence_pattern("{", _ENTRY, "}")
_LIST = _build_sequence_pattern("[", _DICTIONARY, "]")


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to a character, mapping lone surrogates to the replacement character."""
    valid_code_point = when(code_point.between(0xD800, 0xDFFF), 0xFFFD).otherwise(
        code_point
    )
    encoded = unhex(lpad(F.hex(valid_code_point), 8, "0"))
    return decode(concat(lit(BOM_UTF32_BE), encoded), "UTF-32")


def _unescape(part: Column) -> Column:
    escape = substr(part, lit(2))
    mapped_char = try_element_at(
        nested_literal(_LETTER_ESCAPES, "map<string,string>"), escape
    )
    return (
        when(~part.startswith("\\"), part)
        .when(
            escape.rlike("^[xuU]"),
            _code_point_to_char(conv(part.substr(3, 8), 16, 10).cast("int")),
        )
        .when(
            escape.rlike("^[0-7]"), _code_point_to_char(conv(escape, 8, 10).cast("int"))
        )
        .otherwise(coalesce(mapped_char, part))
    )


def as_text(value: Column) -> Column:
    """Decode a Python string or integer literal to a string, mapping ``None`` to null."""
    content = substr(value, lit(2), length(value) - 2)
    parts = regexp_extract_all(content, lit(rf"[^\\]++|{_ESCAPE}"), 0)
    decoded = array_join(transform(parts, _unescape), "")
    return when(value.rlike("^['\"]"), decoded).when(value != "None", value)


def extract_dict_literals(text: Column, is_list: Column) -> Column:
    """Extract dict literals from a list (if ``is_list``) or a single dict; null if malformed."""
    regexes = (
        patterns.anchor_pattern(rf"\s*+{pattern}\s*+")
        for pattern in (_LIST, _DICTIONARY)
    )
    matches_list, matches_dict = (patterns.contains(text, regex) for regex in regexes)
    is_valid = when(is_list, matches_list).otherwise(matches_dict)
    return when(is_valid, patterns.all_matches(text, _DICTIONARY))


def entries(dict_literal: Column) -> Column:
    """Parse a dict literal into structs with a decoded ``key`` and an undecoded ``value``."""
    keys, values = (
        patterns.all_matches(dict_literal, _ENTRY, group) for group in (1, 2)
    )
    decoded_keys = transform(keys, as_text)
    return arrays_zip(decoded_keys, values).cast(
        "array<struct<key: string, value: string>>"
    )


def get_dict_value(dict_entries: Column, *keys: str) -> Column:
    """Return the undecoded value for the first of ``keys`` present, using its last occurrence."""

    def get_last_value(key: str) -> Column:
        matches = F.filter(dict_entries, lambda entry: entry["key"] == key)
        return try_element_at(matches, lit(-1))["value"]

    return coalesce(*map(get_last_value, keys))
