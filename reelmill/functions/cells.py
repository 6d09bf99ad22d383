"""Parse semi-structured JSON records and decode their values.

A *record* maps each original key to its *raw* value. A raw value is JSON text, except that strings
are stored unquoted with a leading space to distinguish them from similar-looking lists or numbers.

Values are decoded on demand into a *cell*, a struct with two fields:

- ``kind``: ``string``, ``list``, ``number``, ``null``, ``boolean`` or ``object``.
- ``entries``: the elements of a list, null for JSON null, or a one-element string array otherwise.

Spark's variant type also distinguishes these types, but it decodes strings with the JVM's default
charset, which corrupts non-ASCII text on executors without a UTF-8 locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    call_function,
    concat,
    crc32,
    expr,
    forall,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    nvl,
    replace,
    reverse,
    size,
    substr,
    transform,
    transform_keys,
    transform_values,
    when,
)

from reelmill.functions.names import quoted
from reelmill.functions.reuse import evaluate_once

LIST_TYPE = "array<string>"

_RECORD_TYPE = "map<string,string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A table can have dozens of decoded columns. SQL templates build each one in a single JVM call.
_KIND_SQL = """CASE substr($raw, 1, 1)
    WHEN ' ' THEN 'string'
    WHEN '[' THEN 'list'
    WHEN 'n' THEN 'null'
    WHEN '{' THEN 'object'
    ELSE if($raw IN ('true', 'false'), 'boolean', 'number')
END"""
# Strings nested in a list are marked too, so strip the space after each unescaped quote.
_UNMARK_STRINGS_SQL = r"""regexp_replace($raw, r'" (?<!\\" )', '"')"""
_ENTRIES_SQL = f"""CASE
    WHEN startswith($raw, ' ') THEN array(substr($raw, 2))
    WHEN startswith($raw, '[') THEN from_json({_UNMARK_STRINGS_SQL}, 'array<string>')
    WHEN $raw <> 'null' THEN array({_UNMARK_STRINGS_SQL})
END"""
_CELL_SQL = f"named_struct('kind', {_KIND_SQL}, 'entries', {_ENTRIES_SQL})"


def _mark_strings(json_text: Column) -> Column:
    """Prefix every JSON string with a space. The parser ignores spaces added after closing quotes.

    Escaped backslashes and quotes become Unicode escapes first, so only delimiter quotes remain.
    """
    for char in ("\\", '"'):
        json_text = replace(json_text, lit(f"\\{char}"), lit(f"\\u{ord(char):04x}"))
    return replace(json_text, lit('"'), lit('" '))


def _deduplicate_keys(parsed: Column) -> Column:
    """Deduplicate map keys, keeping the last value for each key."""
    keys = map_keys(parsed)
    last_entries = F.filter(
        map_entries(parsed),
        lambda entry, i: i == size(keys) - array_position(reverse(keys), entry["key"]),
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(parsed)


def _as_record(marked: Column) -> Column:
    raw_values = transform_values(
        _deduplicate_keys(marked), lambda _, v: nvl(v, lit("null"))
    )
    return transform_keys(raw_values, lambda key, _: substr(key, lit(2)))


def parse_record(text: Column) -> Column:
    """Parse one JSON object into a record."""
    return evaluate_once(
        from_json(_mark_strings(text), _RECORD_TYPE, _STRICT_JSON_OPTIONS), _as_record
    )


def parse_record_array(text: Column) -> Column:
    """Parse a single JSON array of objects into records; null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an object whose last field, a checksum, is reached only if nothing follows the array.
    """
    checksum = crc32(text)
    wrapped = format_string('{"body":[%s],"end":%s}', _mark_strings(text), checksum)
    schema = f"body array<array<{_RECORD_TYPE}>>, end bigint"

    def extract_records(wrapper: Column) -> Column:
        objects = get(wrapper["body"], 0)
        is_valid = (wrapper["end"] == checksum) & (size(wrapper["body"]) == 1)
        return when(
            is_valid & forall(objects, isnotnull), transform(objects, _as_record)
        )

    return evaluate_once(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_records
    )


def encode_text(text: Column) -> Column:
    """Encode a string as a raw value, mapping null to JSON null."""
    return nvl(concat(lit(" "), text), lit("null"))


def _apply_sql_template(template: str, raw: Column | str) -> Column:
    """Bind ``$raw`` in a SQL template to a column name or, via a lambda, to an expression."""
    if isinstance(raw, str):
        return expr(template.replace("$raw", quoted(raw)))
    sql_lambda = expr("raw -> " + template.replace("$raw", "raw"))
    return get(call_function("transform", array_repeat(raw, 1), sql_lambda), 0)


def decode(raw: Column | str) -> Column:
    """Decode a raw value into a cell; null if the raw value is null (a missing key)."""
    return _apply_sql_template(f"if($raw IS NULL, NULL, {_CELL_SQL})", raw)


def decode_non_null(raw: str) -> Column:
    """Decode a column that has no nulls, allowing Spark to prune unused struct fields."""
    return _apply_sql_template(_CELL_SQL, raw)


def decode_entries(raw: Column | str) -> Column:
    """Decode only the ``entries`` of a raw value."""
    return _apply_sql_template(_ENTRIES_SQL, raw)


def has_value(raw: Column) -> Column:
    """Return whether a raw value is not JSON null."""
    return raw != "null"


def join_entries(entries: Column) -> Column:
    """Join a cell's entries into a space-separated string."""
    return array_join(entries, " ")
