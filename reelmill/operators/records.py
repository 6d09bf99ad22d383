"""Semi-structured records: tables with a ``record`` map column whose keys vary by row.

Keys are matched exactly, and a key whose value is JSON null counts as present.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    nvl,
    size,
    transform_values,
    try_element_at,
    when,
)

from reelmill.functions import cells
from reelmill.functions.literals import nested_literal
from reelmill.functions.names import quoted, sanitize_column_names
from reelmill.functions.reuse import with_computed_column
from reelmill.operators.aggregates import collect_pivot_values

RECORD_COL = "record"

Synonyms = Mapping[str, Sequence[str]]
"""Mapping from each target key to its synonyms, highest precedence first."""


def parse_records(df: DataFrame, column: str) -> DataFrame:
    """Parse a column of JSON object strings, replacing it with ``record``."""
    parsed_df = with_computed_column(df, column, cells.parse_record(col(column)))
    return parsed_df.withColumnRenamed(column, RECORD_COL)


def get_raw_value(*keys: str) -> Column:
    """Look up the first of ``keys`` present in the record, even if its value is JSON null."""
    return reduce(nvl, (try_element_at(RECORD_COL, lit(key)) for key in keys))


def has_keys(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    """Build a predicate on the record's keys; an empty list adds no constraint."""
    conditions = [map_contains_key(RECORD_COL, key) for key in all_of]
    conditions += [~map_contains_key(RECORD_COL, key) for key in none_of]
    if any_of:
        conditions.append(
            reduce(or_, (map_contains_key(RECORD_COL, key) for key in any_of))
        )
    return reduce(and_, conditions, lit(True))


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep records with at least one of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    return df.filter(has_keys(any_of, all_of, none_of))


def set_keys(
    df: DataFrame, values: Mapping[str, Column], drop_keys: Iterable[str] = ()
) -> DataFrame:
    """Set keys to the given raw values and remove ``drop_keys``; a SQL null removes its key."""
    affected_keys = sorted({*values, *drop_keys})
    unchanged = map_filter(RECORD_COL, lambda key, _: ~key.isin(affected_keys))
    updates = map_from_arrays(lit(list(values)), array(*values.values()))
    non_null_updates = map_filter(updates, lambda _, value: value.isNotNull())
    return df.withColumn(RECORD_COL, map_concat(unchanged, non_null_updates))


def merge_synonym_keys(df: DataFrame, rules: Synonyms) -> DataFrame:
    """Coalesce synonyms into their target key, which keeps its value only if none is present."""
    synonyms = [key for keys in rules.values() for key in keys]
    merged = {target: get_raw_value(*keys, target) for target, keys in rules.items()}
    return set_keys(df, merged, synonyms)


def synonym_conflicts(df: DataFrame, rules: Synonyms) -> DataFrame:
    """Count the values ``merge_synonym_keys`` overwrites, per target, winning key and losing key.

    ``lost_count`` excludes records whose discarded value is null or equals the winning value.
    """
    precedence = nested_literal(
        [{"target": target, "keys": [*keys, target]} for target, keys in rules.items()],
        "array<struct<target string, keys array<string>>>",
    )
    present_keys = array_intersect("keys", map_keys(RECORD_COL))
    conflicts_df = (
        df.select(RECORD_COL, inline(precedence))
        .withColumn("keys", present_keys)
        .filter(size("keys") > 1)
        .withColumn("winner", get("keys", 0))
        .withColumn("loser", explode(F.slice("keys", 2, size("keys"))))
    )
    kept_value = cells.decode_entries(try_element_at(RECORD_COL, "winner"))
    lost_value = cells.decode_entries(try_element_at(RECORD_COL, "loser"))
    return conflicts_df.groupBy("target", "winner", "loser").agg(
        count("*").alias("record_count"),
        count_if(lost_value.isNotNull() & ~lost_value.eqNullSafe(kept_value)).alias(
            "lost_count"
        ),
    )


def nest_keys(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Move ``keys`` from the record into a map of cells, which is null if none is present."""
    key_array = nested_literal(list(keys), "array<string>")
    matched = map_filter(RECORD_COL, lambda key, _: array_contains(key_array, key))
    nested = transform_values(matched, lambda _, raw: cells.decode(raw))
    remaining = map_filter(RECORD_COL, lambda key, _: ~array_contains(key_array, key))
    has_any = arrays_overlap(map_keys(RECORD_COL), key_array)
    return df.withColumns(
        {
            RECORD_COL: when(has_any, remaining).otherwise(col(RECORD_COL)),
            output_col: when(has_any, nested),
        }
    )


def record_cells(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Explode ``record`` into a (``field``, ``cell``) row per key, limited to ``keys`` if given."""
    # With a plain explode, Spark infers a non-empty filter that evaluates the record twice more.
    exploded_df = df.select("*", explode_outer(RECORD_COL).alias("field", "raw"))
    filtered_df = exploded_df.filter(
        isnotnull("field") if keys is None else col("field").isin(list(keys))
    )
    return filtered_df.withColumn("cell", cells.decode_non_null("raw")).drop(
        RECORD_COL, "raw"
    )


def key_inventory(df: DataFrame, order_by: str = "seq") -> DataFrame:
    """List every key with its record count, counts by JSON type, and first occurrence."""
    cells_df = record_cells(df).withColumn("kind", col("cell.kind"))
    kind_counts = [
        count_if(col("kind") == kind).alias(f"{kind}_count")
        for kind in ("string", "list", "number", "null")
    ]
    first_seen = F.min(order_by).alias(f"first_{order_by}")
    counts_df = cells_df.groupBy("field").agg(
        count("*").alias("record_count"), *kind_counts, first_seen
    )
    return counts_df.orderBy("field")


def records_to_table(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    decode_fn: Callable[[Column], Column] = cells.decode,
) -> DataFrame:
    """Flatten ``record`` into one column per key, defaulting to all keys found in any record.

    Columns get sanitized names and keep their original key as metadata (see ``column_keys``).
    ``decode_fn`` converts a raw value to the column value. A missing key or JSON null becomes null.
    """
    if keys is None:
        keys = collect_pivot_values(
            df.select(explode(map_keys(RECORD_COL)).alias("key")), "key"
        )
    other_cols = [name for name in df.columns if name != RECORD_COL]
    decoded = transform_values(
        RECORD_COL, lambda _, raw: when(cells.has_value(raw), decode_fn(raw))
    )
    # The lambda makes Spark compile the wide projection column by column (see ``evaluate_once``).
    values = map_filter(RECORD_COL, lambda _, value: value.isNotNull())
    flattened_cols = [
        try_element_at(values, lit(key)).alias(name, metadata={"key": key})
        for key, name in sanitize_column_names(keys, taken=other_cols).items()
    ]
    return df.withColumn(RECORD_COL, decoded).select(
        *map(quoted, other_cols), *flattened_cols
    )


def column_keys(df: DataFrame) -> dict[str, str]:
    """Map ``records_to_table`` columns back to their keys via metadata, which Parquet preserves."""
    return {
        field.name: field.metadata["key"]
        for field in df.schema
        if "key" in field.metadata
    }
