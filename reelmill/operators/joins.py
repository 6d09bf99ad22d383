"""Operators for joining two sources and reconciling their overlapping columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.functions.names import to_name_list
from reelmill.operators.columns import (
    drop_columns,
    fill_nulls,
    fill_zero_from,
    rename_columns,
    select_columns,
)
from reelmill.operators.skew import skew_join


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str | Iterable[str],
    suffixes: tuple[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """Inner-join two sources, appending ``suffixes`` to overlapping non-key column names.

    Duplicate keys fan out; put the source that may be skewed on the right. Null keys never
    match, unless ``null_safe`` is set, in which case they match each other.
    """
    join_keys = to_name_list(on)
    overlap = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    overlap -= {key.lower() for key in join_keys}
    left, right = (
        rename_columns(
            df, {name: name + suffix for name in df.columns if name.lower() in overlap}
        )
        for df, suffix in zip((left, right), suffixes)
    )
    joined_df = skew_join(right, left, join_keys, null_safe=null_safe)
    return select_columns(
        joined_df, left.columns + [c for c in right.columns if c not in join_keys]
    )


def left_join_counts(
    df: DataFrame,
    counts: DataFrame,
    left_on: str,
    right_on: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``counts``, which must have one row per key, and fill missing counts with 0.

    See ``skew_join`` for ``key_source``.
    """
    count_cols = [name for name in counts.columns if name != right_on]
    lookup_df = rename_columns(counts, {right_on: left_on})
    joined_df = skew_join(df, lookup_df, left_on, "left", key_source=key_source)
    return fill_nulls(select_columns(joined_df, df.columns + count_cols), count_cols)


@dataclass(frozen=True)
class Preference:
    """Rule for which of two overlapping columns to keep, and whether the other fills its zeros."""

    keep: str
    over: str
    fill_zeros: bool = False


def reconcile_sources(df: DataFrame, rules: Sequence[Preference]) -> DataFrame:
    """Resolve each pair of overlapping columns to the preferred one."""
    for rule in rules:
        if rule.fill_zeros:
            df = fill_zero_from(df, rule.keep, rule.over)
    return drop_columns(df, [rule.over for rule in rules if not rule.fill_zeros])
