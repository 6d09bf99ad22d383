"""Deduplicate rows by key. Null keys form one group.

Deduplication uses partial aggregation, so each task shuffles only one row per key, however many
duplicates there are. Entire rows are shuffled, so select only the required columns first.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from reelmill.functions.names import to_name_list, quoted
from reelmill.operators.columns import select_columns
from reelmill.operators.skew import skew_join

_ROW_COL = "_row"


def _deduplicate_by_key(
    df: DataFrame,
    keys: list[str],
    order: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*map(quoted, value_cols)), quoted(order))
    deduped = df.groupBy(*map(quoted, keys)).agg(selected_row.alias(_ROW_COL))
    return select_columns(
        deduped.select(*map(quoted, keys), f"{_ROW_COL}.*"), df.columns
    )


def dedup_keep_first(df: DataFrame, keys: str | Iterable[str], order: str) -> DataFrame:
    """Keep the row with the lowest ``order`` per key. ``order`` must be unique and non-null."""
    return _deduplicate_by_key(df, to_name_list(keys), order, min_by)


def dedup_keep_last(df: DataFrame, keys: str | Iterable[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key. ``order`` must be unique and non-null."""
    return _deduplicate_by_key(df, to_name_list(keys), order, max_by)


def keep_greatest(
    df: DataFrame, keys: Iterable[str], ranking: Iterable[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``ranking`` columns for each key.

    Nulls sort lowest. Other columns are dropped, so ties and duplicates cannot change the result.
    """
    key_cols = to_name_list(keys)
    rank_cols = to_name_list(ranking)
    max_df = (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*rank_cols)).alias("best"))
        .select(*key_cols, "best.*")
    )
    return select_columns(
        max_df, [name for name in df.columns if name in key_cols + rank_cols]
    )


def mark_duplicates(df: DataFrame, keys: str | Iterable[str], order: str) -> DataFrame:
    """Flag each row with whether ``dedup_keep_first`` would keep it.

    Adds ``kept_<order>``, ``group_size`` and ``is_kept``. The input is scanned more than once.
    """
    key_cols = to_name_list(keys)
    kept_col = f"kept_{order}"
    stats = df.groupBy(*key_cols).agg(
        F.min(order).alias(kept_col), count("*").alias("group_size")
    )
    joined = skew_join(df, stats, key_cols, null_safe=True)
    is_kept = (col(order) == col(kept_col)).alias("is_kept")
    return joined.select(*map(quoted, df.columns), kept_col, "group_size", is_kept)
