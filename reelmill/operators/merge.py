"""Operators for merging changes into a table with one row per key. Keys must not be null."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmill.functions.names import to_name_list
from reelmill.operators.dedup import keep_greatest

ORIGIN_COL = "origin"


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: str | Iterable[str],
    delete_when: Column,
) -> DataFrame:
    """Update, insert or delete whole rows, given at most one change per key.

    ``origin`` marks each output row as ``kept``, ``updated`` or ``inserted``. Each side is joined
    only to the other's keys, so a small change set never shuffles the target rows.
    """
    key_cols = to_name_list(keys)
    columns = [name for name in target_df.columns if name != ORIGIN_COL]
    unchanged_df = target_df.join(changes_df.select(*key_cols), key_cols, "left_anti")
    target_keys_df = target_df.select(*key_cols, lit("updated").alias(ORIGIN_COL))
    upserts_df = (
        changes_df.filter(~delete_when.eqNullSafe(True))
        .select(*columns)
        .join(target_keys_df, key_cols, "left")
    )
    return unchanged_df.select(*columns, lit("kept").alias(ORIGIN_COL)).unionByName(
        upserts_df.fillna({ORIGIN_COL: "inserted"})
    )


def settle_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Iterable[str],
    order_by: Iterable[str],
) -> DataFrame:
    """Return the top-ranked row, existing or new, for each changed key (see ``keep_greatest``).

    Changes may be duplicated or out of order. For a small change set, Spark broadcasts the keys
    and shuffles only the affected target rows.
    """
    key_cols = to_name_list(keys)
    affected_df = target_df.join(
        changes_df.select(*key_cols).distinct(), key_cols, "left_semi"
    )
    return keep_greatest(affected_df.unionByName(changes_df), key_cols, order_by)


def add_counts(
    target_df: DataFrame, increments_df: DataFrame, keys: str | Iterable[str]
) -> DataFrame:
    """Merge two count tables by summing each non-key column per key."""
    key_cols = to_name_list(keys)
    sums = (
        F.sum(name).alias(name) for name in target_df.columns if name not in key_cols
    )
    return target_df.unionByName(increments_df).groupBy(*key_cols).agg(*sums)
