"""Previews, rankings and running totals that avoid sorting a whole table or group in one task."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct, zeroifnull

from reelmill.functions.names import to_name_list, quoted
from reelmill.workspace import materialize

SortOrder = Sequence[Column | str]
"""Sort keys, most significant first. Together they must uniquely identify each row in a group."""


def first_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``."""
    return df.orderBy(order_by).limit(n)


def last_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows sorted by ``order_by``, in ascending order."""
    return df.orderBy(desc(order_by)).limit(n).orderBy(order_by)


def slice_rows(df: DataFrame, order_by: str, start: int, stop: int) -> DataFrame:
    """Return the rows from zero-based position ``start`` (inclusive) to ``stop`` (exclusive).

    Intended for previews: every task holds ``stop`` rows. Use ``with_places`` for large offsets.
    """
    if start < 0 or stop < start:
        raise ValueError(f"cannot slice from {start} to {stop}")
    return df.orderBy(order_by).offset(start).limit(stop - start)


def top_per_group(
    df: DataFrame, by: str | Iterable[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Keep the top ``n`` rows per group, adding a 1-based row number as ``place``.

    Spark applies the limit within each task before the shuffle (for ``n`` up to 1,000), so a
    skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*to_name_list(by)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    measures: str | Iterable[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total over the group's preceding rows, and its group total.

    The columns are ``<measure>_before`` and ``<measure>_total``. Rows are split into equal range
    partitions, which are summed in parallel and then offset by the preceding partitions' sums. The
    partitions are materialized because Spark would sample different boundaries on recomputation.
    """
    measure_cols = to_name_list(measures)
    partition_cols = {
        "_group": struct(*by) if by else lit(0),
        "_range": spark_partition_id(),
    }
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(partition_cols)
    )

    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy("_group")
    preceding_ranges = group_window.orderBy("_range").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    # Pre-aggregate so that the group-wide windows process only one row per range partition.
    subtotals_df = partitioned_df.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    offsets_df = subtotals_df.select(
        *partition_cols,
        *(
            F.sum(name).over(preceding_ranges).alias(f"{name}_before")
            for name in measure_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in measure_cols
        ),
    )
    total_cols = []
    for name in measure_cols:
        running_total = zeroifnull(f"{name}_before") + zeroifnull(
            F.sum(name).over(preceding_rows)
        )
        total_cols += [running_total.alias(f"{name}_before"), f"{name}_total"]
    return partitioned_df.join(offsets_df, list(partition_cols)).select(
        *map(quoted, df.columns), *total_cols
    )


def with_places(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as ``place``. Scales to groups of any size."""
    counted_df = with_running_totals(
        df.withColumn("_rows", lit(1)), order_by, "_rows", by
    )
    return counted_df.select(
        *map(quoted, df.columns), (col("_rows_before") + 1).alias("place")
    )
