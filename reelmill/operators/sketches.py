"""Approximate aggregations using sketches whose size is independent of the row count."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from reelmill.functions.literals import create_literal_df, nested_literal
from reelmill.functions.names import named

# Per-task sketches are first merged into this many groups, so no task receives all of them.
_MERGE_GROUPS = 256
_MAX_COUNTERS = 100_000


def _exact_frequent_items(df: DataFrame, min_support: float) -> DataFrame:
    counts = df.groupBy("value").agg(count("*").alias("estimate"))
    with_total = counts.withColumn("total", df.agg(count("*")).scalar())
    return with_total.filter(col("estimate") >= col("total") * min_support)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the values with a relative frequency of at least ``min_support``, in one pass.

    Returns ``value``, its count ``estimate`` and the ``total`` non-null count. The error is below
    ``min_support * total / 4``, so the result includes every value at or above the threshold,
    none below half of it, and at most ``2 / min_support`` rows. Falls back to exact counts when
    the threshold would require too large a sketch.
    """
    # A frequent-items sketch with n counters has an error of at most 3.5 / n of the total.
    sketch_size = ceil(16 / min_support)
    value = named(column)
    if sketch_size > _MAX_COUNTERS:
        return _exact_frequent_items(
            df.select(value.alias("value")).dropna(), min_support
        )
    num_counters = lit(sketch_size)
    partial_sketches = (
        df.filter(value.isNotNull())
        .groupBy(pmod(spark_partition_id(), _MERGE_GROUPS))
        .agg(
            call_function("approx_top_k_accumulate", value, num_counters).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Unlike a global aggregate, grouping by a constant produces no sketch for empty input.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_support))
    )
    estimates = merged.select(inline(top_k).alias("value", "estimate"), "total")
    return estimates.filter(col("estimate") >= col("total") * (0.75 * min_support))


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Estimate each column's quartiles in one pass, with a relative rank error of 1/``accuracy``.

    Each group of tasks reduces its values to a quantile grid. The quartiles are then computed over
    all grid points, weighted by group size. Each step gets half of the error budget.
    """
    grid_size = 2 * accuracy
    fractions = nested_literal(
        [i / grid_size for i in range(1, grid_size + 1)], "array<double>"
    )
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(named(name)).alias("weight"),
            percentile_approx(named(name).cast("double"), fractions, grid_size).alias(
                "grid"
            ),
        )
        for name in columns
    ]
    groups = df.groupBy(pmod(spark_partition_id(), _MERGE_GROUPS))
    grids = groups.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
    # Zero-weight placeholders keep empty or all-null columns in the result.
    placeholders = [{"column_name": name, "weight": 0} for name in columns]
    schema = "column_name string, weight bigint, value double"
    weighted = grids.select("column_name", "weight", explode("grid").alias("value"))
    weighted = weighted.union(create_literal_df(df.sparkSession, placeholders, schema))
    window = Window.partitionBy("column_name")
    cdf = weighted.withColumn(
        "share",
        try_divide(
            F.sum("weight").over(window.orderBy("value")), F.sum("weight").over(window)
        ),
    )
    quartiles = (
        F.min(when(col("share") >= fraction, col("value"))).alias(name)
        for name, fraction in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    )
    value_count = expr(f"sum(weight) div {grid_size}").alias("value_count")
    return cdf.groupBy("column_name").agg(value_count, *quartiles)


def distinct_sketches(
    df: DataFrame, key: str, column: str, precision: int = 12
) -> DataFrame:
    """Build a storable HyperLogLog ``sketch`` of the distinct ``column`` values for each key.

    A sketch uses at most about ``2 ** precision`` bytes; the default has an error of about 1.6%.
    Rows with a null in either column are dropped.
    """
    return (
        df.dropna(subset=[key, column])
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(column, precision).alias("sketch"),
        )
    )


def combine_distinct_sketches(
    dfs: Sequence[DataFrame], key: str, output_column: str
) -> DataFrame:
    """Merge several ``distinct_sketches`` results and estimate the distinct count for each key."""
    return (
        reduce(DataFrame.unionByName, dfs)
        .groupBy(key)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(output_column),
        )
    )
