"""Numeric and date distributions for summary statistics, histograms and scatter plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    ceil,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    when,
    year,
    zeroifnull,
)

from reelmill.functions.literals import nested_literal
from reelmill.functions.names import named
from reelmill.operators.aggregates import frequencies
from reelmill.operators.columns import fill_nulls
from reelmill.operators.ordering import with_running_totals


def _quantile(fraction: float) -> Column:
    """Interpolate a quantile from distinct values and their cumulative counts."""
    position = (col("n_total") - 1) * fraction
    lower, upper = (
        F.max(when(col("n_before") <= rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * F.max(position - floor(position))


def describe_numeric(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles of non-null values.

    The quartiles are exact and linearly interpolated. They are computed from cumulative counts of
    the distinct values, because Spark's ``percentile`` holds all of a group's values in one task.
    """
    values = df.select(*by, named(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    value, n = col("value"), col("n")
    counts = frequencies(values, [*by, "value"], "n").withColumn("sum", value * n)
    cumulative = with_running_totals(counts, ["value"], ["n", "sum"], by)
    mean = col("sum_total") / col("n_total")
    return cumulative.groupBy(*by).agg(
        zeroifnull(F.sum(n)).alias("value_count"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)).alias("stddev"),
        F.min(value).alias("minimum"),
        _quantile(0.25).alias("q1"),
        _quantile(0.5).alias("median"),
        _quantile(0.75).alias("q3"),
        F.max(value).alias("maximum"),
    )


def describe_scores(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, median and sample standard deviation per group.

    Intended for low-cardinality columns: a task holds one count per distinct value in a group. For
    continuous, high-cardinality columns, use ``describe_numeric``.
    """
    values = df.select(*by, named(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    value = col("value")
    n = col("n")
    window = Window.partitionBy(*by)
    counts = frequencies(values, [*by, "value"], "n")
    with_mean = counts.withColumn(
        "centre", F.sum(value * n).over(window) / F.sum(n).over(window)
    )
    sum_of_squares = F.sum(n * (value - col("centre")) ** 2)
    return with_mean.groupBy(*by).agg(
        F.sum(n).alias("value_count"),
        F.max("centre").alias("mean"),
        percentile(value, 0.5, n).alias("median"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev"),
    )


def _bin_edges(df: DataFrame, values: Sequence[Column], bins: int) -> list[float]:
    """Return equal-width bin edges spanning all the values, or an empty list if there are none."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    value_array = array(*(value.cast("double") for value in values))
    low, high = df.agg(
        F.min(array_min(value_array)), F.max(array_max(value_array))
    ).first()
    if low is None:
        return []
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + (high - low) * i / bins for i in range(bins)] + [high]


def _bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the 0-based bin index by counting the interior edges at or below ``value``.

    Dividing by the bin width instead could be off by one due to floating-point rounding.
    """
    return sum(((value >= edge).cast("int") for edge in edges[1:-1]), lit(0))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count the non-null values in equal-width bins between their min and max, numbered from 1.

    Each bin includes its lower edge, and the last also includes its upper edge. Empty bins are
    returned too. If all values are equal, the range extends 0.5 to either side.
    """
    values = df.select(named(column).alias("value")).dropna()
    edges = _bin_edges(values, [col("value")], bins)
    binned = values.select(_bin_index(col("value"), edges).alias("index"))
    index = col("index")
    edge_array = nested_literal(edges, "array<double>")
    counts = array(*(count_if(index == i) for i in range(bins)))
    bins_df = binned.agg(counts.alias("counts")).select(
        posexplode("counts").alias("index", "n")
    )
    return bins_df.filter(lit(bool(edges))).select(
        (index + 1).alias("bin"),
        get(edge_array, index).alias("lower_edge"),
        get(edge_array, index + 1).alias("upper_edge"),
        col("n").alias("value_count"),
    )


def compare_numeric(
    df: DataFrame,
    x: str,
    y: str,
    bins: int = 10,
    *,
    width: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a 2D histogram of two columns with shared bins; equal values fall on the diagonal.

    Nulls are treated as 0. The combined range of both columns is split into ``bins`` bins numbered
    from 0. If ``width`` is given, bins have that fixed width with bin 0 starting at zero, which
    needs one pass instead of two. Only non-empty cells are returned, with their indices ``x_bin``
    and ``y_bin``, their ``row_count``, and their lower edges ``x_from`` and ``y_from``.
    """
    points = fill_nulls(df, [x, y])
    axes = {"x": named(x), "y": named(y)}
    if width is None:
        edges = _bin_edges(points, list(axes.values()), bins)
        edge_array = nested_literal(edges, "array<double>")
        indices = {axis: _bin_index(value, edges) for axis, value in axes.items()}
        lower_edges = {f"{axis}_from": get(edge_array, f"{axis}_bin") for axis in axes}
    else:
        indices = {axis: floor(value / width) for axis, value in axes.items()}
        lower_edges = {
            f"{axis}_from": col(f"{axis}_bin") * float(width) for axis in axes
        }
    binned = points.select(
        *by, *(i.cast("bigint").alias(f"{a}_bin") for a, i in indices.items())
    )
    return frequencies(binned, binned.columns, "row_count").withColumns(lower_edges)


def compare_dates(df: DataFrame, x: str, y: str) -> DataFrame:
    """Count rows and exact date matches per pair of years, excluding rows with a null date."""
    years = (year(named(x)).alias("x_year"), year(named(y)).alias("y_year"))
    is_same_day = named(x) == named(y)
    counts = df.groupBy(*years).agg(
        count(is_same_day).alias("row_count"),
        count_if(is_same_day).alias("same_day_count"),
    )
    return counts.filter(col("row_count") > 0)
