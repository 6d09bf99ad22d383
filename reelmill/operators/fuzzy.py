"""Exact edit-distance join using segment-based blocking.

If a string is split into k + 2 segments, k edits leave at least two of them intact. Each right-side
string is therefore indexed in one bucket per pair of segments, and each left-side string probes
the buckets it could match under every distribution of the edits over the other segments.

A bucket can still be oversized, e.g. when a series of titles shares a prefix. Its strings are then
split again on the text outside the shared segments, until every bucket is small. This keeps the
number of candidates per left-side string low without missing any match.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    inline,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from reelmill.functions.literals import nested_literal
from reelmill.operators.skew import skew_join
from reelmill.workspace import materialize

_LAYOUT_FIELDS = ("_first", "_first_shift", "_second", "_second_shift")


def _segment_layouts(num_segments: int, max_edits: int) -> Column:
    """List the possible positions of two intact segments per length delta within +/- max_edits."""
    layouts_by_delta = [set() for _ in range(2 * max_edits + 1)]
    for first, second in combinations(range(num_segments), 2):
        delta_ranges = (
            [0] if i in (first, second) else range(-max_edits, max_edits + 1)
            for i in range(num_segments)
        )
        for deltas in product(*delta_ranges):
            if sum(map(abs, deltas)) <= max_edits:
                layout = (first, sum(deltas[:first]), second, sum(deltas[:second]))
                layouts_by_delta[sum(deltas) + max_edits].add(layout)
    fields = ", ".join(f"{name} int" for name in _LAYOUT_FIELDS)
    rows = [
        [dict(zip(_LAYOUT_FIELDS, layout)) for layout in sorted(group)]
        for group in layouts_by_delta
    ]
    return nested_literal(rows, f"array<array<struct<{fields}>>>")


def _refine_buckets(df: DataFrame, num_segments: int, max_edits: int) -> DataFrame:
    """Move two segments of ``_rest`` into the ``_bucket`` hash, emitting one row per valid layout.

    ``_growth`` is the string's length minus that of the right-side strings in its bucket.
    """
    remainder = col("_rest")
    length_delta = col("_growth")
    length = F.length(remainder)

    def segment_bounds(segment_col: str) -> list[Column]:
        bounds = (
            (length - length_delta) * (col(segment_col) + end) / num_segments
            for end in (0, 1)
        )
        return [bound.cast("int") + col(f"{segment_col}_shift") for bound in bounds]

    def substring(start: Column, end: Column) -> Column:
        return F.substring(remainder, start + 1, end - start)

    (a, b), (c, d) = segment_bounds("_first"), segment_bounds("_second")
    updated_cols = {
        "_bucket": xxhash64(
            "_bucket", "_first", "_second", substring(a, b), substring(c, d)
        ),
        "_rest": concat(substring(lit(0), a), substring(b, c), substring(d, length)),
    }
    return (
        df.select(
            "*",
            inline(
                get(_segment_layouts(num_segments, max_edits), length_delta + max_edits)
            ),
        )
        .filter((a >= 0) & (b <= c) & (d <= length))
        .withColumns(updated_cols)
        .drop(*_LAYOUT_FIELDS)
    )


def _bucket_by_length(
    df: DataFrame, text_col: str, on: Sequence[str], max_edits: int
) -> DataFrame:
    """Assign initial buckets by join key and each right-side length within ``max_edits``."""
    exploded_df = df.withColumn(
        "_growth", explode(sequence(lit(-max_edits), lit(max_edits)))
    )
    target_length = F.length(text_col) - col("_growth")
    return exploded_df.filter(target_length >= 0).withColumns(
        {"_bucket": xxhash64(*on, target_length), "_rest": col(text_col)}
    )


def _join_on_bucket(
    probe_df: DataFrame, index_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    left, right = (side.drop("_rest", "_growth") for side in (probe_df, index_df))
    return skew_join(left, right, ["_bucket", *on]).drop("_bucket")


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    text_cols: tuple[str, str],
    max_distance: int,
    on: Sequence[str] = (),
    bucket_size: int = 1_000,
) -> DataFrame:
    """Join rows that match on ``on`` and whose strings are within ``max_distance`` edits.

    ``text_cols`` names the left and right string columns. The ``on`` columns must have the same
    types on both sides, other column names must not overlap, and strings must be unique per key on
    each side. Adds the Levenshtein ``distance`` in code points. Buckets larger than
    ``bucket_size`` are split again; this threshold does not affect the result.
    """
    left_col, right_col = text_cols
    num_segments = max_distance + 2
    probe_df = _bucket_by_length(left, left_col, on, max_distance)
    index_df = _bucket_by_length(right, right_col, on, 0)
    candidate_dfs = []
    while True:
        # Spark's estimates miss the fan-out from refining, so materialize to get accurate sizes.
        probe_df = materialize(_refine_buckets(probe_df, num_segments, max_distance))
        index_df = materialize(_refine_buckets(index_df, num_segments, 0))
        splittable_df = index_df.filter(F.length("_rest") > max_distance)
        bucket_counts_df = splittable_df.groupBy("_bucket").count()
        oversized_df = materialize(
            bucket_counts_df.filter(col("count") > bucket_size).select("_bucket")
        )
        if oversized_df.isEmpty():
            candidate_dfs.append(_join_on_bucket(probe_df, index_df, on))
            break
        small_buckets_df = skew_join(index_df, oversized_df, "_bucket", "left_anti")
        candidate_dfs.append(_join_on_bucket(probe_df, small_buckets_df, on))
        probe_df = skew_join(probe_df, oversized_df, "_bucket", "left_semi")
        index_df = skew_join(
            index_df, probe_df.select("_bucket").distinct(), "_bucket", "left_semi"
        )
    pairs_df = reduce(DataFrame.unionByName, candidate_dfs)
    distance = levenshtein(left_col, right_col, max_distance)
    return (
        pairs_df.withColumn("distance", distance)
        .filter(col("distance") >= 0)
        .distinct()
    )
