"""Tests for the counting, profiling, distribution and ordering operators."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from reelmill import operators as ops
from tests.helpers import (
    assert_same_rows,
    changed_settings,
    make_records,
    to_sorted_rows,
    table,
)


@pytest.fixture
def many_ranges(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_counts_and_pivots(spark):
    rows = [
        (1, 0.5, 7),
        (1, 0.5, 7),
        (1, -1.0, None),
        (2, 10.0, 7),
        (None, 2.0, 7),
        (3, None, 7),
    ]
    df = table(spark, "film int, rating double, user int", rows)

    assert to_sorted_rows(ops.row_count(df)) == [(6,)]
    counts_df = ops.group_count(df, ["film", "rating"], "user")
    assert_same_rows(counts_df, [(1, 0.5, 2), (1, -1.0, 0), (2, 10.0, 1)])
    pivot_df = ops.pivot_counts(df, "film", "rating", counted="user")
    assert pivot_df.columns == ["film", "minus_1_0", "0_5", "10_0"]
    assert to_sorted_rows(pivot_df) == [(1, 0, 2, None), (2, None, None, 1)]
    assert to_sorted_rows(ops.pivot_counts(df, "film", "rating", [-1.0])) == [
        (1, 1),
        (2, None),
    ]


def test_value_counts_treats_arrays_as_single_values(spark):
    df = table(
        spark,
        "x array<string>",
        [(["b", "a"],), (None,), (None,), *[(["a", "b"],)] * 3],
    )
    assert ops.value_counts(df, "x").collect() == [(["a", "b"], 3), (["b", "a"], 1)]
    assert ops.value_counts(df, "x", dropna=False).collect()[1] == (None, 2)


def test_column_with_exactly_ninety_percent_nulls_is_pruned(spark):
    df = table(spark, "a int, b int, c int, d int", [(1, 1), (1,), *[()] * 8])
    assert to_sorted_rows(ops.null_profile(df))[:2] == [("a", 8, 10), ("b", 9, 10)]
    assert to_sorted_rows(ops.table_info(df))[1] == ("b", 1, "int", 1, 9)
    assert ops.prune_sparse_columns(df, protect=["d"]).columns == ["a", "d"]
    assert ops.prune_sparse_columns(df, protect=df.columns).columns == df.columns


def test_null_counts_as_a_value_for_constant_columns(spark):
    rows = [(1, None, 1, 1), (1, None, None, 2)]
    df = table(spark, "same int, empty int, gap int, other int", rows)
    assert ops.drop_constant_columns(df).columns == ["gap", "other"]
    assert ops.constant_columns(df.limit(0)).isEmpty()


def test_constant_columns_compares_maps_and_mixed_type_cells(spark):
    reordered_df = make_records(spark, {"a": "x", "b": ["y"]}, {"b": ["y"], "a": "x"})
    assert to_sorted_rows(ops.constant_columns(reordered_df)) == [("record",)]
    wide_df = ops.records_to_table(
        make_records(spark, {"a": "x", "b": None}, {"a": ["x"]})
    )
    assert to_sorted_rows(ops.constant_columns(wide_df)) == [("b",)]


def test_pattern_coverage(spark):
    df = table(spark, "x string", [("Ab",), ("b",), ("",), (None,)])
    assert to_sorted_rows(ops.pattern_coverage(df, "x", {"a": "a", "b": "b"})) == [
        (3, 1, 2, 1)
    ]


def test_describe_matches_numpy_when_group_spans_range_partitions(spark, many_ranges):
    rng = random.Random(1)
    groups = {"hot": [1e6 + rng.random() for _ in range(2_000)], "flat": [3.7] * 9}
    groups |= {
        None: [1.0, 2.0],
        "ties": [rng.choice([1.0, 2.5, 4.0]) for _ in range(30)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = table(spark, "key string, x double", [*rows, ("one", 2.0)])

    expected = [
        (
            key,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for key, v in groups.items()
    ]
    expected.append(("one", 1, 2.0, None, *[2.0] * 5))
    assert_same_rows(ops.describe_numeric(df, "x", by=["key"]), expected)


@pytest.mark.parametrize(
    "values", [[0.0, 0.5, 0.5, 2.75, 4.9, 5.0], [3.0, 3.0], [-2.0, 7.0]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values)
    df = table(spark, "x double", [(value,) for value in [*values, None]])
    assert_same_rows(
        ops.histogram(df, "x"), zip(range(1, 11), edges, edges[1:], counts.tolist())
    )


def test_compare_numeric_treats_null_as_zero(spark):
    df = table(spark, "x double, y int", [(None, 20), (-4.0, 9), (20.0, None)])
    assert_same_rows(
        ops.compare_numeric(df, "x", "y", width=10),
        [(0, 2, 1, 0.0, 20.0), (-1, 0, 1, -10.0, 0.0), (2, 0, 1, 20.0, 0.0)],
    )
    two_bin_df = ops.compare_numeric(df, "x", "y", bins=2)
    assert to_sorted_rows(two_bin_df) == [(0, 1, 2, -4.0, 8.0), (1, 0, 1, 8.0, -4.0)]


def test_compare_dates_excludes_nulls(spark):
    january, june = date(2000, 1, 1), date(2000, 6, 1)
    df = table(spark, "x date, y date", [(june, june), (january, june), (None, june)])
    assert to_sorted_rows(ops.compare_dates(df, "x", "y")) == [(2000, 2000, 2, 1)]


def test_previews_are_sorted_by_order_column(spark):
    df = spark.range(0, 100, 10).repartition(4)
    assert ops.first_rows(df, "id", 2).collect() == [(0,), (10,)]
    assert ops.last_rows(df, "id", 2).collect() == [(80,), (90,)]
    assert ops.slice_rows(df, "id", 8, 12).collect() == [(80,), (90,)]


def test_running_totals_and_row_numbers_continue_across_range_partitions(
    spark, many_ranges
):
    df = spark.range(1_000).withColumn("weight", col("id") % 7)
    ids = list(reversed(range(1_000)))
    *prefix_sums, total = accumulate((i % 7 for i in ids), initial=0)

    totals_df = ops.with_running_totals(df, [desc("id")], "weight")
    assert_same_rows(
        totals_df,
        [(i, i % 7, prefix_sum, total) for i, prefix_sum in zip(ids, prefix_sums)],
    )
    numbered_df = ops.with_places(df, ["id"], by=["weight"])
    assert_same_rows(numbered_df, [(i, i % 7, i // 7 + 1) for i in ids])


def test_frequent_values_meets_error_bounds_when_sketch_exceeds_capacity(spark):
    rng = random.Random(2)
    values = [int(rng.paretovariate(0.15)) % 10**9 for _ in range(150_000)]
    counts, support = Counter(values), 0.01
    df = table(spark, "x bigint", [(value,) for value in values]).repartition(7)

    estimates = {
        row.value: row.estimate
        for row in ops.frequent_values(df, "x", support).collect()
    }

    assert len(counts) > 20 * 16 / support
    assert {
        value for value, count in counts.items() if count >= support * len(values)
    } <= set(estimates)
    assert all(counts[value] >= support * len(values) / 2 for value in estimates)
    assert all(
        abs(estimates[value] - counts[value]) < support * len(values) / 4
        for value in estimates
    )


def test_approx_quartiles_meets_error_bound_with_skewed_partitions(spark):
    df = spark.range(0, 900_000, 1, 3).union(spark.range(900_000, 1_000_000, 1, 20))
    (row,) = ops.approx_quartiles(df, ["id"]).collect()
    assert row.value_count == 1_000_000
    assert row[2:] == pytest.approx((250_000, 500_000, 750_000), abs=501)
