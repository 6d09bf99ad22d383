"""Tests for row filters and column operators, focusing on nulls and special characters in names."""

from datetime import date

import pytest

from reelmill import operators as ops
from tests.helpers import make_records, to_sorted_rows, table


def _kept(df):
    return [row[0] for row in to_sorted_rows(df.select(df.columns[0]))]


def test_single_column_filters(spark):
    df = table(
        spark, "row int, `a.b` string", enumerate(["False", "false", "", None, "True"])
    )
    assert _kept(ops.filter_equals(df, "a.b", "False")) == [0]
    assert _kept(ops.domain_violations(df, "a.b", ["True", "False"])) == [1, 2, 3]
    assert _kept(ops.filter_present(df, "a.b")) == [0, 1, 2, 4]
    assert _kept(ops.filter_missing(df, "a.b")) == [3]
    assert _kept(ops.filter_missing(df, "a.b", blank=True)) == [2, 3]
    assert _kept(ops.unmatched_rows(df, "a.b", ["^F", "x"])) == [2, 4]


def test_range_is_half_open(spark):
    df = table(spark, "row int, x double", enumerate([1.0, 2.0, 3.0, None]))
    assert _kept(ops.filter_range(df, "x", 3)) == [0, 1]
    assert _kept(ops.filter_range(df, "x", 3, lower=2)) == [1]


def test_non_string_cells(spark):
    df = make_records(spark, {"x": "[1]"}, {"x": []}, {"x": 3}, {"x": None}, {})
    assert _kept(ops.non_string_cells(ops.records_to_table(df), "x")) == [1, 2]


def test_nulls_count_as_mismatches(spark):
    rows = [(0, "x", "x"), (1, "x", "X"), (2, "x", None), (3, None, None)]
    df = table(spark, "row int, a string, b string", rows)
    assert _kept(ops.column_mismatches(df, "a", "b")) == [1, 2, 3]


def test_date_conflicts_use_exclusive_bounds_and_ignore_nulls(spark):
    after, before, new, old = (date(year, 1, 1) for year in (1996, 1965, 2000, 1960))
    rows = [
        (0, new, old),
        (1, after, old),
        (2, new, before),
        (3, None, old),
        (4, new, None),
    ]
    df = table(spark, "row int, a date, b date", rows)
    assert _kept(ops.date_conflicts(df, "a", after, "b", before)) == [0]
    assert _kept(ops.drop_date_conflicts(df, "a", after, "b", before)) == [1, 2, 3, 4]


def test_dots_and_backticks_in_column_names_are_literal(spark):
    df = table(spark, "`a.b` int, `c``d` int, e int", [(1, None, None)])
    assert ops.select_columns(df, ["c`d", "a.b"]).columns == ["c`d", "a.b"]
    assert ops.drop_columns(df, ["a.b"]).columns == ["c`d", "e"]
    assert ops.rename_columns(df, {"a.b": "e", "e": "a.b"}).columns == [
        "e",
        "c`d",
        "a.b",
    ]
    assert ops.prefix_columns(df, "x_", ["e"]).columns == ["a.b", "c`d", "x_e"]
    assert to_sorted_rows(ops.fill_nulls(df, ["a.b", "c`d"])) == [(1, 0, None)]


@pytest.mark.parametrize(
    "operator", [ops.select_columns, ops.drop_columns, ops.fill_nulls]
)
def test_column_name_case_mismatch_raises(spark, operator):
    with pytest.raises(ValueError, match="Budget"):
        operator(table(spark, "budget int", []), ["Budget"])


def test_only_zeros_are_filled(spark):
    rows = [(0, 0, 7), (1, 5, 7), (2, None, 7), (3, 0, None)]
    filled_df = ops.fill_zero_from(
        table(spark, "row int, a int, b int", rows), "a", "b"
    )
    assert to_sorted_rows(filled_df) == [(0, 7), (1, 5), (2, None), (3, None)]
