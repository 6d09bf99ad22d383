"""Tests for operators on semi-structured records."""

import random

import pytest

from reelmill import operators as ops
from tests.helpers import changed_settings, collect_dicts, make_records, to_sorted_rows

RULES = {"Writer": ("Written by", "Story by")}


def test_json_object_round_trip(spark):
    rng = random.Random(8)

    def random_text():
        pieces = [*' "\\[{:,n1é🎬\n', "u0022", "null", "true"]
        return "".join(rng.choices(pieces, k=rng.randrange(5)))

    def random_value():
        return rng.choice(
            [
                random_text(),
                [random_text(), random_text()],
                [],
                None,
                -(10**30),
                True,
                {random_text(): [random_text()]},
            ]
        )

    pages = [{random_text(): random_value() for _ in range(5)} for _ in range(2_000)]
    assert collect_dicts(make_records(spark, *pages)) == pages


def test_filter_by_keys_matches_exact_keys_and_ignores_values(spark):
    df = make_records(
        spark,
        {"a": None, "link": ""},
        {"b": [], "link": "x"},
        {"A": "x", "link": "x"},
        {"a": "link"},
        {"a": "x", "link": "x", "episodes": None},
        {},
    )
    filtered_df = ops.filter_by_keys(
        df, any_of=["a", "b"], all_of=["link"], none_of=["episodes"]
    )
    assert to_sorted_rows(filtered_df.select("seq")) == [(0,), (1,)]
    assert ops.filter_by_keys(df).count() == 6


def test_merge_synonym_keys_follows_precedence_and_is_idempotent(spark):
    df = make_records(
        spark,
        {"Story by": "s", "Written by": ["w"], "Writer": "t", "written by": "other"},
        {"Story by": None, "Writer": "t"},
        {"Writer": "t"},
        {},
    )
    merged_df = ops.merge_synonym_keys(df, RULES)

    expected = [
        {"Writer": ["w"], "written by": "other"},
        {"Writer": None},
        {"Writer": "t"},
        {},
    ]
    assert (
        collect_dicts(merged_df)
        == collect_dicts(ops.merge_synonym_keys(merged_df, RULES))
        == expected
    )


def test_synonym_conflicts_counts_only_differing_non_null_values_as_lost(spark):
    df = make_records(
        spark,
        {"Written by": "a", "Story by": ["a"], "Writer": None},
        {"Written by": None, "Story by": "b"},
    )
    assert to_sorted_rows(ops.synonym_conflicts(df, RULES)) == [
        ("Writer", "Written by", "Story by", 2, 1),
        ("Writer", "Written by", "Writer", 1, 0),
    ]


def test_nest_keys_moves_keys_to_separate_column(spark):
    df = make_records(
        spark, {"French": None, "Polish": ["x"], "title": "t"}, {"french": "f"}
    )
    nested_df = ops.nest_keys(df, ["French", "Polish"], "alt")
    assert collect_dicts(nested_df) == [{"title": "t"}, {"french": "f"}]
    moved_entries = {"French": ("null", None), "Polish": ("list", ["x"])}
    assert dict(nested_df.select("seq", "alt").collect()) == {0: moved_entries, 1: None}


def test_key_inventory_distinguishes_value_types(spark):
    df = make_records(
        spark, {}, {"k": "[1]"}, {"k": []}, {"k": 10**25}, {"k": None, "K": "1"}
    )
    assert to_sorted_rows(ops.key_inventory(df)) == [
        ("K", 1, 1, 0, 0, 0, 4),
        ("k", 4, 1, 1, 1, 1, 1),
    ]


def test_colliding_keys_get_unique_column_names(spark):
    keys = ["Box office", "Box Office", "box_office_2", "SEQ", "Réal. `A`", "名", ""]
    wide_df = ops.records_to_table(make_records(spark, {key: key for key in keys}))

    columns = ops.column_keys(wide_df)
    assert len({name.lower() for name in wide_df.columns}) == len(keys) + 1
    assert columns["real_a"] == "Réal. `A`"
    assert (
        ops.flatten_list_cells(wide_df, columns).drop("seq").first().asDict() == columns
    )


def test_records_to_table_raises_when_keys_exceed_pivot_limit(spark):
    df = make_records(spark, {"a": "1", "b": "2", "c": "3"})
    with changed_settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        with pytest.raises(ValueError, match="over 2 distinct values"):
            ops.records_to_table(df)
