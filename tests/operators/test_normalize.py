"""Tests for parsing free text into monetary amounts, dates and durations in minutes."""

from datetime import date

import pytest

from reelmill import operators as ops
from tests.helpers import changed_settings, make_records, to_sorted_rows, table


def _apply(spark, operator, texts, *args, **options):
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(operator(df, "text", *args, out="result", **options).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"], autouse=True)
def either_sql_mode(request, spark):
    with changed_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_normalize_money(spark):
    cases = {
        "$12.5 million": 12_500_000,
        "$\u00a012.5\u2009MILLION": 12_500_000,
        "$1.5 billion": 1_500_000_000,
        "A$3 millon": 3_000_000,
        "$4,500,000 (home)": 4_500_000,
        "$10–20 million": 20_000_000,
        "$10-$20 million": 20_000_000,
        "$5 million (re-release)": 5_000_000,
        "$5 million\n(1990–91)": 5_000_000,
        "$1,234,567 million": 1_234,
        "$1.234": 1.234,
    }
    unparseable = [
        "$5 million (1990–91)",
        "$5 million\r(1990–91)",
        "$1.234.567",
        "$1,234 million",
    ]
    unparseable += [
        "$500",
        "$5000000",
        "£5 million",
        "$20[1] million",
        "$٣ million",
        "",
        None,
    ]
    expected = cases | dict.fromkeys(unparseable)
    assert _apply(spark, ops.normalize_money, expected) == expected


def test_citations_are_stripped_after_collapsing_ranges(spark):
    expected = {"$20[1] million": 20e6, "$[2] 4,000": 4_000, "$5 million-[1]ish": None}
    assert _apply(spark, ops.normalize_money, expected, drop_citations=True) == expected


def test_collapse_ranges_and_strip_citations(spark):
    ranges = {"US$1–2 million\n$3-4": "US$2 million\n$4", "no-dollar": "no-dollar"}
    assert _apply(spark, ops.collapse_ranges, ranges) == ranges
    citations = {"a[1]\u00a0b[22]": "ab", "[[1]2]": "[2]", "[a]": "[a]"}
    assert _apply(spark, ops.strip_citations, citations) == citations


def test_normalize_dates(spark):
    expected = {
        "July 11, 1990": date(1990, 7, 11),
        "July\u00a011,\u00a01990": date(1990, 7, 11),
        "1990/07/11": date(1990, 7, 11),
        "1990,07,11": date(1990, 7, 11),
        "11 July 1990": date(1990, 7, 1),
        "July 4, 1990": date(1990, 1, 1),
        "1990-07-04": date(1990, 1, 1),
        "july 11, 1990": date(1990, 1, 1),
        "December 20, 1991 June 21, 1992": date(1991, 12, 20),
    } | dict.fromkeys(
        ["February 30, 1990 (1991)", "1990-13-11", "0000", "TBA", "", None]
    )
    assert _apply(spark, ops.normalize_dates, expected) == expected


def test_normalize_duration(spark):
    expected = dict.fromkeys(
        ["102 minutes", "102\u00a0min", "1 hour 42 minutes", "1h 42m"], 102
    )
    expected |= {
        "2 hours": 120,
        "1 hour, 30 minutes": 60,
        "1.5 hours": 300,
        "95–100 minutes": 100,
    }
    expected |= {"90 Minutes": 0, "unknown": 0, "": 0, None: None}
    assert _apply(spark, ops.normalize_duration, expected) == expected


def test_normalize_money_finds_amount_at_end_of_long_text(spark):
    text = "word " * 200_000 + "$1" + ",000" * 3
    assert _apply(spark, ops.normalize_money, [text]) == {text: 1e9}


def test_extract_id(spark):
    expected = {"/tt12345678/tt7654321": "tt1234567", "tt123456": None, None: None}
    assert _apply(spark, ops.extract_id, expected, r"tt\d{7}") == expected


def test_extract_groups(spark):
    df = table(spark, "text string", [("3X4 5x6",), ("3x",), ("none",)])
    groups_df = ops.extract_groups(
        df, "text", r"(\d)x(\d*)", ["a", "b"], ignore_case=True
    )
    assert to_sorted_rows(groups_df) == [
        ("3X4 5x6", "3", "4"),
        ("3x", "3", None),
        ("none", None, None),
    ]


def test_list_cells_and_array_columns_are_flattened(spark):
    values = [["$7", "million"], [], '["a"]', None]
    wide_df = ops.records_to_table(
        make_records(spark, *({"x": value} for value in values))
    )
    flattened_df = ops.flatten_list_cells(wide_df, "x")
    assert to_sorted_rows(flattened_df) == [
        (0, "$7 million"),
        (1, ""),
        (2, '["a"]'),
        (3, None),
    ]

    array_df = table(spark, "x array<string>", [(["$7", "million"],)])
    assert to_sorted_rows(ops.normalize_money(array_df, "x")) == [(7e6,)]
