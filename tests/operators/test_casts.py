"""Tests for casting string columns."""

from datetime import date, datetime

import pytest

from reelmill import operators as ops
from tests.helpers import assert_same_rows, changed_settings, to_sorted_rows, table

VALID_INPUTS = {
    "bigint": {" +12 ": 12, "-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)},
    "double": {"1": 1.0, " 3e-06": 3e-06, ".5": 0.5, "-5.": -5.0},
    "date": {" 2000-02-29 ": date(2000, 2, 29), "0001-01-01": date(1, 1, 1)},
}
INVALID_INPUTS = {
    "bigint": ["12.5", "1,500", "1e3", str(2**63), "7\n", "\t7", "٣"],
    "double": ["NaN", "Infinity", "1e999", "1d", "0x1p3", "3,52", "."],
    "date": ["2001-02-29", "2000-1-1", "2000", "0000-01-01", "2000-01-01T00:00"],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("type_name", VALID_INPUTS)
def test_cast_or_null_accepts_only_supported_formats(spark, type_name, ansi):
    expected = VALID_INPUTS[type_name] | dict.fromkeys(
        [*INVALID_INPUTS[type_name], "", None]
    )
    df = table(spark, "text string, value string", [(text, text) for text in expected])
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(ops.cast_or_null(df, {"value": type_name}).collect()) == expected


def test_lenient_cast_falls_back_to_default(spark):
    df = table(spark, "x string", [("2.5",), ("bad",), (None,)])
    assert_same_rows(ops.cast_lenient(df, "x"), [(2.5,), (0.0,), (0.0,)])


def test_strict_cast_raises_only_on_violations(spark):
    types = {"budget": "bigint", "score": "double"}
    required = ["budget"]
    rows = [(1, "5", None), (2, None, "1.5"), (3, "x", "")]
    df = table(spark, "row int, budget string, score string", rows)

    assert to_sorted_rows(ops.cast_violations(df, types, required, keep=["row"])) == [
        (2, "budget", None, "missing"),
        (3, "budget", "x", "unreadable"),
        (3, "score", "", "unreadable"),
    ]
    with pytest.raises(ops.CastError, match="unreadable budget 'x'"):
        ops.cast_strict(df, types, required)
    valid_df = ops.drop_cast_violations(df, types, required)
    assert to_sorted_rows(ops.cast_strict(valid_df, types, required)) == [(1, 5, None)]


def test_cast_dates_preserves_null_and_rejects_invalid_text(spark):
    valid_df = table(spark, "day string", [("1999-12-31",), (None,)])
    assert_same_rows(ops.cast_dates(valid_df, "day"), [(date(1999, 12, 31),), (None,)])
    with pytest.raises(ops.CastError):
        ops.cast_dates(table(spark, "day string", [("soon",)]), "day")


def test_flag_is_true_only_for_exact_match(spark):
    df = table(
        spark, "row int, flag string", enumerate(["True", "true", "yes", " True", None])
    )
    flags = [flag for _, flag in to_sorted_rows(ops.flag_to_boolean(df, "flag"))]
    assert flags == [True, False, False, False, False]


def test_epoch_to_timestamp_ignores_session_time_zone(spark):
    expected = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        10**9: datetime(2001, 9, 9, 1, 46, 40),
    }
    expected |= dict.fromkeys([10**12, -(2**63), None])
    df = table(
        spark, "seconds bigint, at bigint", [(epoch, epoch) for epoch in expected]
    )
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert dict(to_sorted_rows(ops.epoch_to_timestamp(df, "at"))) == expected
