"""Tests for joins, deduplication and merges, including skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from reelmill import operators as ops
from reelmill.operators.sizing import repartition_if_needed
from reelmill.operators.skew import Salting
from tests.helpers import (
    assert_same_rows,
    changed_settings,
    get_physical_plan,
    to_sorted_rows,
    table,
)


def _make_skewed_rows(spark):
    """Build a DataFrame where a third of the rows share one key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    return spark.range(0, 30_000, 1, 22).select(key.alias("key"))


def _make_lookup(spark):
    return spark.range(20_000).select(col("id").cast("int").alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcast, how):
    skewed_df = _make_skewed_rows(spark)
    lookup_df = _make_lookup(spark)
    joined_df = ops.skew_join(skewed_df, lookup_df, "key", how)
    assert "_slice" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_salting_distributes_hot_keys_across_partitions(spark, without_broadcast):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = ops.skew_join(
            _make_skewed_rows(spark), _make_lookup(spark), "key", "left"
        )
        max_partition_rows = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_rows < 30_000 / 4


def test_key_exceeding_average_partition_size_is_salted_at_high_partition_count(
    spark, without_broadcast
):
    df = spark.range(0, 400_000, 1, 8).selectExpr("if(id % 10000 = 0, -1, id) AS key")
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        salting = Salting.of(df, "key")
    salted_keys_df = salting.scatter(df).filter("key = -1 OR _slice > 0").distinct()
    assert to_sorted_rows(salted_keys_df) == [(-1, salt) for salt in range(8)]


def test_uniform_keys_are_not_salted(spark, without_broadcast):
    assert "_slice" not in get_physical_plan(
        ops.skew_join(_make_lookup(spark).drop("id"), _make_lookup(spark), "key")
    )


def test_repartitions_only_when_input_has_too_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    with changed_settings(spark, {"spark.sql.files.openCostInBytes": "100"}):
        for num_files in {1, cores}:
            spark.range(0, 9_000, 1, num_files).write.parquet(f"{tmp_path}/{num_files}")
            df = repartition_if_needed(spark.read.parquet(f"{tmp_path}/{num_files}"))
            assert ("Exchange" in get_physical_plan(df)) == (num_files < cores)


def test_join_with_suffixes(spark):
    left_df = table(
        spark, "id int, Title string, x int", [(1, "l", 5), (None, "n", 6), (2, "m", 7)]
    )
    right_df = table(spark, "title string, id int", [("a", 1), ("b", 1), ("c", None)])

    joined_df = ops.join_with_suffixes(left_df, right_df, "id", ("_l", "_r"))
    assert joined_df.columns == ["id", "Title_l", "x", "title_r"]
    assert to_sorted_rows(joined_df) == [(1, "l", 5, "a"), (1, "l", 5, "b")]

    null_safe_df = ops.join_with_suffixes(
        left_df, right_df, "id", ("_l", "_r"), null_safe=True
    )
    assert to_sorted_rows(null_safe_df) == [
        *to_sorted_rows(joined_df),
        (None, "n", 6, "c"),
    ]


def test_left_join_counts_zero_fills_only_count_columns(spark):
    films_df = table(
        spark, "budget int, id int", [(None, 1), (3, 1), (4, 2), (5, None)]
    )
    counts_df = table(
        spark, "film int, a bigint, b bigint", [(1, 9, None), (8, 1, 1), (None, 2, 2)]
    )
    expected = [(None, 1, 9, 0), (3, 1, 9, 0), (4, 2, 0, 0), (5, None, 0, 0)]
    assert_same_rows(ops.left_join_counts(films_df, counts_df, "id", "film"), expected)


def test_reconcile_sources(spark):
    df = table(spark, "a int, b int, c int, d int", [(0, 1, 0, 2)])
    rules = [
        ops.Preference("a", over="b"),
        ops.Preference("c", over="d", fill_zeros=True),
    ]
    assert ops.reconcile_sources(df, rules).first().asDict() == {"a": 0, "c": 2}


def test_deduplication_preserves_nulls_in_retained_row(spark, without_broadcast):
    rows = [("late", 1, 9), (None, 1, 2), ("x", None, 5), ("y", None, 4)]
    df = table(spark, "value string, key int, seq int", rows).repartition(3)

    assert_same_rows(ops.dedup_keep_first(df, "key", "seq"), [rows[1], rows[3]])
    assert_same_rows(ops.dedup_keep_last(df, "key", "seq"), [rows[0], rows[2]])
    duplicate_info = [(2, 2, False), (2, 2, True), (4, 2, False), (4, 2, True)]
    assert_same_rows(
        ops.mark_duplicates(df, "key", "seq"),
        [a + b for a, b in zip(rows, duplicate_info)],
    )


def test_upsert(spark):
    target_df = table(spark, "id int, value string", [(1, "a"), (2, "b"), (3, "c")])
    changes = [(2, None, None), (3, "x", True), (4, "d", False), (5, "x", True)]
    merged_df = ops.upsert(
        target_df,
        table(spark, "id int, value string, gone boolean", changes),
        "id",
        col("gone"),
    )
    assert to_sorted_rows(merged_df) == [
        (1, "a", "kept"),
        (2, None, "updated"),
        (4, "d", "inserted"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_changes_replace_target_rows_only_if_ranked_higher(spark, broadcast_limit):
    schema = "id int, value int, at int"
    target_df = table(spark, schema, [(1, 1, 5), (2, 1, 5), (3, 1, None), (4, 1, 5)])
    changes = [(1, 9, 4), (1, 9, None), (2, 2, 5), (3, 0, -1), (5, 1, None)]
    changes_df = table(spark, schema, changes * 2)
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        merged = to_sorted_rows(
            ops.settle_changes(target_df, changes_df, ["id"], ["at", "value"])
        )
    assert merged == [(1, 1, 5), (2, 2, 5), (3, 0, -1), (5, 1, None)]
