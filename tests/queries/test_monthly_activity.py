"""Tests for computing monthly distinct user and movie counts in partitions of bounded size."""

import re

from reelmill import queries
from reelmill.operators import skew
from reelmill.queries.sql import equivalent_sql
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, write_data_dir


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "_CLUSTER_ROWS", 10, raising=False)
    ratings = [(i, i % 7, 3.0, 10_000 * i) for i in range(1_000)]
    plan = get_physical_plan(
        queries.monthly_rating_activity(
            spark, write_data_dir(tmp_path, ratings=ratings)
        )
    )
    for column in ("user_id", "movie_id"):
        assert re.search(
            rf"hashpartitioning\(rating_month#\d+, {column}#\d+L, 100\)", plan
        )
    assert "Expand" not in plan


def test_distinct_counts_deduplicate_hot_keys_and_ignore_nulls(
    spark, without_broadcast, tmp_path
):
    ratings = [(i % 50, i % 7, 3.0, 100_000 * i) for i in range(100)]
    ratings += [(1, 1, 5.0, 0), (2, 2, 1.0, None)] * 200 + [(None, None, None, 10**9)]
    data_dir = write_data_dir(tmp_path, ratings=ratings)
    expected = run_sql(equivalent_sql("monthly_rating_activity"), data_dir)
    assert_same_rows(queries.monthly_rating_activity(spark, data_dir), expected)
