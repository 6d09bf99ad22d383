"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from reelmill import queries, workspace
from reelmill.plans.ratings import movies_with_ratings
from reelmill.queries import inputs
from tests.helpers import get_physical_plan


def test_main_job_parses_json_once_without_python_udfs(
    spark, sample_dir, without_broadcast
):
    movies = inputs.read_reconciled_movies(spark, sample_dir)
    plan = get_physical_plan(
        movies_with_ratings(movies, inputs.ratings(spark, sample_dir))
    )
    assert plan.count("from_json(MapType") == 1
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange") == 4
    assert not re.search("Python|Arrow|Cartesian|Broadcast", plan)


def test_compare_runtime_prunes_columns_and_pushes_down_filter(spark, sample_dir):
    plan = get_physical_plan(queries.compare_runtime(spark, sample_dir))
    assert "ReadSchema: struct<adult:string,imdb_id:string,runtime:string>" in plan
    assert "EqualTo(adult,False)" in plan
    assert "Box office" not in plan


def test_rating_pivot_shuffles_once_after_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(queries.rating_pivot(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert plan.index("partial_sum") > plan.index("Exchange")
    assert "rated_epoch" not in plan


def test_partial_deduplication_and_top_n_run_before_shuffle(spark, sample_dir):
    dedup_plan = get_physical_plan(queries.clean_wiki(spark, sample_dir))
    assert dedup_plan.index("partial_min_by") > dedup_plan.index("Exchange")
    assert dedup_plan.count("partial_min_by") == 1
    top_n_plan = get_physical_plan(queries.top_films_per_year(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", top_n_plan)


def test_materialize_truncates_lineage_using_shared_folder(spark):
    df = workspace.materialize(spark.range(5))
    shared_dir = workspace.get_shared_folder(spark).removeprefix("file:")
    assert df.count() == 5
    assert all(shared_dir in path for path in df.inputFiles())


def test_materialize_and_release_preserves_rows_and_session_state(spark):
    original_conf = spark.conf.getAll
    df = workspace.materialize_and_release(spark.range(50).repartition(3))
    assert df.count() == 50 and df.sparkSession is spark
    assert (
        spark.conf.getAll == original_conf
        and spark.catalog.listTables(pattern="step_*") == []
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "runs_in_one_process", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
