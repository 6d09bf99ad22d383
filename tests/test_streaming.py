"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import json
import os
from datetime import date, timedelta

import pytest

from reelmill import queries
from reelmill.queries.sql import equivalent_sql
from reelmill.sources import ratings_csv
from reelmill.sources.datasets import SCHEMAS
from reelmill.streaming import films, ratings
from reelmill.streaming.runner import catch_up
from tests.helpers import (
    add_file,
    assert_same_rows,
    changed_settings,
    to_sorted_rows,
    run_sql,
    table,
    write_data_dir,
)
from tests.odd_data import generate_edge_case_tables

DAY = 86_400


def _replay_with_crashes(spark, base_dir, table_name, batches, start_query):
    """Run and replay each batch, simulating a crash between sink write and checkpoint commit."""
    commits_dir = base_dir / "checkpoint" / "commits"
    for batch in batches:
        add_file(base_dir, table_name, batch)
        catch_up(spark, str(base_dir), table_name, start_query, str(base_dir))
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
        target = catch_up(spark, str(base_dir), table_name, start_query, str(base_dir))
    return target


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.stream_ratings_load, "rating_lines"),
        (queries.stream_rating_distribution, "ratings"),
        (queries.stream_film_dedup, "wiki_records"),
        (queries.stream_daily_ratings, "rating_batches"),
    ],
)
def test_rerun_ingests_new_files(spark, tmp_path, query, name):
    tables = generate_edge_case_tables()
    input_dir = tmp_path / "growing"
    target = f"{tmp_path}/job"
    add_file(input_dir, "movie_metadata", tables["movie_metadata"])
    add_file(input_dir, name, tables[name][1::2])
    query(spark, str(input_dir), target)
    late_file = add_file(input_dir, name, tables[name][::2])
    os.utime(late_file, (DAY, DAY))

    expected = run_sql(
        equivalent_sql(query.__name__), write_data_dir(tmp_path, **tables)
    )
    assert_same_rows(query(spark, str(input_dir), target), expected)


def test_micro_batches_are_bounded_without_data_loss(spark, tmp_path):
    for line_id in range(5):
        add_file(tmp_path, "rating_lines", [(line_id, "a.csv", "1,2,3.0,4")])
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        with changed_settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
            loaded = queries.stream_ratings_load(spark, str(tmp_path), str(tmp_path))
    assert to_sorted_rows(loaded) == [(line_id, 1, 2, 3.0, 4) for line_id in range(5)]
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 5


def test_small_stream_limits_state_partitions_without_changing_session_conf(
    spark, tmp_path
):
    def start_query(stream, target):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
        return ratings.start_rating_counts(stream, target)

    add_file(tmp_path, "ratings", [(1, 1, 4.0, 0)])
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        catch_up(spark, str(tmp_path), "ratings", start_query, str(tmp_path))
    partitions = list(tmp_path.glob("checkpoint/state/0/[0-9]*"))
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_lines_are_loaded_exactly_once(spark, tmp_path):
    texts = [ratings_csv.HEADER, "1,2,3.0,4", "bad", "1,2,3.0,4"]
    lines = [(line_id, "a.csv", text) for line_id, text in enumerate(texts)]
    batches = [lines[:3], lines[3:]]
    target = _replay_with_crashes(
        spark, tmp_path, "rating_lines", batches, ratings.start_line_load
    )

    stored = ratings.read_line_load(
        spark, table(spark, SCHEMAS["rating_lines"], []).schema, target
    )
    valid = ratings_csv.select_valid_ratings(stored, "line_id")
    assert to_sorted_rows(valid) == [(1, 1, 2, 3.0, 4), (3, 1, 2, 3.0, 4)]
    assert to_sorted_rows(ratings_csv.select_rejected_lines(stored)) == [lines[2]]


def test_ratings_are_counted_exactly_once(spark, tmp_path):
    batches = [
        [(1, 1, 5.0, 9), (1, 2, 5.0, 9), (None, 1, 5.0, 9)],
        [(1, 1, 5.0, 0), (1, 9, 5.0, 0)],
    ]
    target = _replay_with_crashes(
        spark, tmp_path, "ratings", batches, ratings.start_rating_counts
    )

    counts = ratings.read_rating_counts(spark.range(1, 4).toDF("kaggle_id"), target)
    assert to_sorted_rows(counts.select("kaggle_id", "rating_5_0")) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_film_dedup_keeps_lowest_seq_when_it_arrives_late(spark, tmp_path):
    def make_page(seq, link, **fields):
        return seq, json.dumps({"Director": None, "imdb_link": link, **fields})

    batches = [
        [
            make_page(5, "tt0000001", url="u", title="late"),
            make_page(6, None, title="no id"),
        ],
        [make_page(2, "tt0000001", title="early"), make_page(7, "none")],
    ]
    target = _replay_with_crashes(
        spark, tmp_path, "wiki_records", batches, films.start_film_dedup
    )

    expected = [(2, "tt0000001", None, "early", 2), (6, None, None, "no id", 2)]
    assert to_sorted_rows(films.read_films(spark, target)) == expected


def test_daily_totals_deduplicate_up_to_late_data_cutoff(spark, tmp_path):
    def make_rating(delivery_day, user_id, rating, rated_epoch):
        return (
            date(1970, 1, 1) + timedelta(delivery_day),
            user_id,
            1,
            rating,
            rated_epoch,
        )

    batches = [
        [make_rating(0, 1, 4.0, -1)],
        [make_rating(10, 1, 2.0, 10 * DAY)] * 2 + [make_rating(10, 9, 1.0, 500 * DAY)],
        [make_rating(17, 2, 1.0, 18 * DAY - 1)],
        [make_rating(17, 3, 3.0, 17 * DAY), make_rating(17, 9, 1.0, 10 * DAY - 1)],
        [make_rating(17, 1, 2.0, 10 * DAY), make_rating(17, 4, 5.0, 10 * DAY)],
    ]
    start_query = ratings.start_daily_totals
    target = _replay_with_crashes(
        spark, tmp_path, "rating_batches", batches, start_query
    )

    expected = [
        (date(1969, 12, 31), 1, 4.0),
        (date(1970, 1, 11), 2, 3.5),
        (date(1970, 1, 18), 2, 2.0),
    ]
    assert_same_rows(ratings.read_daily_totals(spark, target), expected)
