"""End-to-end ETL tests using three small, hand-written files of synthetic data."""

import csv
import json
from dataclasses import asdict, replace
from datetime import datetime
from itertools import islice

import pytest

from reelmill import cli
from reelmill.operators import CastError
from reelmill.plans.etl import EtlOptions, SourcePaths, run_etl
from reelmill.sources.metadata_csv import METADATA_COLUMNS
from tests.helpers import changed_settings, to_sorted_rows

PAGES = [
    {
        "Directed by": "Ana Ek",
        "imdb_link": "tt0000001",
        "Budget": "$20[1] million",
        "Length": "2h",
    },
    {"Director": "Later page", "imdb_link": "/tt0000001/", "Box office": "$9 million"},
    {
        "Director": ["Bo Li"],
        "imdb_link": "/tt0000002/",
        "Released": "2004",
        "Box office": "$1,000",
    },
    {"Director": "A series", "imdb_link": "/tt0000003/", "No. of episodes": None},
]
EXPORT_COLUMNS = (
    "adult",
    "id",
    "imdb_id",
    "budget",
    "revenue",
    "runtime",
    "release_date",
)
EXPORT = [
    ("False", "1", "tt0000001", "0", "0", "0", "1999-01-01"),
    ("False", "2", "tt0000002", "500", "0", "", "1953-08-05"),
    ("False", "3", "tt0000003", "unknown", "7", "30", ""),
    ("True", "x", "tt0000001", "bad", "1", "1", "bad"),
]
RATINGS = "userId,movieId,rating,timestamp\n1,1,4.0,60\n2,1,3.75,60\n,2,4.0,60\n1,9,1.0,\nbad\n"


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "pages.json").write_text(json.dumps(PAGES))
    with open(tmp_path / "export.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, ["homepage", *reversed(METADATA_COLUMNS)])
        writer.writeheader()
        writer.writerows(dict(zip(EXPORT_COLUMNS, row)) for row in EXPORT)
    (tmp_path / "log.csv").write_text(RATINGS)
    return SourcePaths(
        *(f"{tmp_path}/{name}" for name in ("pages.json", "export.csv", "log.csv"))
    )


def test_run_etl_applies_options(spark, paths, tmp_path):
    options = EtlOptions(
        strip_budget_citations=True,
        drop_date_conflicts=True,
        rating_scale=None,
        rating_timestamps=True,
    )
    run_etl(spark, paths, f"{tmp_path}/out", options)

    (film,) = spark.read.parquet(f"{tmp_path}/out/movies_with_ratings").collect()
    assert (film.director, film.budget, film.revenue) == (["Ana Ek"], 20e6, None)
    assert (film.rating_1_0, film.rating_3_75, film.rating_4_0) == (0, 1, 1)
    times = to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/ratings").select("rated_at").distinct()
    )
    assert times == [(None,), (datetime(1970, 1, 1, 0, 1),)]


def test_each_raw_input_is_read_once(spark, paths, tmp_path):
    def get_recent_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        latest = (
            executions.apply(executions.size() - n - 1)
            for n in range(executions.size())
        )
        return [execution.physicalPlanDescription() for execution in islice(latest, 50)]

    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        run_etl(spark, paths, f"{tmp_path}/out").collect()
    plans = get_recent_plans()
    assert [
        sum(path in plan for plan in plans) for path in (paths.wiki, paths.ratings)
    ] == [1, 1]


def test_custom_id_pattern_does_not_truncate_long_imdb_ids(spark, paths, tmp_path):
    pages = [PAGES[0] | {"imdb_link": "tt00000019"}, *PAGES[1:]]
    (tmp_path / "pages.json").write_text(json.dumps(pages))
    sources = [f"--{name}={path}" for name, path in asdict(paths).items()]
    assert (
        cli.main(
            ["etl", *sources, f"--target={tmp_path}/out", "--id-pattern=tt[0-9]{7,}"]
        )
        == 0
    )
    films = spark.read.parquet(f"{tmp_path}/out/movies")
    assert films.filter("kaggle_id = 1").first().director == ["Later page"]


def test_invalid_input_fails_before_any_write(spark, paths, tmp_path):
    target = tmp_path / "out"
    (tmp_path / "nothing").mkdir()
    with pytest.raises(FileNotFoundError, match="no ratings files at .*absent"):
        run_etl(spark, replace(paths, ratings=f"{tmp_path}/absent*.csv"), str(target))
    with pytest.raises(FileNotFoundError, match="no wiki files"):
        run_etl(spark, replace(paths, wiki=f"{tmp_path}/nothing"), str(target))
    with pytest.raises(CastError, match="'unknown'"):
        run_etl(spark, paths, str(target), EtlOptions(strict=True))
    assert not target.exists()


def test_cli_runs_etl(spark, paths, tmp_path, capsys):
    sources = [f"--{name}={path}" for name, path in asdict(paths).items()]
    command = ["etl", *sources, f"--target={tmp_path}/out"]

    assert cli.main([*command, "--strict"]) == 1
    assert "strict conversion failed" in capsys.readouterr().err
    assert cli.main([*command, "--drop-date-conflicts"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/movies").count() == 1


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "ratings_histogram" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "ratings_histogram", sample_dir, f"--output={tmp_path}/bins"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/bins").count() == 10
