"""Tests for the tables that named queries write and for reruns against the same target."""

import ast
import json

import pytest

from reelmill import operators as ops
from reelmill import queries
from reelmill.plans import dimensions
from reelmill.queries.sql import equivalent_sql
from reelmill.sources.metadata_csv import METADATA_COLUMNS
from tests.helpers import (
    assert_same_rows,
    read_rows,
    to_sorted_rows,
    run_sql,
    write_data_dir,
)


def _run_equivalent_sql(query_name, data_dir):
    return run_sql(equivalent_sql(query_name), data_dir)


def _file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_pruned_film_table_has_retained_columns_with_native_types(
    spark, odd_dir, tmp_path
):
    retained = queries.prune_sparse_columns(spark, odd_dir, f"{tmp_path}/films").filter(
        "is_kept"
    )
    films = spark.read.parquet(f"{tmp_path}/films")
    keys = ops.column_keys(films)
    types = dict(films.dtypes)
    profile = [
        (keys[name], *counts) for name, *counts in ops.null_profile(films).collect()
    ]
    assert_same_rows(profile, retained.drop("is_kept"))
    assert (types["imdb_id"], types["year"]) == ("string", "bigint")
    assert types["starring"] == "array<string>"


def test_wiki_film_table_preserves_numeric_year(spark, odd_dir):
    records = read_rows(odd_dir, "wiki_records")
    pages = {row["seq"]: json.loads(row["record_json"]) for row in records}
    films = queries.wiki_film_table(spark, odd_dir).select("seq", "year").collect()
    assert films and all(year == pages[seq].get("year") for seq, year in films)


def test_clean_metadata_reports_cast_violations(spark, odd_dir, tmp_path):
    queries.clean_metadata(spark, odd_dir, report=f"{tmp_path}/report")
    expected = _run_equivalent_sql("metadata_cast_violations", odd_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)


def test_repair_split_rows_merges_only_adjacent_rows(spark, tmp_path):
    head = {"adult": "False", "overview": "A"}
    tail = {"adult": "B", "budget": "[]", "popularity": "T"}
    rows = [
        head,
        tail,
        tail,
        head,
        {"adult": "True"},
        {},
        head,
        tail | {"title": ""},
        tail,
        head,
    ]
    data_dir = write_data_dir(
        tmp_path,
        movie_metadata=[row | {"row_no": 3**n} for n, row in enumerate(rows)][::-1],
    )
    result = queries.repair_split_rows(spark, data_dir)
    columns = ("row_no", "overview", "production_companies", "title")
    repaired = result.filter("is_repaired").select(*columns)
    assert result.columns == ["row_no", "is_repaired", *METADATA_COLUMNS]
    assert to_sorted_rows(repaired) == [(1, "A\nB", "[]", "T"), (81, "\n", None, None)]
    assert_same_rows(result, _run_equivalent_sql("repair_split_rows", data_dir))


def test_unnest_metadata_lists_matches_python_literal_eval(spark, tmp_path):
    # These names and the malformed values are synthetic test data.
    names = ["Vel's Saga, Two", "a \"b\" 'c'", "}, {'id': 9}", ""]
    names += ["\\n\n\t\x00\xa0\u200b\U000e0001é🎬"]
    entries = [{"id": -7, "name": name} for name in (*names, None, 5)] * 2
    entries += [{}, {"iso_639_1": "en", "id": None}, {"name": "x", "iso_3166_1": " GB"}]
    malformed = [
        "",
        "[{'id': 1}",
        "[{'id': 1}, 2]",
        "[{'id': 1.5}]",
        "{'id': 1}",
        "[{'id': 1}] x",
    ]
    rows = [{"genres": repr(entries), "spoken_languages": "[]"}]
    rows += [
        {"belongs_to_collection": repr(value)} for value in (entries[0], entries[:1])
    ]
    rows += [{"production_companies": text} for text in malformed]
    export = [
        row | {"row_no": n, "adult": "False", "id": str(n)}
        for n, row in enumerate(rows)
    ]
    duplicate_id_row = export[1] | {"row_no": 99, "id": "0"}
    data_dir = write_data_dir(tmp_path, movie_metadata=[*export, duplicate_id_row])

    result = queries.unnest_metadata_lists(spark, data_dir, f"{tmp_path}/out")

    def to_code_name_pair(entry):
        code = next((entry[key] for key in dimensions.CODE_KEYS if key in entry), None)
        values = (code, entry.get("name"))
        return tuple(None if value is None else str(value) for value in values)

    pairs = list(map(to_code_name_pair, ast.literal_eval(rows[0]["genres"])))
    expected = [(0, "genres", position, *pair) for position, pair in enumerate(pairs)]
    assert_same_rows(result, [*expected, (1, "belongs_to_collection", 0, *pairs[0])])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/genres").drop("pair_id"), set(pairs)
    )
    rejected = spark.read.parquet(f"{tmp_path}/out/unreadable_cells").collect()
    assert sorted(row.text for row in rejected) == sorted(
        [*malformed, repr(entries[:1])]
    )
