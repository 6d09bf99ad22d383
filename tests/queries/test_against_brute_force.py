"""Check exact queries that have no SQL equivalent against Python reference implementations."""

import json
import re
from collections import Counter

from pyspark.sql.functions import isnotnull

from reelmill import queries
from reelmill.plans import wiki_rules
from reelmill.queries.sql import equivalent_sql
from tests import brute_force
from tests.helpers import assert_same_rows, decode_json_cell, read_rows, run_sql


def _read_pages(data_dir):
    rows = read_rows(data_dir, "wiki_records")
    return {row["seq"]: json.loads(row["record_json"]) for row in rows}


def _run_equivalent_sql(name, data_dir):
    return run_sql(equivalent_sql(name), data_dir)


def test_read_metadata_csv(spark, data_dir):
    expected = [
        (file["file_id"], *fields)
        for file in read_rows(data_dir, "metadata_files")
        for fields in brute_force.parse_csv_records(file["file_text"])
    ]
    assert_same_rows(queries.read_metadata_csv(spark, data_dir), expected)


def test_read_wiki_json_reports_malformed_files(spark, data_dir, tmp_path):
    queries.read_wiki_json(spark, data_dir, report=f"{tmp_path}/report")
    expected = [
        (file["file_id"], file["file_name"])
        for file in read_rows(data_dir, "wiki_files")
        if brute_force.parse_json_records(file["file_text"]) is None
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)


def test_records_to_table_stores_every_value(spark, data_dir, tmp_path):
    pages = _read_pages(data_dir)
    column_stats = queries.records_to_table(
        spark, data_dir, f"{tmp_path}/wide"
    ).collect()

    keys = {key for page in pages.values() for key in page}
    non_null_counts = Counter(
        k for page in pages.values() for k, value in page.items() if value is not None
    )
    assert_same_rows(
        [(row.field, row.filled, row.missing) for row in column_stats],
        [
            (key, non_null_counts[key], len(pages) - non_null_counts[key])
            for key in keys
        ],
    )
    key_by_column = {row.column_name: row.field for row in column_stats}
    assert len({name.lower() for name in [*key_by_column, "seq"]}) == len(keys) + 1

    for row in spark.read.parquet(f"{tmp_path}/wide").collect():
        page = pages.pop(row.seq)
        assert {
            key: decode_json_cell(row[name])
            for name, key in key_by_column.items()
            if row[name]
        } == {key: value for key, value in page.items() if value is not None}
    assert not pages


def test_wiki_film_table_adds_columns_for_non_sparse_keys(spark, data_dir):
    pages = _read_pages(data_dir)
    base_table = _run_equivalent_sql("clean_wiki", data_dir)
    films = [pages[seq] for seq in base_table["seq"].to_pylist()]
    known_keys = {
        variant
        for key in wiki_rules.FILM_COLUMNS.values()
        for variant in wiki_rules.get_key_variants(key)
    }
    alt_title_keys = set(wiki_rules.ALT_TITLE_KEYS)
    non_null_counts = Counter(
        key.lower().replace(" ", "_")
        for film in films
        for key, value in film.items()
        if value is not None and key not in known_keys | alt_title_keys
    )
    non_null_counts["alt_titles"] = sum(
        bool(alt_title_keys & set(film)) for film in films
    )

    films_df = queries.wiki_film_table(spark, data_dir)

    assert_same_rows(films_df.select(base_table.column_names), base_table)
    extra_columns = set(films_df.columns) - set(base_table.column_names)
    assert extra_columns == {
        name for name, count in non_null_counts.items() if 10 * count > len(films)
    }
    for name in extra_columns:
        assert films_df.filter(isnotnull(name)).count() == non_null_counts[name]


def test_match_films_by_title(spark, data_dir):
    rows = [
        (brute_force.normalize_title(row["title"]), row["release_date"].year, row)
        for row in _run_equivalent_sql("clean_metadata", data_dir).to_pylist()
        if row["release_date"]
    ]
    expected = []
    for seq, page in _read_pages(data_dir).items():
        is_film = {"Director", "Directed by"} & set(
            page
        ) and "No. of episodes" not in page
        if not is_film or re.search("tt[0-9]{7}", page.get("imdb_link") or ""):
            continue
        title, year = brute_force.normalize_title(page.get("title")), page.get("year")
        candidates = [
            (
                brute_force.levenshtein(title, other_title),
                abs(year - other_year),
                row["row_no"],
                row["imdb_id"],
            )
            for other_title, other_year, row in rows
            if title
            and other_title
            and year is not None
            and abs(year - other_year) <= 1
        ]
        matches = (candidate for candidate in candidates if candidate[0] <= 2)
        distance, _, row_no, imdb_id = min(matches, default=(None,) * 4)
        expected.append((seq, row_no, imdb_id, distance))

    assert_same_rows(queries.match_films_by_title(spark, data_dir), expected)


def test_rating_pivot_discovered(spark, data_dir):
    groups = _run_equivalent_sql("rating_group_counts", data_dir).to_pylist()
    counts = {(row["movie_id"], row["rating"]): row["rating_count"] for row in groups}
    values = sorted({rating for _, rating in counts})

    pivot_df = queries.rating_pivot_discovered(spark, data_dir)

    labels = [str(value).replace(".", "_").replace("-", "minus_") for value in values]
    assert pivot_df.columns == ["movie_id", *(f"rating_{label}" for label in labels)]
    film_ids = {film_id for film_id, _ in counts}
    assert_same_rows(
        pivot_df, [(f, *(counts.get((f, value)) for value in values)) for f in film_ids]
    )
