"""Transform scraped wiki pages into one typed row per film.

``records`` is a DataFrame with the columns ``seq`` (the source order) and ``record``.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    sort_array,
    to_json,
    transform_values,
    when,
)

from reelmill import operators as ops
from reelmill.functions import cells, patterns
from reelmill.functions.literals import create_literal_df
from reelmill.operators.profile import is_dense
from reelmill.operators.records import RECORD_COL, has_keys, get_raw_value
from reelmill.plans import wiki_rules as rules
from reelmill.workspace import materialize

ALT_TITLES = "alt_titles"
MAX_NULL_SHARE = 0.9


def _raw_field(key: str) -> Column:
    return get_raw_value(*rules.get_key_variants(key))


def field_value(key: str) -> Column:
    """Return a standard key's decoded cell, resolved by synonym precedence, or null if missing."""
    raw = _raw_field(key)
    return cells.decode(when(cells.has_value(raw), raw))


def field_entries(key: str) -> Column:
    """Return the value of a standard key as an array."""
    return cells.decode_entries(_raw_field(key))


def field_text(key: str) -> Column:
    """Return the value of a standard key as a string, joining list entries with a space."""
    return cells.join_entries(field_entries(key))


def linked_title_id() -> Column:
    """Extract the IMDb ID from the page's link, or return null if there is none."""
    return patterns.first_match(field_text(rules.LINK_KEY), rules.TITLE_ID)


def classify_page() -> Column:
    """Label a page as ``film`` or with the first exclusion reason that applies."""
    return (
        when(~has_keys(any_of=rules.DIRECTOR_KEYS), "no_director")
        .when(~has_keys(all_of=[rules.LINK_KEY]), "no_link")
        .when(has_keys(all_of=[rules.SERIES_KEY]), "series")
        .otherwise("film")
    )


def filter_film_records(
    records: DataFrame, id_pattern: str = rules.TITLE_ID
) -> DataFrame:
    """Filter to film pages and add ``imdb_id``, without deduplicating."""
    films = ops.filter_by_keys(
        records,
        any_of=rules.DIRECTOR_KEYS,
        all_of=[rules.LINK_KEY],
        none_of=[rules.SERIES_KEY],
    )
    films_with_links = films.withColumn("imdb_id", field_text(rules.LINK_KEY))
    return ops.extract_id(films_with_links, "imdb_id", id_pattern)


def deduplicate_films(films: DataFrame, **column_exprs: Column) -> DataFrame:
    """Select ``seq``, ``imdb_id`` and ``column_exprs`` from each film's earliest page.

    Nulls are not filled from later pages. All pages without an IMDb ID count as one film.
    """
    pages = films.select("seq", "imdb_id", *column_exprs.values()).toDF(
        "seq", "imdb_id", *column_exprs
    )
    return ops.dedup_keep_first(pages, "imdb_id", "seq")


def clean_wiki(
    records: DataFrame,
    strip_budget_citations: bool = False,
    id_pattern: str = rules.TITLE_ID,
    columns: Iterable[str] = tuple(rules.FILM_COLUMNS),
    **extra_columns: Column,
) -> DataFrame:
    """Build the film table, merging synonym keys and parsing money, dates and running times.

    The schema always includes ``seq``, ``imdb_id`` and the standard ``columns``, plus any
    ``extra_columns``. Values are parsed only after deduplication.
    """
    raw_exprs = {name: _raw_field(rules.FILM_COLUMNS[name]) for name in columns}
    list_exprs = {
        name: cells.decode_entries(name)
        for name in raw_exprs
        if name in rules.LIST_COLUMNS
    }
    text_exprs = {
        name: cells.join_entries(cells.decode_entries(name))
        for name in raw_exprs
        if name not in list_exprs
    }
    films = deduplicate_films(
        filter_film_records(records, id_pattern), **raw_exprs, **extra_columns
    )
    films = films.withColumns(text_exprs)
    parsers = {
        "box_office": ops.normalize_money,
        "budget": partial(ops.normalize_money, drop_citations=strip_budget_citations),
        "release_date": ops.normalize_dates,
        "running_time": ops.normalize_duration,
    }
    for name, parse in parsers.items():
        if name in text_exprs:
            films = parse(films, name)
    return films.withColumns(list_exprs)


def nest_alt_titles(records: DataFrame) -> DataFrame:
    """Move the alternate titles out of the record into the map column ``alt_titles``."""
    return ops.nest_keys(records, rules.ALT_TITLE_KEYS, ALT_TITLES)


def alt_title_list() -> Column:
    """Convert ``alt_titles`` to an array of (``label``, ``titles``) structs, sorted by label."""
    titles = transform_values(ALT_TITLES, lambda _, value: value["entries"])
    sorted_entries = sort_array(map_entries(titles))
    return sorted_entries.cast("array<struct<label:string,titles:array<string>>>")


def standardize_records(records: DataFrame) -> DataFrame:
    """Normalize film records to use the standard keys.

    These include ``imdb_id`` and ``alt_titles``, which holds all alternate titles as a JSON string.
    """
    films = nest_alt_titles(
        ops.merge_synonym_keys(filter_film_records(records), rules.SYNONYMS)
    )
    encoded_titles = when(
        isnotnull(ALT_TITLES), cells.encode_text(to_json(alt_title_list()))
    )
    derived_fields = {
        "imdb_id": cells.encode_text(col("imdb_id")),
        ALT_TITLES: encoded_titles.otherwise(get_raw_value(ALT_TITLES)),
    }
    return ops.set_keys(films, derived_fields).select("seq", "imdb_id", RECORD_COL)


def compute_key_coverage(
    pages: DataFrame,
    max_null_share: float = MAX_NULL_SHARE,
    expected: Iterable[str] = (),
) -> DataFrame:
    """Count nulls per key (``field``) and flag the keys populated in enough films to keep.

    ``pages`` has ``record`` and ``is_kept``; only ``is_kept`` pages count as films. Keys found only
    in duplicate pages, and ``expected`` keys absent from every page, are reported as entirely null.
    """
    is_populated = (col("is_kept") & (col("cell.kind") != "null")).alias("is_filled")
    expected_key_rows = [{"field": key} for key in expected]
    non_null_counts = (
        ops.record_cells(pages)
        .select("field", is_populated)
        .union(
            create_literal_df(
                pages.sparkSession, expected_key_rows, "field string, is_filled boolean"
            )
        )
        .groupBy("field")
        .agg(count_if("is_filled").alias("filled"))
    )
    film_count = col("film_count")
    null_count = col("film_count") - col("filled")
    return non_null_counts.withColumn(
        "film_count", ops.row_count(pages.filter("is_kept")).scalar()
    ).select(
        "field",
        null_count.alias("null_count"),
        film_count,
        is_dense(null_count, film_count, max_null_share).alias("is_kept"),
    )


def collect_dense_keys(key_coverage: DataFrame) -> list[str]:
    """Collect the keys that ``compute_key_coverage`` flags as ``is_kept``, in sorted order.

    The result stays small regardless of key cardinality: if each key appears on over 10% of pages,
    there are fewer than ten times the average number of keys per page.
    """
    return sorted(row.field for row in key_coverage.filter("is_kept").collect())


def build_full_film_table(
    records: DataFrame, max_null_share: float = MAX_NULL_SHARE
) -> DataFrame:
    """Extend the ``clean_wiki`` table with ``alt_titles`` and all other keys, dropping sparse ones.

    The other keys become columns with inferred types and sanitized names. The standard columns are
    always retained, even when sparse, because downstream jobs depend on them.
    """
    standard_key_variants = [
        variant
        for key in rules.FILM_COLUMNS.values()
        for variant in rules.get_key_variants(key)
    ]
    extra_columns = {
        ALT_TITLES: alt_title_list(),
        RECORD_COL: map_filter(
            RECORD_COL, lambda key, _: ~key.isin(standard_key_variants)
        ),
    }
    films = materialize(clean_wiki(nest_alt_titles(records), **extra_columns))
    key_coverage = compute_key_coverage(
        films.select(RECORD_COL, lit(True).alias("is_kept")), max_null_share
    )
    typed_df = ops.records_to_typed_table(films, collect_dense_keys(key_coverage))
    protected_columns = [name for name in typed_df.columns if name != ALT_TITLES]
    return ops.prune_sparse_columns(typed_df, max_null_share, protect=protected_columns)
