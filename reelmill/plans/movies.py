"""Join wiki films to metadata and reconcile their overlapping columns."""

from datetime import date

from pyspark.sql import DataFrame

from reelmill import operators as ops
from reelmill.operators import Preference

# The metadata is the more reliable source. Fall back to the wiki only where it is 0 ("unknown").
PREFERENCES = (
    Preference("title_kaggle", over="title_wiki"),
    Preference("runtime", over="running_time", fill_zeros=True),
    Preference("budget_kaggle", over="budget_wiki", fill_zeros=True),
    Preference("revenue", over="box_office", fill_zeros=True),
    Preference("release_date_kaggle", over="release_date_wiki"),
    Preference("original_language", over="languages"),
    Preference("production_companies_kaggle", over="production_companies_wiki"),
)

# A recent film's page matched to a very old film is a remake linking to the original.
DATE_CONFLICT = {
    "late": "release_date_wiki",
    "after": date(1996, 1, 1),
    "early": "release_date_kaggle",
    "before": date(1965, 1, 1),
}

# The columns of the movies table, in order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

_SUFFIXES = ("_wiki", "_kaggle")

# Maps the reconciled columns to their names in the movies table.
FINAL_NAMES = {"id": "kaggle_id", "url": "wikipedia_url"} | {
    rule.keep: rule.keep.removesuffix(_SUFFIXES[1]) for rule in PREFERENCES
}


def join_sources(wiki: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join each wiki film to every metadata row with the same ``imdb_id``."""
    metadata_with_id = ops.filter_present(metadata, "imdb_id")
    return ops.join_with_suffixes(wiki, metadata_with_id, "imdb_id", _SUFFIXES)


def reconcile_columns(matches: DataFrame) -> DataFrame:
    """Resolve the overlapping columns present by source precedence, and apply the final names."""
    rules = [rule for rule in PREFERENCES if rule.over in matches.columns]
    return ops.reconcile_sources(matches, rules).withColumnsRenamed(FINAL_NAMES)


def movies(
    wiki: DataFrame, metadata: DataFrame, drop_date_conflicts: bool = False
) -> DataFrame:
    """Build the movies table, one row per match, from ``clean_wiki`` and ``clean_metadata``."""
    matches = join_sources(wiki, metadata)
    if drop_date_conflicts:
        matches = ops.drop_date_conflicts(matches, **DATE_CONFLICT)
    return ops.select_columns(reconcile_columns(matches), MOVIE_COLUMNS)
