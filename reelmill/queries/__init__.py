"""Named jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables listed in ``reelmill.sources.datasets``. Queries that
write output accept an optional target, which defaults to a scratch path in the shared directory.
"""

from reelmill.queries.metadata.cleaning import (
    adult_domain_violations,
    clean_metadata,
    metadata_cast_violations,
    read_metadata_csv,
    repair_split_rows,
    valid_metadata,
)
from reelmill.queries.metadata.profiles import (
    flag_value_counts,
    metadata_changes,
    metadata_null_profile,
)
from reelmill.queries.metadata.types import infer_column_types
from reelmill.queries.models.sketches import (
    approx_distinct_raters,
    approx_frequent_credits,
    approx_numeric_quartiles,
)
from reelmill.queries.movies.audits import (
    drop_constant_columns,
    film_identity_clusters,
    join_key_audit,
    match_films_by_title,
    stage_row_counts,
    title_id_collisions,
)
from reelmill.queries.movies.comparisons import (
    compare_money,
    compare_release_years,
    compare_runtime,
    date_conflicts,
    join_sources,
    language_value_counts,
    revenue_scatter,
    title_mismatches,
    zero_fill_report,
)
from reelmill.queries.movies.dimensions import build_credits, unnest_metadata_lists
from reelmill.queries.ratings.films import (
    compare_vote_average,
    director_ratings,
    film_rating_stats,
    orphan_ratings,
    similar_films,
    top_films_per_year,
)
from reelmill.queries.ratings.log import (
    monthly_rating_activity,
    rating_group_counts,
    rating_pivot,
    rating_pivot_discovered,
    ratings_describe,
    ratings_histogram,
    ratings_table_info,
    ratings_timestamps,
)
from reelmill.queries.streams.jobs import (
    stream_daily_ratings,
    stream_film_dedup,
    stream_rating_distribution,
    stream_ratings_load,
)
from reelmill.queries.wiki.keys import (
    films_with_key_value,
    key_drift,
    key_inventory,
    merge_synonym_keys,
    nest_alt_titles,
    synonym_conflicts,
)
from reelmill.queries.wiki.pages import (
    clean_wiki,
    dedup_first_by_imdb_id,
    prune_sparse_columns,
    read_wiki_json,
    records_to_table,
    screen_film_records,
    wiki_film_table,
    wiki_preview,
)
from reelmill.queries.wiki.values import (
    budget_strip_citations,
    date_pattern_coverage,
    duration_pattern_coverage,
    flatten_list_cells,
    money_pattern_coverage,
    money_range_spread,
    money_unmatched,
    normalize_dates,
    normalize_duration,
    normalize_money,
)

__all__ = [
    "adult_domain_violations",
    "approx_distinct_raters",
    "approx_frequent_credits",
    "approx_numeric_quartiles",
    "budget_strip_citations",
    "build_credits",
    "clean_metadata",
    "clean_wiki",
    "compare_money",
    "compare_release_years",
    "compare_runtime",
    "compare_vote_average",
    "date_conflicts",
    "date_pattern_coverage",
    "dedup_first_by_imdb_id",
    "director_ratings",
    "drop_constant_columns",
    "duration_pattern_coverage",
    "film_identity_clusters",
    "film_rating_stats",
    "films_with_key_value",
    "flag_value_counts",
    "flatten_list_cells",
    "infer_column_types",
    "join_key_audit",
    "join_sources",
    "key_drift",
    "key_inventory",
    "language_value_counts",
    "match_films_by_title",
    "merge_synonym_keys",
    "metadata_cast_violations",
    "metadata_changes",
    "metadata_null_profile",
    "money_pattern_coverage",
    "money_range_spread",
    "money_unmatched",
    "monthly_rating_activity",
    "nest_alt_titles",
    "normalize_dates",
    "normalize_duration",
    "normalize_money",
    "orphan_ratings",
    "prune_sparse_columns",
    "rating_group_counts",
    "rating_pivot",
    "rating_pivot_discovered",
    "ratings_describe",
    "ratings_histogram",
    "ratings_table_info",
    "ratings_timestamps",
    "read_metadata_csv",
    "read_wiki_json",
    "records_to_table",
    "repair_split_rows",
    "revenue_scatter",
    "screen_film_records",
    "stage_row_counts",
    "stream_daily_ratings",
    "stream_film_dedup",
    "stream_rating_distribution",
    "stream_ratings_load",
    "synonym_conflicts",
    "title_id_collisions",
    "title_mismatches",
    "top_films_per_year",
    "unnest_metadata_lists",
    "valid_metadata",
    "wiki_film_table",
    "wiki_preview",
    "zero_fill_report",
]
