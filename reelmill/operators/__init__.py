"""Generic DataFrame transformations configured by column names and rules, with no film logic.

The DataFrame is always the first argument, so operators chain with ``DataFrame.transform``.
"""

from reelmill.operators.aggregates import (
    frequencies,
    group_count,
    pivot_counts,
    row_count,
    value_counts,
)
from reelmill.operators.casts import (
    CastError,
    cast_dates,
    cast_lenient,
    cast_or_null,
    cast_strict,
    cast_violations,
    drop_cast_violations,
    epoch_to_timestamp,
    flag_to_boolean,
)
from reelmill.operators.columns import (
    drop_columns,
    fill_nulls,
    fill_zero_from,
    prefix_columns,
    rename_columns,
    select_columns,
)
from reelmill.operators.components import connected_components
from reelmill.operators.dedup import (
    dedup_keep_first,
    dedup_keep_last,
    keep_greatest,
    mark_duplicates,
)
from reelmill.operators.distributions import (
    compare_dates,
    compare_numeric,
    describe_numeric,
    describe_scores,
    histogram,
)
from reelmill.operators.filters import (
    column_mismatches,
    date_conflicts,
    domain_violations,
    drop_date_conflicts,
    filter_equals,
    filter_missing,
    filter_present,
    filter_range,
    non_string_cells,
    unmatched_rows,
)
from reelmill.operators.fuzzy import edit_distance_join
from reelmill.operators.inference import key_types, records_to_typed_table, text_types
from reelmill.operators.joins import (
    Preference,
    join_with_suffixes,
    left_join_counts,
    reconcile_sources,
)
from reelmill.operators.merge import add_counts, settle_changes, upsert
from reelmill.operators.normalize import (
    collapse_ranges,
    extract_groups,
    extract_id,
    flatten_list_cells,
    normalize_dates,
    normalize_duration,
    normalize_money,
    strip_citations,
)
from reelmill.operators.ordering import (
    first_rows,
    last_rows,
    slice_rows,
    top_per_group,
    with_places,
    with_running_totals,
)
from reelmill.operators.profile import (
    constant_columns,
    drop_constant_columns,
    null_profile,
    pattern_coverage,
    prune_sparse_columns,
    table_info,
    text_profile,
)
from reelmill.operators.records import (
    column_keys,
    filter_by_keys,
    key_inventory,
    merge_synonym_keys,
    nest_keys,
    parse_records,
    record_cells,
    records_to_table,
    set_keys,
    synonym_conflicts,
)
from reelmill.operators.sketches import (
    approx_quartiles,
    combine_distinct_sketches,
    distinct_sketches,
    frequent_values,
)
from reelmill.operators.skew import skew_join

__all__ = [
    "CastError",
    "Preference",
    "add_counts",
    "approx_quartiles",
    "cast_dates",
    "cast_lenient",
    "cast_or_null",
    "cast_strict",
    "cast_violations",
    "collapse_ranges",
    "column_keys",
    "column_mismatches",
    "combine_distinct_sketches",
    "compare_dates",
    "compare_numeric",
    "connected_components",
    "constant_columns",
    "date_conflicts",
    "dedup_keep_first",
    "dedup_keep_last",
    "describe_numeric",
    "describe_scores",
    "distinct_sketches",
    "domain_violations",
    "drop_cast_violations",
    "drop_columns",
    "drop_constant_columns",
    "drop_date_conflicts",
    "edit_distance_join",
    "epoch_to_timestamp",
    "extract_groups",
    "extract_id",
    "fill_nulls",
    "fill_zero_from",
    "filter_by_keys",
    "filter_equals",
    "filter_missing",
    "filter_present",
    "filter_range",
    "first_rows",
    "flag_to_boolean",
    "flatten_list_cells",
    "frequencies",
    "frequent_values",
    "group_count",
    "histogram",
    "join_with_suffixes",
    "keep_greatest",
    "key_inventory",
    "key_types",
    "last_rows",
    "left_join_counts",
    "mark_duplicates",
    "merge_synonym_keys",
    "nest_keys",
    "non_string_cells",
    "normalize_dates",
    "normalize_duration",
    "normalize_money",
    "null_profile",
    "parse_records",
    "pattern_coverage",
    "pivot_counts",
    "prefix_columns",
    "prune_sparse_columns",
    "reconcile_sources",
    "record_cells",
    "records_to_table",
    "records_to_typed_table",
    "rename_columns",
    "row_count",
    "select_columns",
    "set_keys",
    "settle_changes",
    "skew_join",
    "slice_rows",
    "strip_citations",
    "synonym_conflicts",
    "table_info",
    "text_profile",
    "text_types",
    "top_per_group",
    "unmatched_rows",
    "upsert",
    "value_counts",
    "with_places",
    "with_running_totals",
]
