"""Entity resolution for pages and ids where the title id alone does not identify the film."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    format_string,
    lit,
    lower,
    nullif,
    nvl,
    sequence,
    struct,
    substring,
    trim,
    year,
)

from reelmill import operators as ops
from reelmill.functions import patterns
from reelmill.plans import wiki
from reelmill.plans import wiki_rules as rules
from reelmill.plans.metadata import clean_metadata, film_id
from reelmill.workspace import materialize

MAX_TITLE_EDITS = 2
MAX_YEAR_GAP = 1

# A trailing parenthetical, as in "Heat (1995 film)".
_TITLE_SUFFIX = r" *\([^()]*\)\z"


def _normalize_title(title: Column) -> Column:
    normalized = lower(patterns.replace_all(trim(title), _TITLE_SUFFIX, ""))
    return nullif(normalized, lit(""))


def _unlinked_pages(records: DataFrame) -> DataFrame:
    pages = ops.filter_by_keys(
        records, any_of=rules.DIRECTOR_KEYS, none_of=[rules.SERIES_KEY]
    )
    parsed_pages = pages.select(
        "seq",
        wiki.linked_title_id().alias("imdb_id"),
        _normalize_title(wiki.field_text("title")).alias("page_title"),
        wiki.field_text("year").try_cast("int").cast("bigint").alias("page_year"),
    )
    return ops.filter_missing(parsed_pages, "imdb_id").drop("imdb_id")


def _title_match_candidates(raw_metadata: DataFrame) -> DataFrame:
    films = clean_metadata(raw_metadata).select(
        "row_no",
        "imdb_id",
        _normalize_title(col("title")).alias("title"),
        year("release_date").cast("bigint").alias("year"),
    )
    return ops.dedup_keep_first(
        ops.filter_present(films, "year"), ["title", "year"], "row_no"
    )


def match_by_title(records: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Fuzzy-match each film page without a title id to the closest metadata row, if any.

    Titles may differ by two edits and years by one. Candidates are ranked by edit distance, then
    year difference, then row order. Each distinct title and year pair is matched only once.
    """
    page_key = ["page_title", "page_year"]
    pages = materialize(_unlinked_pages(records))
    page_year = col("page_year")
    years = explode(sequence(page_year - MAX_YEAR_GAP, page_year + MAX_YEAR_GAP))
    keys = pages.select(*page_key).dropna().distinct().withColumn("year", years)
    films = _title_match_candidates(raw_metadata)

    pairs = ops.edit_distance_join(
        keys, films, ("page_title", "title"), MAX_TITLE_EDITS, ["year"]
    )
    sort_key = struct("distance", F.abs(col("year") - page_year), "row_no")
    best_matches = ops.dedup_keep_first(
        pairs.withColumn("merit", sort_key), page_key, "merit"
    )
    matched = ops.skew_join(pages, best_matches, page_key, "left")
    return matched.select("seq", "row_no", "imdb_id", "distance")


def _build_id_edges(records: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Return edges from each numeric title id (``node``) to its page URL or film id (``tie``)."""
    url = nullif(wiki.field_text("url"), lit(""))
    page_edges = records.select(wiki.linked_title_id(), concat(lit("url "), url))
    valid_imdb_id = patterns.first_match(
        col("imdb_id"), patterns.anchor_pattern(rules.TITLE_ID)
    )
    metadata_edges = raw_metadata.select(valid_imdb_id, concat(lit("id "), film_id()))
    edges = (
        page_edges.union(metadata_edges).toDF("imdb_id", "tie").dropna(subset="imdb_id")
    )
    return edges.select(substring("imdb_id", 3, 7).cast("bigint").alias("node"), "tie")


def build_identity_clusters(records: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """Cluster title ids that are transitively connected by a shared film id or page URL.

    Returns each ``imdb_id`` with its ``cluster_id`` (the lowest id in the cluster) and
    ``cluster_size``.
    """
    all_edges = materialize(_build_id_edges(records, raw_metadata))
    edges = ops.filter_present(all_edges, "tie")
    # Link each id to the minimum id with the same ``tie`` to avoid generating all pairs.
    bounds = edges.groupBy("tie").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    shared = bounds.filter(col("lowest") < col("highest"))
    labels = ops.connected_components(
        ops.skew_join(edges, shared, "tie").select("node", "lowest")
    )
    labelled_nodes = all_edges.select("node").distinct().join(labels, "node", "left")
    return labelled_nodes.select(
        format_string("tt%07d", "node").alias("imdb_id"),
        format_string("tt%07d", nvl("component", "node")).alias("cluster_id"),
        nvl("size", lit(1)).alias("cluster_size"),
    )
