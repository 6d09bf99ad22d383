"""Audit the wiki-to-metadata join for matches, dropped rows and fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from reelmill import operators as ops
from reelmill import sinks
from reelmill.functions import patterns
from reelmill.functions.literals import create_literal_df
from reelmill.plans import identity, metadata, movies, wiki, wiki_rules
from reelmill.queries import inputs
from reelmill.queries.outputs import Target, resolve_table
from reelmill.sources.metadata_csv import METADATA_COLUMNS
from reelmill.workspace import materialize


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filter, deduplication and join stage, in one pass."""
    wiki_df = inputs.wiki_records(spark, data_dir).select(
        lit(True), wiki.classify_page() == "film", wiki.linked_title_id()
    )
    metadata_df = inputs.read_raw_metadata(spark, data_dir).select(
        lit(False), metadata.passes_metadata_filter(), "imdb_id"
    )
    combined_df = wiki_df.union(metadata_df).toDF("is_page", "is_kept", "imdb_id")
    is_page = col("is_page")
    passes_filter = col("is_kept")
    counts_by_id = combined_df.groupBy("imdb_id").agg(
        count_if(is_page).alias("pages"),
        count_if(is_page & passes_filter).alias("film_pages"),
        count_if(~is_page).alias("rows"),
        count_if(~is_page & passes_filter).alias("kept_rows"),
    )
    is_film = col("film_pages") > 0
    is_match = is_film & isnotnull("imdb_id") & (col("kept_rows") > 0)
    stage_counts = {
        "wiki_raw": F.sum("pages"),
        "wiki_screened": F.sum("film_pages"),
        "wiki_deduplicated": count_if(is_film),
        "metadata_raw": F.sum("rows"),
        "metadata_kept": F.sum("kept_rows"),
        "matched_rows": F.sum(when(is_match, col("kept_rows"))),
        "matched_films": count_if(is_match),
    }
    totals = counts_by_id.agg(
        *(zeroifnull(count).alias(stage) for stage, count in stage_counts.items())
    )
    return totals.unpivot([], None, "stage", "row_count")


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IMDb IDs that appear in only one source or are duplicated in the metadata."""
    wiki_keys = wiki.filter_film_records(inputs.wiki_records(spark, data_dir)).select(
        "imdb_id", "seq"
    )
    filtered_metadata = metadata.filter_metadata(
        inputs.read_raw_metadata(spark, data_dir)
    )
    metadata_keys = filtered_metadata.select(
        "imdb_id", "row_no", metadata.film_id().alias("kaggle_id")
    )
    join_keys = ops.filter_present(
        wiki_keys.unionByName(metadata_keys, allowMissingColumns=True), "imdb_id"
    )
    wiki_count = F.count("seq")
    metadata_count = F.count("row_no")
    problem = (
        when(metadata_count == 0, "wiki_only")
        .when(wiki_count == 0, "metadata_only")
        .when(metadata_count > 1, "fan_out")
    )
    audit_df = join_keys.groupBy("imdb_id").agg(
        problem.alias("problem"),
        wiki_count.alias("wiki_count"),
        metadata_count.alias("metadata_count"),
        count_distinct("kaggle_id").alias("kaggle_id_count"),
    )
    return ops.filter_present(audit_df, "problem")


def drop_constant_columns(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Report which columns are constant across matched rows, and write the rows without them."""
    wiki_exprs = {key: wiki.field_value(key) for key in ("url", "Starring", "Language")}
    films = wiki.deduplicate_films(
        wiki.filter_film_records(inputs.wiki_records(spark, data_dir)), **wiki_exprs
    )
    filtered_metadata = metadata.filter_metadata(
        inputs.read_raw_metadata(spark, data_dir)
    )
    metadata_df = ops.flag_to_boolean(filtered_metadata, "video", metadata.TRUE)
    matches = materialize(
        movies.join_sources(films, metadata_df).select(*METADATA_COLUMNS, *wiki_exprs)
    )
    pruned_df = ops.drop_constant_columns(matches)
    if pruned_df.columns:
        sinks.replace_table(pruned_df, resolve_table(spark, target, "matches"))
    constant_columns = set(matches.columns) - set(pruned_df.columns)
    report_rows = [
        {"column_name": name, "is_constant": name in constant_columns}
        for name in matches.columns
    ]
    return create_literal_df(
        spark, report_rows, "column_name string, is_constant boolean"
    )


def match_films_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match film pages without an IMDb ID to the metadata by title and year."""
    records = inputs.wiki_records(spark, data_dir)
    return identity.match_by_title(records, inputs.read_raw_metadata(spark, data_dir))


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IMDb IDs that are transitively connected by shared film IDs or page URLs."""
    records = inputs.wiki_records(spark, data_dir)
    return identity.build_identity_clusters(
        records, inputs.read_raw_metadata(spark, data_dir)
    )


def title_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report films that are merged, dropped or mismatched by truncating IMDb IDs to seven digits.

    To run the pipeline on untruncated IDs, pass ``WHOLE_TITLE_ID`` as its ``id_pattern``.
    """
    pages = wiki.filter_film_records(
        inputs.wiki_records(spark, data_dir), wiki_rules.WHOLE_TITLE_ID
    )
    pages_by_id = ops.filter_present(pages, "imdb_id").groupBy(
        col("imdb_id").alias("whole_id")
    )
    films = pages_by_id.agg(
        F.count("*").alias("record_count"),
        F.min("seq").alias("seq"),
        min_by(wiki.field_text("title"), "seq").alias("title"),
    )
    short_id = patterns.first_match(col("whole_id"), wiki_rules.TITLE_ID)
    films = materialize(films.withColumn("short_id", short_id))
    short_id_groups = films.groupBy("short_id").agg(
        F.min("seq").alias("kept_seq"), F.max("whole_id").alias("longest")
    )
    affected_films = ops.skew_join(
        films, materialize(short_id_groups.filter("longest != short_id")), "short_id"
    )

    metadata_counts = materialize(
        ops.frequencies(inputs.read_typed_metadata(spark, data_dir), "imdb_id")
    )
    for id_format in ("short", "whole"):
        match_counts = metadata_counts.toDF("imdb_id", f"{id_format}_matches")
        affected_films = ops.left_join_counts(
            affected_films, match_counts, f"{id_format}_id", "imdb_id", films
        )
    is_dropped = (col("seq") > col("kept_seq")).alias("is_lost")
    film_columns = ("whole_id", "short_id", "record_count", "seq", "title")
    return affected_films.select(
        *film_columns, is_dropped, "short_matches", "whole_matches"
    )
