"""Queries for each stage of the pipeline from raw wiki pages to the film table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    sort_array,
    try_element_at,
)

from reelmill import operators as ops
from reelmill import sinks
from reelmill.functions.literals import nested_literal
from reelmill.plans import wiki
from reelmill.queries import inputs
from reelmill.queries.outputs import Target, write_and_read_back, resolve_table
from reelmill.sources import delivery, json_records
from reelmill.sources.datasets import read_dataset
from reelmill.workspace import materialize, scratch_path


def read_wiki_json(
    spark: SparkSession, data_dir: str, report: Target = None
) -> DataFrame:
    """Parse the delivered JSON files into one row per file, record and key.

    Files that are not a valid JSON array of objects produce no rows and are listed in ``report``.
    """
    files = read_dataset(spark, data_dir, "wiki_files")
    scan = json_records.scan_json(
        spark, delivery.unpack_files(files, scratch_path(spark, "wiki"))
    )
    scan = materialize(scan).withColumn(
        "file_id", delivery.unpacked_file_id(col("file_path"))
    )

    unreadable = files.join(
        json_records.unreadable_files(scan, "file_id"), "file_id", "left_semi"
    )
    sinks.set_aside(
        unreadable.select("file_id", "file_name"),
        resolve_table(spark, report, "unreadable_files"),
    )
    cells = ops.record_cells(json_records.explode_json_records(scan, "file_id"))
    return cells.select("file_id", "seq.position", "field", "cell.kind", "cell.entries")


def wiki_preview(
    spark: SparkSession, data_dir: str, size: int = 5, middle: int = 3600
) -> DataFrame:
    """Return the first records, the last records and a middle slice, by source order."""
    records = read_dataset(spark, data_dir, "wiki_records")
    seq_df = records.select("seq")
    total = ops.row_count(seq_df).scalar()
    sections = {
        "first": (ops.first_rows(seq_df, "seq", size), lit(0)),
        "middle": (ops.slice_rows(seq_df, "seq", middle, middle + size), lit(middle)),
        "last": (ops.last_rows(seq_df, "seq", size), greatest(total - size, lit(0))),
    }
    indexed_sections = (
        df.agg(sort_array(collect_list("seq")).alias("chosen"))
        .select(posexplode("chosen").alias("step", "seq"))
        .select(
            lit(name).alias("section"), (offset + col("step")).alias("position"), "seq"
        )
        for name, (df, offset) in sections.items()
    )
    # Rank only the seq column, then join back to fetch the JSON for these 3 * size rows.
    preview_keys = broadcast(reduce(DataFrame.unionByName, indexed_sections))
    return records.join(preview_keys, "seq").select(
        "section", "position", "seq", "record_json"
    )


def records_to_table(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Write the records with one column per key, and return null and non-null counts per column."""
    table = write_and_read_back(
        ops.records_to_table(inputs.wiki_records(spark, data_dir)), target, "pages"
    )
    key_by_column = ops.column_keys(table)
    field = try_element_at(
        nested_literal(key_by_column, "map<string,string>"), "column_name"
    )
    column_stats = ops.table_info(table).select(
        field.alias("field"),
        "column_name",
        col("non_null_count").alias("filled"),
        col("null_count").alias("missing"),
    )
    return ops.filter_present(column_stats, "field")


def screen_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as a film, or label it with its rejection reason."""
    return inputs.wiki_records(spark, data_dir).select(
        "seq",
        wiki.field_text("title").alias("title"),
        F.size("record").alias("key_count"),
        wiki.classify_page().alias("verdict"),
    )


def dedup_first_by_imdb_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the first film record for each IMDb ID as retained, and the rest as duplicates."""
    ids = wiki.filter_film_records(inputs.wiki_records(spark, data_dir)).select(
        "seq", "imdb_id"
    )
    return ops.mark_duplicates(materialize(ids), "imdb_id", "seq")


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Count nulls per column, and write the film table without columns at least 90% null."""
    pages = materialize(wiki.standardize_records(inputs.wiki_records(spark, data_dir)))
    marked = ops.mark_duplicates(pages, "imdb_id", "seq")
    coverage = materialize(wiki.compute_key_coverage(marked, expected=["imdb_id"]))
    deduplicated = ops.dedup_keep_first(pages, "imdb_id", "seq").select("record")
    films = ops.records_to_typed_table(deduplicated, wiki.collect_dense_keys(coverage))
    if films.columns:
        sinks.replace_table(films, resolve_table(spark, target, "films"))
    return coverage


def clean_wiki(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Return one typed row per film, with synonyms merged and money, dates and durations parsed.

    ``full`` adds the alternate titles as one nested field, plus all other non-sparse keys.
    """
    return wiki_film_table(spark, data_dir) if full else inputs.films(spark, data_dir)


def wiki_film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full film table: ``clean_wiki`` plus every other column under 90% null."""
    return wiki.build_full_film_table(inputs.wiki_records(spark, data_dir))
