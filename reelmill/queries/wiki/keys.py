"""Queries that profile wiki record keys and apply the synonym and alternate-title rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    explode,
    lit,
    map_keys,
    size,
    try_divide,
    when,
)

from reelmill import operators as ops
from reelmill.functions import cells
from reelmill.operators.records import get_raw_value
from reelmill.plans import wiki
from reelmill.plans.wiki_rules import SYNONYMS
from reelmill.queries import inputs
from reelmill.sources.datasets import read_dataset
from reelmill.workspace import materialize


def key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the string, list, number and null values of each key."""
    return ops.key_inventory(inputs.wiki_records(spark, data_dir))


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift (added or missing keys) in a new delivery, to help maintain the rules."""
    new_record = explode(cells.parse_record_array(col("file_text")))
    old_df = inputs.wiki_records(spark, data_dir).select(
        "record", lit("old").alias("side")
    )
    new_df = read_dataset(spark, data_dir, "wiki_files").select(new_record, lit("new"))
    # Append a null key to every record, so that its count is the total record count per side.
    keys = explode(array_append(map_keys("record"), None)).alias("field")
    sides = ("old", "new")
    counts = materialize(
        old_df.union(new_df)
        .select("side", keys)
        .groupBy("field")
        .agg(*(count_if(col("side") == side).alias(f"{side}_count") for side in sides))
    )
    totals = ops.filter_missing(counts, "field")
    shares = {
        f"{side}_share": try_divide(
            f"{side}_count", totals.select(f"{side}_count").scalar()
        )
        for side in sides
    }
    status = (
        when(col("old_count") == 0, "added")
        .when(col("new_count") == 0, "gone")
        .otherwise("both")
    )
    return ops.filter_present(counts, "field").withColumns({**shares, "status": status})


def films_with_key_value(
    spark: SparkSession, data_dir: str, key: str = "Arabic"
) -> DataFrame:
    """Return the film records that have a value for ``key``, to help interpret rare keys."""
    films = wiki.filter_film_records(inputs.wiki_records(spark, data_dir)).select(
        "seq",
        wiki.field_text("url").alias("url"),
        wiki.field_text("title").alias("title"),
        cells.decode_entries(get_raw_value(key)).alias("entries"),
    )
    return ops.filter_present(films, "entries")


def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge synonymous keys by precedence, and list each record's remaining keys and values."""
    merged = ops.merge_synonym_keys(inputs.wiki_records(spark, data_dir), SYNONYMS)
    return ops.record_cells(merged).select("seq", "field", "cell.entries")


def synonym_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values discarded when synonymous keys are merged by precedence."""
    return ops.synonym_conflicts(inputs.wiki_records(spark, data_dir), SYNONYMS)


def nest_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each record's alternate titles into one nested field."""
    return wiki.nest_alt_titles(inputs.wiki_records(spark, data_dir)).select(
        "seq",
        wiki.alt_title_list().alias("alt_titles"),
        size("record").alias("other_keys"),
    )
