"""Fast approximate profiling of very large inputs, with small, known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, nullif, trim

from reelmill import operators as ops
from reelmill.plans import metadata, wiki
from reelmill.queries import inputs
from reelmill.queries.outputs import write_and_read_back
from reelmill.sinks import ParquetFolder
from reelmill.sources.datasets import read_dataset
from reelmill.workspace import scratch_path


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric measure in the ratings log and the metadata."""
    measures = [
        name
        for name, dtype in metadata.COLUMN_TYPES.items()
        if dtype != "date" and name != "id"
    ]
    rating_quartiles = ops.approx_quartiles(
        inputs.ratings(spark, data_dir), ["rating", "rated_epoch"]
    )
    return rating_quartiles.union(
        ops.approx_quartiles(inputs.read_typed_metadata(spark, data_dir), measures)
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct raters per film from stored sketches of the ratings log and batches."""
    store = ParquetFolder(target or scratch_path(spark, "rater_sketches"))
    stored_sketches = []
    for name in ("ratings", "rating_batches"):
        sketches = ops.distinct_sketches(
            read_dataset(spark, data_dir, name), "movie_id", "user_id"
        )
        stored_sketches.append(write_and_read_back(sketches, store.table(name), name))
    return ops.combine_distinct_sketches(stored_sketches, "movie_id", "rater_estimate")


def approx_frequent_credits(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate which cast names make up at least ``min_share`` of all cast mentions."""
    cast_member = explode(wiki.field_entries("Starring")).alias("entry")
    mentions = inputs.wiki_records(spark, data_dir).select(cast_member)
    names = mentions.select(nullif(trim("entry"), lit("")).alias("name"))
    frequent_names = ops.frequent_values(names, "name", min_share)
    return frequent_names.select("value", "estimate").toDF("name", "mention_estimate")
