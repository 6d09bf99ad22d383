"""Shared readers that load query inputs from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession

from reelmill import operators as ops
from reelmill.operators.sizing import repartition_if_needed
from reelmill.plans import metadata, movies, wiki
from reelmill.sources.datasets import read_dataset


def wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped pages as ``seq`` and ``record`` columns."""
    return ops.parse_records(
        repartition_if_needed(read_dataset(spark, data_dir, "wiki_records")),
        "record_json",
    )


def read_raw_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata export with its values as raw strings."""
    return read_dataset(spark, data_dir, "movie_metadata")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings log."""
    return read_dataset(spark, data_dir, "ratings")


def rating_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental rating batches with their delivery day."""
    return read_dataset(spark, data_dir, "rating_batches")


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per wiki film."""
    return wiki.clean_wiki(wiki_records(spark, data_dir))


def read_typed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered and typed metadata rows."""
    return metadata.clean_metadata(read_raw_metadata(spark, data_dir))


def read_film_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw metadata with ``kaggle_id``, a cheap source for detecting skewed join keys."""
    return read_raw_metadata(spark, data_dir).withColumn(
        "kaggle_id", metadata.film_id()
    )


def read_catalogue(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return each ``kaggle_id`` with the requested typed metadata columns."""
    return metadata.build_catalogue(read_raw_metadata(spark, data_dir), *columns)


def read_joined_sources(
    spark: SparkSession, data_dir: str, *film_columns: str, **extra_columns: Column
) -> DataFrame:
    """Join the requested wiki film columns to all matching metadata rows, without reconciling."""
    wiki_films = wiki.clean_wiki(
        wiki_records(spark, data_dir), columns=film_columns, **extra_columns
    )
    return movies.join_sources(wiki_films, read_typed_metadata(spark, data_dir))


def read_reconciled_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies table, reconciled from both sources."""
    return movies.movies(films(spark, data_dir), read_typed_metadata(spark, data_dir))
