"""Streaming jobs that each read one table as a file source.

Each call processes all available files and returns the output table. ``target`` is the directory
for that table and its checkpoint; a later call with the same target reads only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.queries import inputs
from reelmill.sources.datasets import SCHEMAS
from reelmill.sources.ratings_csv import select_valid_ratings
from reelmill.streaming import films, ratings
from reelmill.streaming.runner import catch_up
from reelmill.workspace import scratch_path


def stream_ratings_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest streamed rating lines exactly once, storing rejected lines alongside valid ones.

    The job is stopped after its first micro-batch, and resumes from its checkpoint.
    """
    output_dir = target or scratch_path(spark, "ratings")
    run_job = partial(
        catch_up, spark, data_dir, "rating_lines", ratings.start_line_load, output_dir
    )
    run_job(stop_after=1)
    schema = StructType.fromDDL(SCHEMAS["rating_lines"])
    return select_valid_ratings(
        ratings.read_line_load(spark, schema, run_job()), "line_id"
    )


def stream_rating_distribution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each catalogue film's half-star counts from the ratings stream."""
    output_dir = target or scratch_path(spark, "counts")
    job = catch_up(spark, data_dir, "ratings", ratings.start_rating_counts, output_dir)
    return ratings.read_rating_counts(
        inputs.read_catalogue(spark, data_dir, "title"), job
    )


def stream_film_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Filter and deduplicate streamed pages, keeping the earliest regardless of arrival order."""
    output_dir = target or scratch_path(spark, "films")
    job = catch_up(spark, data_dir, "wiki_records", films.start_film_dedup, output_dir)
    return films.read_films(spark, job)


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate streamed ratings by event date, dropping redelivered and late rows."""
    output_dir = target or scratch_path(spark, "days")
    job = catch_up(
        spark, data_dir, "rating_batches", ratings.start_daily_totals, output_dir
    )
    return ratings.read_daily_totals(spark, job)
