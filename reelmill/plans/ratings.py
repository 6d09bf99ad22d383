"""Aggregate the ratings log to one row per film and join it to the movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from reelmill import operators as ops
from reelmill.workspace import materialize

HALF_STARS = tuple(step / 2 for step in range(1, 11))

# Deduplication key and ordering: keep the latest rating, breaking ties by the highest value.
RATING_KEY = ("user_id", "movie_id")
RATING_RECENCY = ("rated_epoch", "rating")


def rating_pivot(
    ratings: DataFrame, scale: tuple[float, ...] | None = HALF_STARS
) -> DataFrame:
    """Pivot each film's rating counts into ``rating_<value>`` columns, not counting null users.

    With ``scale=None`` the pivot values are inferred from the data. Cells with no ratings are null.
    """
    counts = ops.pivot_counts(ratings, "movie_id", "rating", scale, counted="user_id")
    return ops.prefix_columns(counts, "rating_", counts.columns[1:])


def count_half_star_ratings(ratings: DataFrame) -> DataFrame:
    """Pivot half-star ratings that have a user id, filling nulls with 0 so results are additive."""
    counts = rating_pivot(
        ratings.filter(isnotnull("user_id") & col("rating").isin(*HALF_STARS))
    )
    return ops.fill_nulls(counts, counts.columns[1:])


def aggregate_rating_totals(ratings: DataFrame) -> DataFrame:
    """Return ``rating_count`` and ``rating_sum`` for each rated film, keyed by ``kaggle_id``."""
    return (
        ratings.dropna(subset=["movie_id", "rating"])
        .groupBy(col("movie_id").alias("kaggle_id"))
        .agg(count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))
    )


def movies_with_ratings(
    movies: DataFrame,
    ratings: DataFrame,
    scale: tuple[float, ...] | None = HALF_STARS,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each movie to its count for each rating value, defaulting to 0.

    Ratings are aggregated per film before the join. If ``movies`` is not materialized, pass the
    metadata's ``kaggle_id`` column as ``key_source`` to avoid computing ``movies`` twice.
    """
    counts = rating_pivot(ratings, scale)
    return ops.left_join_counts(movies, counts, "kaggle_id", "movie_id", key_source)


def assign_chunk_numbers(lines: DataFrame, chunk_size: int) -> DataFrame:
    """Split each file's lines into chunks and assign a global ``chunk_no`` in first-line order."""
    indexed = ops.with_places(lines, ["line_id"], by=["file_name"])
    chunked = materialize(
        indexed.withColumn("part", expr(f"(place - 1) div {chunk_size}"))
    )
    starts = chunked.groupBy("file_name", "part").agg(
        F.min("line_id").alias("first_line")
    )
    chunk_numbers = ops.with_places(starts, ["first_line"]).withColumnRenamed(
        "place", "chunk_no"
    )
    numbered = ops.skew_join(chunked, materialize(chunk_numbers), ["file_name", "part"])
    return numbered.select(*lines.columns, "chunk_no")
