"""Queries that combine the ratings log with film data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    trim,
    when,
    year,
    zeroifnull,
)

from reelmill import operators as ops
from reelmill.plans import metadata, wiki
from reelmill.plans.ratings import aggregate_rating_totals
from reelmill.queries import inputs
from reelmill.workspace import materialize


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated films that are missing from the movies table, with the reason for each."""
    pages = wiki.filter_film_records(inputs.wiki_records(spark, data_dir))
    wiki_ids = pages.select("imdb_id", lit(True).alias("has_page")).distinct()
    metadata_df = ops.filter_present(inputs.read_film_ids(spark, data_dir), "kaggle_id")
    passes_filter = metadata.passes_metadata_filter()
    reason = (
        when(bool_or(passes_filter & isnotnull("has_page")), "matched")
        .when(bool_or(passes_filter), "no_wiki_film")
        .otherwise("screened_out")
    )
    match_status_df = materialize(
        ops.skew_join(metadata_df, wiki_ids, "imdb_id", "left")
        .groupBy(col("kaggle_id").alias("movie_id"))
        .agg(reason.alias("reason"))
    )
    # Filter out matched films before aggregating, so distinct users are counted only for orphans.
    ratings = ops.filter_present(inputs.ratings(spark, data_dir), "movie_id")
    return (
        ops.skew_join(ratings, match_status_df, "movie_id", "left")
        .fillna({"reason": "no_metadata"})
        .filter(col("reason") != "matched")
        .groupBy("movie_id", "reason")
        .agg(
            count("*").alias("row_count"), count_distinct("user_id").alias("user_count")
        )
    )


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics and the metadata vote average for each catalogue film."""
    ratings = ops.filter_present(inputs.ratings(spark, data_dir), "movie_id")
    stats = ops.describe_scores(ratings, "rating", by=["movie_id"])
    films = inputs.read_catalogue(spark, data_dir, "title", "vote_average")
    return films.join(stats, col("kaggle_id") == col("movie_id"), "left").select(
        "kaggle_id",
        "title",
        "vote_average",
        zeroifnull("value_count").alias("rating_count"),
        *(col(name).alias(f"{name}_rating") for name in ("mean", "median", "stddev")),
    )


def _rated_catalogue(
    spark: SparkSession, data_dir: str, min_ratings: int, *columns: str
) -> DataFrame:
    totals = aggregate_rating_totals(inputs.ratings(spark, data_dir))
    films = inputs.read_catalogue(spark, data_dir, *columns).join(totals, "kaggle_id")
    mean_rating = col("rating_sum") / col("rating_count")
    return films.filter(col("rating_count") >= min_ratings).withColumn(
        "mean_rating", mean_rating
    )


def top_films_per_year(
    spark: SparkSession, data_dir: str, top_n: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Rank the top-rated films per release year, among those with at least ``min_ratings``."""
    rated_films = _rated_catalogue(
        spark, data_dir, min_ratings, "title", "release_date"
    )
    films = ops.filter_present(rated_films, "release_date")
    films_with_year = films.withColumn("release_year", year("release_date"))
    order_by = [desc("mean_rating"), desc("rating_count"), "kaggle_id"]
    top_films = ops.top_per_group(films_with_year, "release_year", order_by, top_n)
    return top_films.select(
        "release_year", "place", "kaggle_id", "title", "rating_count", "mean_rating"
    )


def compare_vote_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of each film's mean rating vs. its metadata vote average.

    The mean rating is doubled so both use a 10-point scale. Weak correlation indicates that film
    IDs in the ratings log do not correspond to those in the metadata.
    """
    films = ops.filter_present(
        _rated_catalogue(spark, data_dir, 1, "vote_average"), "vote_average"
    )
    scores = films.withColumn("log_average", col("mean_rating") * 2)
    histogram = ops.compare_numeric(scores, "log_average", "vote_average", width=1)
    return histogram.drop("x_from", "y_from").toDF(
        "log_score", "metadata_score", "film_count"
    )


def director_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count, rating count and mean rating for each director."""
    matches = ops.filter_present(
        inputs.read_joined_sources(spark, data_dir, "director"), "id"
    )
    credits = (
        matches.select(col("id").alias("kaggle_id"), explode("director").alias("name"))
        .select("kaggle_id", trim("name").alias("director"))
        .filter(col("director") != "")
        .distinct()
    )
    totals = aggregate_rating_totals(inputs.ratings(spark, data_dir))
    film_ids = inputs.read_film_ids(spark, data_dir)
    rating_count = F.sum("rating_count")
    return (
        ops.skew_join(credits, totals, "kaggle_id", "left", key_source=film_ids)
        .groupBy("director")
        .agg(
            count("*").alias("film_count"),
            zeroifnull(rating_count).alias("rating_count"),
            (F.sum("rating_sum") / rating_count).alias("mean_rating"),
        )
    )


def similar_films(
    spark: SparkSession, data_dir: str, top_n: int = 5, min_shared_users: int = 5
) -> DataFrame:
    """Find each film's ``top_n`` most similar films by overlap in the users who rated them."""
    ratings = ops.filter_present(inputs.ratings(spark, data_dir), "rating")
    neighbors = ops.nearest_by_overlap(
        ratings, "movie_id", "user_id", top_n, min_shared_users
    )
    return neighbors.toDF("movie_id", "place", "other_id", "shared_users", "similarity")
