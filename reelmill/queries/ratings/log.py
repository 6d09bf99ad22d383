"""Profiling and pivot queries that use only the ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc, zeroifnull

from reelmill import operators as ops
from reelmill.functions.casts import epoch_to_date
from reelmill.operators.skew import repartition_with_salt
from reelmill.plans import ratings
from reelmill.queries import inputs


def ratings_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type, non-null count and null count of each column."""
    return ops.table_info(inputs.ratings(spark, data_dir))


def ratings_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert rating times from epoch seconds to UTC timestamps."""
    return ops.epoch_to_timestamp(
        inputs.ratings(spark, data_dir), "rated_epoch", "rated_at"
    )


def ratings_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the ratings."""
    summary = ops.describe_numeric(inputs.ratings(spark, data_dir), "rating")
    return ops.rename_columns(summary, {"value_count": "rating_count"})


def ratings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings in ten equal-width bins between the minimum and maximum rating."""
    bins = ops.histogram(inputs.ratings(spark, data_dir), "rating")
    return ops.rename_columns(bins, {"value_count": "rating_count"})


def _count_distinct_per_month(
    ratings_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Count distinct values per month, repartitioning first to bound per-task memory."""
    pairs = ratings_df.select("rating_month", column).dropna(subset=column)
    salted, _ = repartition_with_salt(pairs, pairs.columns)
    return ops.frequencies(
        salted.select(pairs.columns).distinct(), "rating_month", output_col
    )


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct user and movie counts, and mean rating per UTC month."""
    month = trunc(epoch_to_date(col("rated_epoch")), "month")
    df = inputs.ratings(spark, data_dir).withColumn("rating_month", month)
    return (
        df.groupBy("rating_month")
        .agg(count("*").alias("row_count"), avg("rating").alias("mean_rating"))
        .unionByName(
            _count_distinct_per_month(df, "user_id", "user_count"),
            allowMissingColumns=True,
        )
        .unionByName(
            _count_distinct_per_month(df, "movie_id", "movie_count"),
            allowMissingColumns=True,
        )
        .groupBy("rating_month")
        .agg(
            F.max("row_count").alias("row_count"),
            zeroifnull(F.max("user_count")).alias("user_count"),
            zeroifnull(F.max("movie_count")).alias("movie_count"),
            F.max("mean_rating").alias("mean_rating"),
        )
    )


def rating_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with a non-null user ID per film and rating value."""
    ratings_df = inputs.ratings(spark, data_dir)
    return ops.group_count(
        ratings_df, ["movie_id", "rating"], "user_id", "rating_count"
    )


def rating_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ratings to one row per rated film and one count column per half-star value."""
    return ratings.rating_pivot(inputs.ratings(spark, data_dir))


def rating_pivot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ratings to one column per observed value, named by value and sorted ascending."""
    return ratings.rating_pivot(inputs.ratings(spark, data_dir), scale=None)
