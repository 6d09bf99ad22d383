"""Ingest and aggregate a stream of ratings."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    datediff,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmill import filesystem
from reelmill import operators as ops
from reelmill.functions.casts import epoch_to_date
from reelmill.functions.literals import create_literal_df
from reelmill.plans.ratings import count_half_star_ratings
from reelmill.sinks import KeyedTable
from reelmill.sources import ratings_csv
from reelmill.streaming.runner import (
    StreamTarget,
    start_upsert_stream,
    read_upserted_table,
)
from reelmill.workspace import materialize

MAX_DAYS_LATE = 7

_COUNTED_SCHEMA = f"{ratings_csv.RATINGS_SCHEMA}, day int, batch bigint"


def start_line_load(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append a stream of CSV lines (``line_text``) to a table with exactly-once semantics.

    Valid and rejected lines are written to separate partitions and committed atomically.
    """
    parsed_df = ratings_csv.prune_parsed_lines(ratings_csv.parse_rating_lines(lines))
    return target.writer(parsed_df).start(
        target.table_path, "parquet", partitionBy="status"
    )


def read_line_load(
    spark: SparkSession, line_schema: StructType, target: StreamTarget
) -> DataFrame:
    """Read the rows committed by ``start_line_load``.

    Pass the result to ``select_valid_ratings`` or ``select_rejected_lines``.
    """
    parsed_schema = StructType.fromDDL(f"{ratings_csv.RATINGS_SCHEMA}, status string")
    return spark.read.schema(StructType([*line_schema, *parsed_schema])).parquet(
        target.table_path
    )


def start_rating_counts(ratings: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert each film's running half-star counts into a table. The state is one row per film."""
    return start_upsert_stream(count_half_star_ratings(ratings), ["movie_id"], target)


def read_rating_counts(films_df: DataFrame, target: StreamTarget) -> DataFrame:
    """Left join current half-star counts to ``films_df`` on ``kaggle_id``; unrated films get 0."""
    counts_df = read_upserted_table(films_df.sparkSession, ["movie_id"], target)
    return ops.left_join_counts(films_df, counts_df, "kaggle_id", "movie_id")


def _read_counted_ratings(
    spark: SparkSession, target: StreamTarget, days: Iterable[int]
) -> DataFrame:
    """Read the deduplicated ratings stored for ``days``, without listing other partitions' files."""
    base_path = f"{target.folder}/counted"
    partitions = {f"day={day}" for day in days} & set(
        filesystem.list_directory(spark, base_path)
    )
    if not partitions:
        return create_literal_df(spark, [], _COUNTED_SCHEMA)
    reader = spark.read.schema(_COUNTED_SCHEMA).option("basePath", base_path)
    return reader.parquet(*(f"{base_path}/{partition}" for partition in partitions))


def _count_batch(accepted: DataFrame, batch_id: int, target: StreamTarget) -> None:
    """Store ratings not seen in earlier micro-batches and recompute the affected daily totals.

    Both writes are idempotent: a retry overwrites the output of an interrupted attempt.
    """
    spark = accepted.sparkSession
    batch_df = materialize(accepted.distinct())
    # Safe to collect: there is only one row per calendar day.
    days = [day for (day,) in batch_df.select("day").distinct().collect()]
    existing_df = (
        _read_counted_ratings(spark, target, days)
        .filter(col("batch") < batch_id)
        .drop("batch")
    )
    new_df = batch_df.join(existing_df, batch_df.columns, "left_anti").hint(
        "rebalance", "day"
    )
    output_df = new_df.withColumn("batch", lit(batch_id))
    writer = output_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        f"{target.folder}/counted", "overwrite", partitionBy=["day", "batch"]
    )

    counted_df = _read_counted_ratings(spark, target, days)
    by_day = counted_df.groupBy(date_from_unix_date("day").alias("rating_day"))
    totals_df = by_day.agg(
        count("*").alias("rating_count"), avg("rating").alias("mean_rating")
    )
    KeyedTable(spark, target.table_path, ["rating_day"]).upsert(totals_df)


def start_daily_totals(batches: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert running rating totals per UTC day into a table.

    A rating is counted once, and only if it arrives on its event date or up to seven days later.
    Deduplication uses a table partitioned by day rather than streaming state. Batches arriving in
    ``batch_day`` order therefore look back at most eight days, and out-of-order batches, which a
    watermark would drop, are still counted correctly.
    """
    rating_day = epoch_to_date(col("rated_epoch"))
    on_time_df = batches.dropna().filter(
        datediff("batch_day", rating_day).between(0, MAX_DAYS_LATE)
    )
    accepted_df = on_time_df.select(
        *ratings_csv.RATING_COLUMNS, unix_date(rating_day).alias("day")
    )
    return (
        target.writer(accepted_df)
        .foreachBatch(partial(_count_batch, target=target))
        .start()
    )


def read_daily_totals(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read each ``rating_day``'s current ``rating_count`` and ``mean_rating``."""
    return read_upserted_table(spark, ["rating_day"], target)
