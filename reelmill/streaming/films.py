"""Filter and deduplicate a stream of scraped pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by
from pyspark.sql.streaming import StreamingQuery

from reelmill import operators as ops
from reelmill.plans import wiki
from reelmill.streaming.runner import (
    StreamTarget,
    start_upsert_stream,
    read_upserted_table,
)


def start_film_dedup(pages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Upsert each film's earliest page and page count into a table, regardless of arrival order.

    ``pages`` is a stream of ``seq`` and ``record_json``. The state is one small row per film. It
    never expires, since an earlier page can arrive at any time.
    """
    earliest_fields = (
        min_by(wiki.field_text(key), "seq").alias(key) for key in ("url", "title")
    )
    films_df = (
        wiki.filter_film_records(ops.parse_records(pages, "record_json"))
        .groupBy("imdb_id")
        .agg(
            F.min("seq").alias("seq"),
            *earliest_fields,
            count("*").alias("record_count")
        )
    )
    return start_upsert_stream(films_df, ["imdb_id"], target)


def read_films(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the current deduplicated films."""
    films_df = read_upserted_table(spark, ["imdb_id"], target)
    return films_df.select("seq", "imdb_id", "url", "title", "record_count")
