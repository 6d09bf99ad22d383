"""Persistent tables that are updated by merging incremental batches.

Merges are atomic and idempotent: each commits one new table version, so a failure leaves either
the old or the new version and the merge is safe to retry. ``start`` is a no-op if the store already
exists, so a scheduled job can always call both ``start`` and ``merge``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmill import operators as ops
from reelmill.functions.literals import create_literal_df
from reelmill.plans import metadata
from reelmill.plans.ratings import RATING_KEY, RATING_RECENCY, count_half_star_ratings
from reelmill.sinks import KeyedTable, VersionedTable
from reelmill.sources.ratings_csv import RATING_COLUMNS
from reelmill.workspace import materialize


class CatalogueStore:
    """One typed row per film id, updated from the film's last row in each export."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    @staticmethod
    def _films(export: DataFrame) -> DataFrame:
        return metadata.cast_metadata(metadata.get_latest_metadata(export)).drop("id")

    def start(self, export: DataFrame) -> None:
        """Create the store from a full export if it does not exist."""
        if not self._table.exists():
            films = metadata.filter_metadata(self._films(export)).drop("adult")
            self._table.commit(rows=films.withColumn("origin", lit("inserted")))

    def merge(self, export: DataFrame) -> None:
        """Upsert the films from a later export, and delete those that fail the metadata filter."""
        deleted = ~metadata.passes_metadata_filter()
        self._table.commit(
            rows=ops.upsert(self.read(), self._films(export), "kaggle_id", deleted)
        )

    def read(self) -> DataFrame:
        """Read the films, each with the ``origin`` set by the last change."""
        return self._table.read()


class CurrentRatingStore:
    """The latest rating per user and film; the higher rating wins ties within the same second.

    The table is as large as the ratings log, so a merge writes only the rows a batch affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, RATING_KEY)

    @staticmethod
    def _usable(ratings: DataFrame) -> DataFrame:
        return ratings.select(*RATING_COLUMNS).dropna(subset=[*RATING_KEY, "rating"])

    def start(self, ratings: DataFrame) -> None:
        """Create the store from a full ratings log if it does not exist."""
        if not self._table.exists():
            latest = ops.keep_greatest(
                self._usable(ratings), RATING_KEY, RATING_RECENCY
            )
            self._table.replace(latest)

    def merge(self, ratings: DataFrame) -> None:
        """Upsert batches in any order. A late-arriving rating never overwrites a newer one."""
        latest = ops.settle_changes(
            self.read(), self._usable(ratings), RATING_KEY, RATING_RECENCY
        )
        self._table.upsert(latest)

    def read(self) -> DataFrame:
        """Read the current ratings."""
        return self._table.read()


class RatingCountStore:
    """Half-star rating counts per film, along with the batch days already applied."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def start(self, ratings: DataFrame) -> None:
        """Create the store from a full ratings log if it does not exist."""
        if not self._table.exists():
            empty_days = create_literal_df(ratings.sparkSession, [], "batch_day date")
            self._table.commit(
                rows=count_half_star_ratings(ratings), applied_days=empty_days
            )

    def merge(self, batches: DataFrame) -> None:
        """Add the counts for batch days not yet applied, without rereading earlier ratings."""
        applied = self.applied_days()
        new_days = materialize(batches.select("batch_day").distinct().subtract(applied))
        # Safe to collect (one value per calendar day); a literal filter prunes the batch scan.
        days = [row.batch_day for row in new_days.collect()]
        if days:
            increments = count_half_star_ratings(
                batches.filter(col("batch_day").isin(days))
            )
            counts = ops.add_counts(self.read(), increments, "movie_id")
            self._table.commit(rows=counts, applied_days=applied.union(new_days))

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self._table.read()

    def applied_days(self) -> DataFrame:
        """Read the ``batch_day`` values that have been applied."""
        return self._table.read("applied_days")
