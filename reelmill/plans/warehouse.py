"""Maintain the three film tables with incremental loads instead of full rebuilds.

Each delivery is committed atomically as one version of a ``VersionedTable``. A version holds only
the films, metadata rows, matches and ratings that the delivery appends; those tables are read as
the union of all versions. Only the per-film aggregate tables are fully rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmill import operators as ops
from reelmill import sinks
from reelmill.plans import etl
from reelmill.plans.movies import movies
from reelmill.plans.ratings import count_half_star_ratings
from reelmill.session import run_concurrently
from reelmill.sinks import ParquetFolder, VersionedTable

_OVERWRITTEN_TABLES = ("rating_counts", "movies_with_ratings")
_INITIAL_LOAD = "first load"


class FilmWarehouse:
    """``movies``, ``movies_with_ratings`` and ``ratings``, with an ``audit`` of deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionedTable(spark, path)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed delivery."""
        if name in _OVERWRITTEN_TABLES:
            return self._versions.read(name)
        return self._versions.read_all(name)

    def has_applied(self, delivery_id: str) -> bool:
        """Return whether a delivery is recorded in the ``audit`` table."""
        return (
            not self.read("audit").filter(col("delivery_id") == delivery_id).isEmpty()
        )

    def start(self, films: DataFrame, metadata: DataFrame, ratings: DataFrame) -> None:
        """Create the tables from cleaned sources if they do not exist."""
        if not self._versions.exists():
            self._add(_INITIAL_LOAD, etl.Sources(films, metadata, ratings, problems={}))

    def apply(
        self,
        delivery_id: str,
        paths: etl.SourcePaths,
        options: etl.EtlOptions = etl.DEFAULT_OPTIONS,
    ) -> None:
        """Load a delivery of raw files unless already applied. Existing films keep their pages."""
        if not self.has_applied(delivery_id):
            sources = etl.read_sources(self._spark, paths, options)
            self._add(delivery_id, sources, options.drop_date_conflicts)

    def _stored_like(self, name: str, template_df: DataFrame) -> DataFrame:
        return self.read(name) if self._versions.exists() else template_df.limit(0)

    def _add(
        self, delivery_id: str, sources: etl.Sources, drop_date_conflicts: bool = False
    ) -> None:
        load_reports = []

        def write(name: str, df: DataFrame) -> DataFrame:
            load_reports.append(sinks.write_table(df, version.table(name)))
            return version.table(name).read(self._spark, df.schema)

        def append_movies() -> DataFrame:
            pages = ops.filter_present(sources.films, "imdb_id").drop("seq")
            old_films = self._stored_like("films", pages)
            new_films = write("films", pages.join(old_films, "imdb_id", "left_anti"))
            new_meta = write("metadata", sources.metadata.drop("row_no", "file_path"))
            old_meta = self._stored_like("metadata", new_meta)
            matches = movies(
                new_films.unionByName(old_films), new_meta, drop_date_conflicts
            )
            delta = write(
                "movies",
                matches.union(movies(new_films, old_meta, drop_date_conflicts)),
            )
            return delta.unionByName(self._stored_like("movies", delta))

        def append_ratings() -> DataFrame:
            delta = count_half_star_ratings(write("ratings", sources.ratings))
            counts = ops.add_counts(
                self._stored_like("rating_counts", delta), delta, "movie_id"
            )
            return write("rating_counts", counts)

        with self._versions.new_version() as version_dir:
            version = ParquetFolder(version_dir)
            steps = (
                append_movies,
                append_ratings,
                *etl.build_error_report_steps(sources, version),
            )
            matches, counts, *_ = run_concurrently(self._spark, *steps)
            with_ratings = ops.left_join_counts(
                matches, counts, "kaggle_id", "movie_id"
            )
            write("movies_with_ratings", with_ratings)
            audit = sinks.audit_rows(self._spark, load_reports)
            write("audit", audit.withColumn("delivery_id", lit(delivery_id)))
