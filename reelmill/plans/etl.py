"""End-to-end ETL job: load three raw sources into three tables and their error reports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, zeroifnull

from reelmill import filesystem, sinks
from reelmill import operators as ops
from reelmill.plans.metadata import clean_metadata, find_metadata_violations
from reelmill.plans.movies import movies
from reelmill.plans.ratings import HALF_STARS, rating_pivot
from reelmill.plans.wiki import clean_wiki
from reelmill.plans.wiki_rules import TITLE_ID
from reelmill.session import run_concurrently
from reelmill.sinks import Table, TableStore
from reelmill.sources import json_records, metadata_csv, ratings_csv
from reelmill.workspace import materialize


@dataclass(frozen=True)
class SourcePaths:
    """Paths to the three inputs. Each may be a file, a directory or a glob."""

    wiki: str
    metadata: str
    ratings: str


@dataclass(frozen=True)
class EtlOptions:
    """Options for input formats and cleaning rules.

    Attributes:
        json_lines: read the wiki files as JSON Lines rather than one JSON array per file.
        metadata_columns: the export's column names; read from its header by default.
        line_separator: the CSV line separator; any line ending is accepted by default.
        strict: fail before any write if a metadata value is missing or malformed.
        id_pattern: regex for the title id in a link; ``tt[0-9]{7,}`` avoids truncating long ids.
        strip_budget_citations: strip citation markers from budgets before parsing.
        drop_date_conflicts: drop matches whose release dates are decades apart.
        rating_scale: the rating values to pivot into count columns; None for all observed values.
        rating_timestamps: store a ``rated_at`` timestamp instead of epoch seconds.
    """

    json_lines: bool = False
    metadata_columns: tuple[str, ...] | None = None
    line_separator: str | None = None
    strict: bool = False
    id_pattern: str = TITLE_ID
    strip_budget_citations: bool = False
    drop_date_conflicts: bool = False
    rating_scale: tuple[float, ...] | None = HALF_STARS
    rating_timestamps: bool = False


DEFAULT_OPTIONS = EtlOptions()


@dataclass(frozen=True)
class Sources:
    """The three cleaned inputs, and their error reports keyed by report name."""

    films: DataFrame
    metadata: DataFrame
    ratings: DataFrame
    problems: Mapping[str, DataFrame]


def _load(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite a table, write its load audit, and read the table back."""
    sinks.load_audit(df, table)
    return table.read(df.sparkSession, df.schema)


def _require_inputs(spark: SparkSession, **paths: str) -> None:
    missing = [
        f"no {name} files at {path}"
        for name, path in paths.items()
        if not filesystem.has_content(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"{'; '.join(missing)}. Nothing was written.")


def _read_export(spark: SparkSession, path: str, options: EtlOptions) -> DataFrame:
    required = metadata_csv.METADATA_COLUMNS
    columns = (
        options.metadata_columns
        or metadata_csv.read_header_columns(spark, path)
        or required
    )
    export = metadata_csv.read_metadata_csv(
        spark, path, columns, options.line_separator
    )
    return materialize(ops.select_columns(export, ["file_path", *required]))


def _read_ratings(
    spark: SparkSession, path: str, options: EtlOptions
) -> tuple[DataFrame, DataFrame]:
    """Parse the ratings log once and return the valid ratings and the rejected lines."""
    scan = ratings_csv.scan_ratings_csv(spark, path, options.line_separator)
    lines = materialize(ratings_csv.prune_parsed_lines(scan))
    ratings = ratings_csv.select_valid_ratings(lines)
    if options.rating_timestamps:
        ratings = ops.epoch_to_timestamp(ratings, "rated_epoch", "rated_at")
    return ratings, ratings_csv.select_rejected_lines(lines)


def read_sources(
    spark: SparkSession, paths: SourcePaths, options: EtlOptions
) -> Sources:
    """Read and clean the three inputs. Each raw input is parsed once, into a scratch table."""
    _require_inputs(
        spark, wiki=paths.wiki, metadata=paths.metadata, ratings=paths.ratings
    )

    def read_wiki() -> tuple[DataFrame, DataFrame]:
        pages = materialize(
            json_records.scan_json(spark, paths.wiki, options.json_lines)
        )
        records = json_records.explode_json_records(pages)
        films = clean_wiki(records, options.strip_budget_citations, options.id_pattern)
        return films, json_records.unreadable_files(pages)

    def read_metadata() -> tuple[DataFrame, DataFrame]:
        export = _read_export(spark, paths.metadata, options)
        violations = find_metadata_violations(export, "file_path", "imdb_id")
        return clean_metadata(export, options.strict), violations

    read_ratings = partial(_read_ratings, spark, paths.ratings, options)
    tables, error_reports = zip(
        *run_concurrently(spark, read_wiki, read_metadata, read_ratings)
    )
    report_names = ("unreadable_files", "metadata_violations", "rejected_lines")
    return Sources(*tables, problems=dict(zip(report_names, error_reports)))


def build_error_report_steps(
    sources: Sources, store: TableStore
) -> list[Callable[[], object]]:
    """Return one callable per error report that writes the report to ``store``."""
    reports = sources.problems.items()
    return [partial(sinks.set_aside, df, store.table(name)) for name, df in reports]


def bulk_load(
    spark: SparkSession,
    path: str,
    target: TableStore | str,
    options: EtlOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite the ``ratings`` table with the valid CSV lines, and read the table back.

    Invalid lines go to the ``rejected_lines`` table. See ``audit_of`` for row count and duration.
    """
    _require_inputs(spark, ratings=path)
    store = sinks.as_store(target)
    ratings, rejected = _read_ratings(spark, path, options)
    loaded, _ = run_concurrently(
        spark,
        lambda: _load(ratings, store.table("ratings")),
        lambda: sinks.set_aside(rejected, store.table("rejected_lines")),
    )
    return loaded


def _summarize_table(
    name: str, table: DataFrame, id_col: str, rating_count: Column
) -> DataFrame:
    def sum_or_zero(value: Column) -> Column:
        return zeroifnull(F.sum(value))

    totals = (
        sum_or_zero(F.col(col) if col in table.columns else lit(0.0)).alias(
            f"{col}_total"
        )
        for col in ("budget", "revenue", "runtime")
    )
    return table.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(id_col).alias("movie_count"),
        sum_or_zero(rating_count).alias("rating_count"),
        *totals,
    )


def run_etl(
    spark: SparkSession,
    paths: SourcePaths,
    target: TableStore | str,
    options: EtlOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load ``movies``, ``movies_with_ratings`` and ``ratings``, and describe each as read back.

    What could not be used goes to ``unreadable_files``, ``metadata_violations`` and
    ``rejected_lines``, and each table's ``audit_of`` has its rows loaded and seconds taken. A
    missing input stops the job before any write. Every table is replaced whole, so after a stop the
    job is simply run again.
    """
    sources = read_sources(spark, paths, options)
    store = sinks.as_store(target)

    def load_movies() -> list[DataFrame]:
        build_movies = partial(
            movies, sources.films, sources.metadata, options.drop_date_conflicts
        )
        films, counts = run_concurrently(
            spark,
            lambda: materialize(build_movies()),
            lambda: materialize(rating_pivot(sources.ratings, options.rating_scale)),
        )
        join_rating_counts = partial(
            ops.left_join_counts, films, counts, "kaggle_id", "movie_id"
        )
        return run_concurrently(
            spark,
            lambda: _load(films, store.table("movies")),
            lambda: _load(join_rating_counts(), store.table("movies_with_ratings")),
        )

    (films, with_ratings), ratings, *_ = run_concurrently(
        spark,
        load_movies,
        lambda: _load(sources.ratings, store.table("ratings")),
        *build_error_report_steps(sources, store),
    )

    counts = (F.col(name) for name in with_ratings.columns if name not in films.columns)
    summaries = (
        _summarize_table("movies", films, "kaggle_id", lit(0)),
        _summarize_table(
            "movies_with_ratings", with_ratings, "kaggle_id", sum(counts, lit(0))
        ),
        _summarize_table(
            "ratings", ratings, "movie_id", isnotnull("rating").cast("int")
        ),
    )
    return reduce(DataFrame.unionByName, summaries)
