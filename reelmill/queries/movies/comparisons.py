"""Compare wiki and metadata values for matched films to inform source precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, nullif, struct, when

from reelmill import operators as ops
from reelmill.operators.filters import is_date_conflict
from reelmill.plans import movies, wiki
from reelmill.plans.wiki_rules import PARSED_COLUMNS
from reelmill.queries import inputs
from reelmill.workspace import materialize

_MINUTES_PER_BIN = 10
_DOLLARS_PER_BIN = 10**7
_BILLION = 10**9
_BIN_EDGE_COLUMNS = ("x_from", "y_from")


def _stack_rows(
    df: DataFrame,
    output_columns: list[str],
    exprs_by_label: dict[str, tuple[Column, ...]],
) -> DataFrame:
    """Unpivot each row into one row per label, so several reports can be computed in one pass."""
    structs = (
        struct(
            *(
                expr.alias(name)
                for name, expr in zip(output_columns, (lit(label), *exprs))
            )
        )
        for label, exprs in exprs_by_label.items()
    )
    return df.select(inline(array(*structs)))


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven overlapping wiki and metadata column pairs for every match."""
    paired_columns = [
        name for rule in movies.PREFERENCES for name in (rule.over, rule.keep)
    ]
    wiki_columns = (*PARSED_COLUMNS, "title", "languages", "production_companies")
    matches = inputs.read_joined_sources(spark, data_dir, *wiki_columns).select(
        "row_no", "seq", "imdb_id", *paired_columns
    )
    return ops.rename_columns(
        matches, {"production_companies_kaggle": "production_companies"}
    )


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches whose two titles differ, or where one is missing."""
    title_columns = ["title_wiki", "title_kaggle"]
    matches = inputs.read_joined_sources(spark, data_dir, "title").select(
        "row_no", "imdb_id", *title_columns
    )
    normalized_df = matches.withColumn("stated", nullif("title_kaggle", lit("")))
    problem = (
        when(isnull("stated"), "metadata_missing")
        .when(isnull("title_wiki"), "wiki_missing")
        .otherwise("different")
    )
    mismatches = ops.column_mismatches(normalized_df, "title_wiki", "stated")
    return mismatches.select(*matches.columns, problem.alias("problem"))


def compare_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of wiki vs. metadata runtime in 10-minute bins, treating null as 0."""
    matches = inputs.read_joined_sources(spark, data_dir, "running_time")
    histogram = ops.compare_numeric(
        matches, "running_time", "runtime", width=_MINUTES_PER_BIN
    )
    return histogram.drop(*_BIN_EDGE_COLUMNS).toDF(
        "wiki_bin", "metadata_bin", "match_count"
    )


def compare_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 2D histograms of wiki vs. metadata amounts in $10M bins.

    The measures are budget, revenue, and revenue where the wiki box office is under $1B.
    """

    def round_amounts(wiki_column: str, metadata_column: str) -> tuple[Column, Column]:
        return F.round(wiki_column), F.round(col(metadata_column).cast("double"))

    revenues = round_amounts("box_office", "revenue")
    amounts = _stack_rows(
        inputs.read_joined_sources(spark, data_dir, "budget", "box_office"),
        ["measure", "wiki", "metadata", "is_shown"],
        {
            "budget": (*round_amounts("budget_wiki", "budget_kaggle"), lit(True)),
            "revenue": (*revenues, lit(True)),
            "revenue_under_billion": (*revenues, col("box_office") < _BILLION),
        },
    ).filter("is_shown")
    histogram = ops.compare_numeric(
        amounts, "wiki", "metadata", width=_DOLLARS_PER_BIN, by=["measure"]
    )
    return histogram.drop(*_BIN_EDGE_COLUMNS).toDF(
        "measure", "wiki_bin", "metadata_bin", "match_count"
    )


def revenue_scatter(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Build a 2D histogram of box office (under $1B) vs. revenue for plotting.

    Unlike ``compare_money``, this uses a fixed number of bins scaled to the range of the data.
    """
    amounts = inputs.read_joined_sources(spark, data_dir, "box_office").select(
        "box_office", "revenue"
    )
    filtered_df = materialize(ops.filter_range(amounts, "box_office", _BILLION))
    histogram = ops.compare_numeric(filtered_df, "box_office", "revenue", bins).select(
        *_BIN_EDGE_COLUMNS, "row_count"
    )
    return histogram.toDF("box_office_from", "revenue_from", "match_count")


def compare_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per pair of release years, and how many have identical release dates."""
    matches = inputs.read_joined_sources(spark, data_dir, "release_date")
    year_counts = ops.compare_dates(matches, "release_date_wiki", "release_date_kaggle")
    return year_counts.toDF(
        "wiki_year", "metadata_year", "match_count", "same_day_count"
    )


def date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches whose dates suggest two different films, and those without a wiki date."""
    release_dates = inputs.read_joined_sources(spark, data_dir, "release_date").select(
        "row_no", "imdb_id", "release_date_wiki", "release_date_kaggle"
    )
    problem = when(isnull("release_date_wiki"), "wiki_missing").when(
        is_date_conflict(**movies.DATE_CONFLICT), "conflict"
    )
    return ops.filter_present(release_dates.withColumn("problem", problem), "problem")


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count language values per source, including nulls and treating each list as one value."""
    is_list = wiki.field_value("Language")["kind"].eqNullSafe("list")
    language_code = col("original_language")
    languages_by_source = _stack_rows(
        inputs.read_joined_sources(spark, data_dir, "languages", is_list=is_list),
        ["source", "is_list", "languages"],
        {
            "wiki": (col("is_list"), col("languages")),
            "metadata": (
                lit(False),
                when(language_code.isNotNull(), array(language_code)),
            ),
        },
    )
    return ops.value_counts(
        languages_by_source,
        languages_by_source.columns,
        dropna=False,
        out="match_count",
    )


def zero_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes of filling zero metadata runtimes, budgets and revenues from the wiki."""

    def classify_outcome(value: Column, fallback: Column) -> Column:
        return (
            when(value.isNull(), "missing")
            .when(value != 0, "kept")
            .when(fallback.isNull(), "nulled")
            .when(fallback == 0, "still_zero")
            .otherwise("filled")
        )

    outcome_exprs = {
        movies.FINAL_NAMES[rule.keep]: (
            classify_outcome(col(rule.keep), col(rule.over)),
        )
        for rule in movies.PREFERENCES
        if rule.fill_zeros
    }
    matches = inputs.read_joined_sources(
        spark, data_dir, "running_time", "budget", "box_office"
    )
    outcomes = _stack_rows(matches, ["measure", "outcome"], outcome_exprs)
    return ops.frequencies(outcomes, outcomes.columns, "match_count")
