"""Queries that parse free-text money, date and running-time values and measure regex coverage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    nvl,
    size,
    struct,
    try_divide,
    when,
)

from reelmill import operators as ops
from reelmill.functions import dates, durations, money, patterns
from reelmill.operators.profile import coverage_counts
from reelmill.plans import wiki
from reelmill.plans.wiki_rules import MONEY_COLUMNS, PARSED_COLUMNS, get_key_variants
from reelmill.queries import inputs

_MONEY_KEYS = tuple(MONEY_COLUMNS.values())
_DATE_KEY = PARSED_COLUMNS["release_date"]
_DURATION_KEY = PARSED_COLUMNS["running_time"]


def _read_raw_texts(
    spark: SparkSession, data_dir: str, keys: Iterable[str]
) -> DataFrame:
    """Return one row of ``seq``, ``field`` and ``raw_text`` per record and present key."""
    cells = ops.record_cells(inputs.wiki_records(spark, data_dir), list(keys))
    return ops.rename_columns(
        ops.flatten_list_cells(cells, "cell"), {"cell": "raw_text"}
    )


def _read_field_texts(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """Return the ``raw_text`` of each record that has a value for the given canonical key."""
    text = wiki.field_text(key).alias("raw_text")
    return ops.filter_present(
        inputs.wiki_records(spark, data_dir).select("seq", text), "raw_text"
    )


def flatten_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list-valued money, date and running-time cells, flattened to strings."""
    cells = ops.record_cells(
        inputs.wiki_records(spark, data_dir), list(PARSED_COLUMNS.values())
    )
    entry_count = size("cell.entries").alias("entry_count")
    list_cells = ops.non_string_cells(cells, "cell").select(
        "seq", "field", entry_count, "cell"
    )
    return ops.rename_columns(
        ops.flatten_list_cells(list_cells, "cell"), {"cell": "flat_text"}
    )


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse box office and budget strings into dollars, using the upper bound of ranges."""
    texts = _read_raw_texts(spark, data_dir, _MONEY_KEYS)
    return ops.normalize_money(texts, "raw_text", "dollars").drop("raw_text")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse release date strings, and report which of the four supported formats each matched."""
    texts = _read_raw_texts(spark, data_dir, get_key_variants(_DATE_KEY))
    with_format = texts.withColumn(
        "date_form", dates.detect_date_format(col("raw_text"))
    )
    return ops.normalize_dates(with_format, "raw_text", "release_date").drop("raw_text")


def normalize_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse running-time strings into minutes, keeping the captured hour and minute groups."""
    return (
        _read_raw_texts(spark, data_dir, get_key_variants(_DURATION_KEY))
        .transform(
            ops.extract_groups,
            "raw_text",
            durations.DURATION_PATTERN,
            durations.DURATION_PARTS,
        )
        .transform(
            ops.cast_lenient, durations.DURATION_PARTS, when(isnotnull("raw_text"), 0)
        )
        .transform(ops.normalize_duration, "raw_text", "running_time")
        .drop("raw_text")
    )


def money_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money values matched by the strict patterns and by the refined patterns."""
    metrics = []
    for key in _MONEY_KEYS:
        text = wiki.field_text(key)
        stages = {
            "strict": coverage_counts(text, money.STRICT_AMOUNT_PATTERNS),
            "refined": coverage_counts(
                money.keep_range_upper_bound(text), money.AMOUNT_PATTERNS
            ),
        }
        metrics += [
            struct(lit(key).alias("field"), lit(stage).alias("stage"), *counts)
            for stage, counts in stages.items()
        ]
    totals = inputs.wiki_records(spark, data_dir).agg(array(*metrics).alias("measures"))
    return totals.select(inline("measures"))


def money_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched money values, flagging those that matched before ranges were collapsed."""
    regexes = money.AMOUNT_PATTERNS.values()
    texts = ops.collapse_ranges(
        _read_raw_texts(spark, data_dir, _MONEY_KEYS), "raw_text", "collapsed_text"
    )
    raw_matched = patterns.contains(
        col("raw_text"), patterns.combine_patterns(regexes), ignore_case=True
    )
    unmatched = ops.unmatched_rows(texts, "collapsed_text", regexes)
    return unmatched.withColumn("lost_by_range", raw_matched)


def budget_strip_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip citation markers from budgets, and return the amounts parsed before and after."""
    budgets = ops.collapse_ranges(
        _read_raw_texts(spark, data_dir, [MONEY_COLUMNS["budget"]]), "raw_text"
    )
    with_citations = budgets.filter(
        patterns.contains(col("raw_text"), money.CITATION_PATTERN)
    )
    return ops.strip_citations(with_citations, "raw_text", "stripped_text").select(
        "seq",
        "stripped_text",
        money.parse_dollars(col("raw_text")).alias("dollars_before"),
        money.parse_dollars(col("stripped_text")).alias("dollars_after"),
    )


def money_range_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dollar range's bounds, to check whether the upper bound is representative."""
    texts = _read_raw_texts(spark, data_dir, _MONEY_KEYS)
    groups = ["low", "high", "unit"]
    ranges = ops.extract_groups(
        texts, "raw_text", money.SCALED_RANGE_PATTERN, groups, ignore_case=True
    )
    low = col("low").cast("double")
    high = col("high").cast("double")
    multiplier = money.get_unit_multiplier(col("unit"))
    return ops.filter_present(ranges, "unit").select(
        "seq",
        "field",
        (low * multiplier).alias("low_dollars"),
        (high * multiplier).alias("high_dollars"),
        try_divide(high, low).alias("ratio"),
    )


def duration_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the running times matching each minutes-only pattern, and list unmatched values."""
    text = col("raw_text")
    matched_format = coalesce(
        *(
            when(patterns.contains(text, pattern, ignore_case=True), format_name)
            for format_name, pattern in durations.MINUTES_PATTERNS.items()
        )
    )
    classified = _read_field_texts(spark, data_dir, _DURATION_KEY).select(
        nvl(matched_format, lit("unmatched")).alias("shape"),
        when(matched_format.isNull(), text).alias("raw_text"),
    )
    counts = ops.frequencies(classified, classified.columns, "value_count")
    total = counts.agg(F.sum("value_count")).scalar()
    return counts.withColumn("share", col("value_count") / total)


def date_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release dates that match each supported format, and those that match none."""
    texts = _read_field_texts(spark, data_dir, _DATE_KEY)
    return ops.pattern_coverage(
        texts, "raw_text", dates.DATE_PATTERNS, ignore_case=False
    )
