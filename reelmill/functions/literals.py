"""Embed small constant tables, such as rule lists, as literals in a query plan."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a literal column of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame without starting Python workers."""
    rows_literal = nested_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))
