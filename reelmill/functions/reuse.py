"""Prevent Spark from evaluating an expensive expression multiple times per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, explode, get, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it.

    This also makes Spark generate code for the enclosing projection column by column. With
    whole-stage codegen, a wide projection exceeds the JIT method size limit and runs much slower.
    """
    return get(transform(array_repeat(expr, 1), lambda x: func(x)), 0)


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into each filter condition, which would parse
    the same text repeatedly. A generator (``explode``) blocks the pushdown. The expression is
    computed before the generator so that Spark's size estimates account for it.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
