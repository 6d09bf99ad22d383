"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, raise_error, transform_values, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill import operators as ops
from reelmill.functions import cells
from reelmill.sources.datasets import SCHEMAS

SPARK_FAILURES = (PySparkException, Py4JJavaError)


@contextmanager
def changed_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(_arrow_table(rows, schema))


def make_records(spark, *pages):
    """Create a DataFrame of semi-structured records from dicts, with ``seq`` starting at 0."""
    rows = [(seq, json.dumps(page)) for seq, page in enumerate(pages)]
    return ops.parse_records(table(spark, SCHEMAS["wiki_records"], rows), "record_json")


def decode_json_cell(cell):
    """Convert a collected cell back to its original JSON value."""
    if cell.kind in ("list", "null"):
        return cell.entries
    return cell.entries[0] if cell.kind == "string" else json.loads(cell.entries[0])


def collect_dicts(df):
    """Collect records as dicts, in source order."""
    decoded = transform_values("record", lambda _, raw: cells.decode(raw))
    rows = df.orderBy("seq").select(decoded).collect()
    return [
        {key: decode_json_cell(cell) for key, cell in record.items()}
        for (record,) in rows
    ]


def inject_failure(df, column, condition):
    """Make the job fail when it computes ``column`` for a row that meets the condition."""
    failure = raise_error("failure staged by the test")
    return df.withColumn(column, when(expr(condition), failure).otherwise(col(column)))


def write_data_dir(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet; unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _arrow_table(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def add_file(data_dir, table_name, rows):
    """Write ``rows`` as a new part file in a table's directory and return the file's path."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_arrow_table(rows, SCHEMAS[table_name]), path)
    return path


def read_rows(data_dir, table_name):
    """Read a table in ``data_dir`` as dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(statement, data_dir):
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def to_sorted_rows(result):
    """Convert a DataFrame, an Arrow table or plain rows to sorted tuples; lists become tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a tolerance for float summation order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row and not (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        ):
            raise AssertionError(
                f"first difference:\n  got    {row}\n  wanted {expected_row}"
            )
    if len(actual) != len(expected):
        raise AssertionError(f"got {len(actual)} rows, wanted {len(expected)}")


def get_physical_plan(df):
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def generate_ratings(spark, num_rows):
    """Generate ``num_rows`` synthetic ratings, about 10 per user and 100 per film."""
    return spark.range(num_rows).selectExpr(
        f"pmod(xxhash64(id, 1), {num_rows // 10}) AS user_id",
        f"pmod(xxhash64(id, 2), {num_rows // 100}) AS movie_id",
        "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
        "pmod(xxhash64(id, 4), 100000000) AS rated_epoch",
    )


def measure_shuffle_bytes(spark, build_df):
    """Build and execute a DataFrame and return the shuffle bytes written by its tasks."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    counter = metrics.getSourcesByName("executor").head().METRIC_SHUFFLE_BYTES_WRITTEN()
    bytes_before = counter.getCount()
    build_df().toArrow()
    return counter.getCount() - bytes_before


def measure_written_bytes(spark, build_df):
    """Return the result of ``measure_shuffle_bytes`` plus disk spill and table output bytes."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    executor = metrics.getSourcesByName("executor").head()
    counters = (
        executor.METRIC_DISK_BYTES_SPILLED(),
        executor.METRIC_OUTPUT_BYTES_WRITTEN(),
    )
    bytes_before = sum(counter.getCount() for counter in counters)
    shuffle_bytes = measure_shuffle_bytes(spark, build_df)
    return (
        shuffle_bytes + sum(counter.getCount() for counter in counters) - bytes_before
    )
