"""SQL database tables accessed over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructField, StructType

from reelmill.functions.names import named
from reelmill.session import runs_in_one_process
from reelmill.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.reelmill.jdbc"

_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection, parallelism and batch size settings for a database.

    ``options`` are passed unchanged to Spark's JDBC source. The JDBC driver jar must be on the
    cluster's classpath.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build from ``spark.reelmill.jdbc.{url,user,password}``; return None if no URL is set."""
        url, user, password = (
            spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
            for key in ("url", "user", "password")
        )
        return cls(url, user, password) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a temporary embedded Derby database for testing loads. Requires local mode."""
        if not runs_in_one_process(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}.url to a database that executors can reach"
            )
        scratch_uri = urlparse(create_scratch_folder(spark, "database"))
        if scratch_uri.scheme not in ("", "file"):
            return cls(f"jdbc:derby:memory:{scratch_uri.path};create=true")
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
        )
        return cls(f"jdbc:derby:{scratch_uri.path}/films;create=true")

    def table(self, name: str) -> "DatabaseTable":
        """Return a reference to the named table, which need not exist yet."""
        return DatabaseTable(self, name)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator["Transaction"]:
        """Stage writes, and commit them together if the block exits without an error."""
        txn = Transaction(spark, self)
        try:
            yield txn
            txn.publish()
        finally:
            txn.close()

    def connection_options(self) -> dict[str, str]:
        """Return the connection options for Spark's JDBC source."""
        base = {"url": self.url, "user": self.user, "password": self.password}
        return {key: value for key, value in base.items() if value is not None} | {
            **self.options
        }


def _dialect(spark: SparkSession, database: Database):
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]


@dataclass(frozen=True)
class DatabaseTable:
    """A database table. Arrays, maps and structs are stored as JSON strings."""

    database: Database
    name: str

    def side_table(self, suffix: str) -> "DatabaseTable":
        """Return the auxiliary table ``<name>_<suffix>`` in the same database."""
        return self.database.table(f"{self.name}_{suffix}")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""
        with self.database.transaction(spark) as txn:
            return txn.has_table(self)

    def row_count(self, spark: SparkSession) -> int:
        """Return the row count, computed in the database."""
        return self._select(spark, "COUNT(*)")[0]

    def save(self, df: DataFrame, mode: str) -> int:
        """Write atomically with the given Spark save mode, and return the row count."""
        with self.database.transaction(df.sparkSession) as txn:
            return txn.save(self, df, mode)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table in parallel, range-partitioned on its first integer column.

        Pass the original ``schema`` to decode the JSON columns to their nested types.
        """
        options = {"dbtable": self.name, "fetchsize": self.database.batch_size}
        fields = schema or self._load(spark, **options).schema
        partition_field = next(
            (f for f in fields if isinstance(f.dataType, IntegralType)), None
        )
        if partition_field:
            column = _dialect(spark, self.database).quoteIdentifier(
                partition_field.name
            )
            low, high = self._select(spark, f"MIN({column})", f"MAX({column})")
            if low is not None:
                options |= {
                    "partitionColumn": partition_field.name,
                    "lowerBound": low,
                    "upperBound": high,
                }
                options["numPartitions"] = self.database.connections
        decoded = {
            f.name: from_json(named(f.name), f.dataType) for f in _nested_fields(fields)
        }
        return self._load(spark, **options).withColumns(decoded)

    def _writer(self, df: DataFrame):
        return df.write.format("jdbc").options(
            dbtable=self.name,
            numPartitions=self.database.connections,
            batchsize=self.database.batch_size,
            **self.database.connection_options(),
        )

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        return spark.read.load(
            format="jdbc", **options, **self.database.connection_options()
        )

    def _select(self, spark: SparkSession, *aggregates: str) -> Row:
        """Push aggregate expressions down to the database, and return the result row."""
        columns = ", ".join(
            f"{expr} AS result_{i}" for i, expr in enumerate(aggregates)
        )
        return self._load(spark, query=f"SELECT {columns} FROM {self.name}").collect()[
            0
        ]


class Transaction:
    """A group of writes to one database that are committed together.

    Each Spark task commits its own rows, so losing an executor just after a commit causes duplicate
    inserts. Tasks therefore write to a staging table, which is reloaded on a row count mismatch,
    and the database itself copies the rows into the target table. With transactional DDL, as in
    PostgreSQL, readers never see a missing or partially loaded table.
    """

    def __init__(self, spark: SparkSession, database: Database):
        self._spark = spark
        self._database = database
        self._dialect = _dialect(spark, database)
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._connection = self._dialect.createConnectionFactory(
            self._options("none")
        ).apply(-1)
        self._staged: list[DatabaseTable] = []
        self._statements: list[str] = []

    def has_table(self, table: DatabaseTable) -> bool:
        """Return whether a table exists, ignoring this transaction's pending writes."""
        return self._jdbc.JdbcUtils.tableExists(
            self._connection, self._options(table.name)
        )

    def save(self, table: DatabaseTable, df: DataFrame, mode: str) -> int:
        """Stage a write with the given Spark save mode, and return its row count."""
        json_columns = {
            f.name: to_json(named(f.name)) for f in _nested_fields(df.schema)
        }
        encoded = df.withColumns(json_columns)
        exists = self.has_table(table)
        if exists and mode == "errorifexists":
            # Let Spark raise the same error as it does for any other table type.
            table._writer(encoded).save(mode=mode)
        staging = table.side_table(f"staged_{uuid.uuid4().hex[:8]}")
        # Materialize first, so that the JDBC connection limit does not cap upstream parallelism.
        materialized = materialize(encoded)
        row_count = self._stage(materialized, staging)
        if exists and mode == "overwrite":
            self._statements.append(self._dialect.dropTable(table.name))
        if not exists or mode == "overwrite":
            self._statements.append(self._definition(table, materialized))
        columns = ", ".join(map(self._dialect.quoteIdentifier, df.columns))
        insert_sql = (
            f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging.name}"
        )
        self._statements.append(insert_sql)
        return row_count

    def publish(self) -> None:
        """Commit all staged writes atomically, rolling back on failure."""
        self._connection.setAutoCommit(False)
        try:
            for statement in self._statements:
                self._connection.createStatement().executeUpdate(statement)
            self._connection.commit()
        finally:
            self._connection.rollback()
            self._connection.setAutoCommit(True)

    def close(self) -> None:
        """Drop this transaction's remaining staging tables and close the connection."""
        try:
            for staging in filter(self.has_table, self._staged):
                drop_sql = self._dialect.dropTable(staging.name)
                self._connection.createStatement().executeUpdate(drop_sql)
        finally:
            self._connection.close()

    def _stage(self, df: DataFrame, staging: DatabaseTable) -> int:
        self._staged.append(staging)
        expected_count = df.count()
        for _ in range(_MAX_ATTEMPTS):
            staging._writer(df).save(mode="overwrite")
            actual_count = staging.row_count(self._spark)
            if actual_count == expected_count:
                return expected_count
            log.warning(
                "sent %d rows to %s but it has %d",
                expected_count,
                staging.name,
                actual_count,
            )
        raise RuntimeError(
            f"table {staging.name} does not hold exactly the rows that were sent"
        )

    def _definition(self, table: DatabaseTable, df: DataFrame) -> str:
        """Return the CREATE TABLE statement that Spark would generate."""
        options = self._options(table.name)
        columns = self._jdbc.JdbcUtils.schemaString(
            self._dialect, df._jdf.schema(), False, options.createTableColumnTypes()
        )
        return f"CREATE TABLE {table.name} ({columns}) {options.createTableOptions()}"

    def _options(self, table_name: str):
        settings = {**self._database.connection_options(), "dbtable": table_name}
        return self._jdbc.JdbcOptionsInWrite(
            self._spark._jvm.PythonUtils.toScalaMap(settings)
        )
