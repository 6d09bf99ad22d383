"""Tables stored as plain Parquet directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from reelmill import filesystem


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table stored at ``path``."""

    path: str

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def side_table(self, suffix: str) -> "ParquetTable":
        """Return an auxiliary table in a hidden subdirectory, deleted along with this table."""
        return ParquetTable(f"{self.path.rstrip('/')}/_load/{suffix}")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""
        return filesystem.exists(spark, self.path)

    def save(self, df: DataFrame, mode: str) -> int:
        """Write with the given Spark save mode, and return the number of rows written."""
        observation = Observation()
        df.observe(observation, count(lit(1)).alias("rows")).write.parquet(
            self.path, mode
        )
        return observation.get["rows"]

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table. Pass ``schema`` to skip schema inference."""
        return (spark.read.schema(schema) if schema else spark.read).parquet(self.path)


@dataclass(frozen=True)
class ParquetFolder:
    """A directory of named Parquet tables."""

    path: str

    def table(self, name: str) -> ParquetTable:
        """Return a reference to the named table, which need not exist yet."""
        return ParquetTable(f"{self.path.rstrip('/')}/{name}")
