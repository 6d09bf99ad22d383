"""Versioned tables with atomic commits, so that a job can safely overwrite a table it reads.

Each commit writes a new numbered Parquet directory, which becomes visible once its commit marker
exists. An interrupted write leaves an uncommitted directory that readers skip. Nothing is renamed
or deleted, so commits are also atomic on object stores. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, lit

from reelmill import filesystem
from reelmill.operators.dedup import dedup_keep_last

_COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A versioned table, with any auxiliary tables that must be committed atomically with it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self) -> list[int]:
        names = filesystem.list_directory(self.spark, self.path)
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{10}", name)]

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def versions(self) -> Iterator[str]:
        """Yield the directories of committed versions, newest first."""
        for version in reversed(self._numbers()):
            if filesystem.exists(
                self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
            ):
                yield self._folder(version)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.versions())

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version's directory, and commit it if the block exits without an error."""
        version_dir = self._folder(max(self._numbers(), default=0) + 1)
        yield version_dir
        filesystem.create_marker(self.spark, f"{version_dir}/{_COMMIT_MARKER}")

    def commit(self, **parts: DataFrame) -> None:
        """Commit a new version. The ``rows`` part is the main table; others are auxiliary."""
        with self.new_version() as version_dir:
            for name, df in parts.items():
                df.write.parquet(f"{version_dir}/{name}")

    def read_all(self, part: str) -> DataFrame:
        """Read the union of ``part`` across all committed versions that contain it."""
        paths = (f"{version_dir}/{part}" for version_dir in self.versions())
        return self.spark.read.parquet(
            *(p for p in paths if filesystem.exists(self.spark, p))
        )

    def read(self, part: str = "rows") -> DataFrame:
        """Read ``part`` from the latest committed version."""
        version_dir = next(self.versions(), None)
        if version_dir is None:
            raise FileNotFoundError(f"no complete version of the table at {self.path}")
        return self.spark.read.parquet(f"{version_dir}/{part}")


class KeyedTable:
    """A merge-on-read table with one row per key, for frequent small upserts, as in streaming.

    An upsert writes only the changed rows as a delta, and reads return the latest row per key.
    After ``max_updates`` deltas, the table is compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_updates: int = 16
    ):
        self._table = VersionedTable(spark, path)
        self._keys = list(keys)
        self._max_updates = max_updates

    def _layers(self) -> list[str]:
        """Return the paths of the latest snapshot and subsequent deltas, oldest first."""
        delta_paths = []
        for version_dir in self._table.versions():
            if filesystem.exists(self._table.spark, f"{version_dir}/rows"):
                return [f"{version_dir}/rows", *reversed(delta_paths)]
            delta_paths.append(f"{version_dir}/changes")
        return []

    def _newest(
        self, layer_paths: Sequence[str], *pending_deltas: DataFrame
    ) -> DataFrame:
        reader = self._table.spark.read
        snapshot = reader.parquet(layer_paths[0])
        deltas = [
            *map(reader.schema(snapshot.schema).parquet, layer_paths[1:]),
            *pending_deltas,
        ]
        if not deltas:
            return snapshot
        indexed_deltas = (
            df.withColumn("_layer", lit(i)) for i, df in enumerate(deltas)
        )
        changes = reduce(DataFrame.unionByName, indexed_deltas)
        join_condition = [equal_null(f"old.{key}", f"new.{key}") for key in self._keys]
        unchanged = snapshot.alias("old").join(
            changes.alias("new"), join_condition, "left_anti"
        )
        return unchanged.unionByName(
            dedup_keep_last(changes, self._keys, "_layer").drop("_layer")
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._table.exists()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._table.commit(rows=df)

    def upsert(self, changes: DataFrame) -> None:
        """Idempotently upsert ``changes``, which must have one row per key."""
        layer_paths = self._layers()
        if not layer_paths:
            self.replace(changes)
        elif len(layer_paths) <= self._max_updates:
            self._table.commit(changes=changes)
        else:
            self.replace(self._newest(layer_paths, changes))

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        layer_paths = self._layers()
        return self._newest(layer_paths) if layer_paths else self._table.read()
