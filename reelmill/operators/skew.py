"""Salted joins for skewed join keys.

Spark's adaptive skew handling only splits a join when both inputs come directly from a shuffle.
Here one side is nearly always an aggregate on the join key (one row per film or user), so that
optimisation does not apply. Hot keys are detected and salted explicitly instead.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from reelmill.functions.names import to_name_list, named
from reelmill.operators.sizing import (
    partition_count_for_rows,
    fits_broadcast,
    get_shuffle_partitions,
)
from reelmill.operators.sketches import frequent_values

_SALT = "_slice"
_KEY = "_key"

_SALTS_PER_PARTITION = 4
_CLUSTER_ROWS = 1_000_000
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class Salting:
    """The hashes of hot join keys, grouped by their number of salt buckets.

    A key is hot if it holds one task's share of the rows, so there are at most two per task.
    """

    keys: tuple[StructField, ...]
    hot_hashes: Mapping[int, list[int]] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, keys: str | Iterable[str], num_partitions: int | None = None
    ) -> "Salting":
        """Detect keys large enough to fill a shuffle partition, scanning only the key columns."""
        unsalted = cls(tuple(df.schema[name] for name in to_name_list(keys)))
        if fits_broadcast(df):
            return unsalted
        num_partitions = num_partitions or get_shuffle_partitions(df)
        hashes = df.select(unsalted._hash().alias("hash"))
        hashes_by_salt_count = defaultdict(list)
        for value, estimate, total in frequent_values(
            hashes, "hash", 1 / num_partitions
        ).collect():
            required_salts = min(
                estimate / total * num_partitions * _SALTS_PER_PARTITION, estimate
            )
            if required_salts > 1:
                hashes_by_salt_count[2 ** ceil(log2(required_salts))].append(value)
        return cls(unsalted.keys, dict(hashes_by_salt_count))

    @property
    def columns(self) -> list[str]:
        """The join key columns, plus the salt column if there are hot keys."""
        return [key.name for key in self.keys] + ([_SALT] if self.hot_hashes else [])

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is split across multiple salt buckets."""
        return self._slice_count() > 1

    def scatter(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets.

        The salt is derived from the input partition id. This separates even identical rows and,
        unlike a random salt, is deterministic across task retries. If ``by`` is given, the salt is
        derived from that column instead, so rows with the same value share a bucket.
        """
        if not self.hot_hashes:
            return rows
        salt_source = xxhash64(named(by)) if by else spark_partition_id()
        return rows.withColumn(_SALT, pmod(salt_source, self._slice_count()))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows to all of its salt buckets."""
        if not self.hot_hashes:
            return lookup
        return lookup.withColumn(
            _SALT, explode(sequence(lit(0), self._slice_count() - 1))
        )

    def _hash(self) -> Column:
        return xxhash64(*(named(key.name).try_cast(key.dataType) for key in self.keys))

    def _slice_count(self) -> Column:
        counts = (
            when(self._hash().isin(hashes), n) for n, hashes in self.hot_hashes.items()
        )
        return coalesce(*counts, lit(1))


def repartition_with_salt(
    df: DataFrame, keys: str | Iterable[str], salt_by: str | None = None
) -> tuple[DataFrame, Salting]:
    """Repartition by key, keeping the partition size independent of the table size.

    Aggregations and windows whose keys include the returned salting's ``columns`` need no further
    shuffle and little memory. Hot keys are salted (see ``Salting.scatter``). The input is scanned
    more than once.
    """
    num_partitions = partition_count_for_rows(df, _CLUSTER_ROWS)
    salting = Salting.of(df, keys, num_partitions)
    return (
        salting.scatter(df, salt_by).repartition(num_partitions, *salting.columns),
        salting,
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Iterable[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed, to a ``lookup`` with few rows per key.

    The result is the same as a regular join. A lookup within the broadcast threshold is left for
    Spark to broadcast; otherwise hot keys are salted. Detecting them scans the keys of ``rows``.
    If ``rows`` is expensive to compute, pass a cheaper ``key_source`` with the same hot keys.
    With ``null_safe``, null keys match each other.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"cannot salt a {how!r} join; choose from {_JOIN_TYPES}")
    keys = to_name_list(on)
    key_df = rows if key_source is None else key_source
    if null_safe:
        # Wrap the keys in a struct, since structs with null fields compare equal.
        key_struct = struct(*map(named, keys))
        rows, lookup, key_df = (
            df.withColumn(_KEY, key_struct) for df in (rows, lookup, key_df)
        )
        return skew_join(rows, lookup.drop(*keys), _KEY, how, key_source=key_df).drop(
            _KEY
        )
    if fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    salting = Salting.of(key_df, keys)
    return (
        salting.scatter(rows)
        .join(salting.replicate(lookup), salting.columns, how)
        .drop(_SALT)
    )
