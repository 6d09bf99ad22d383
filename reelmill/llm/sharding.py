"""Shard assignment with a permutation-based lookup table (Maglev consistent hashing).

Each shard has its own permutation of the slots in a prime-sized table. The table is filled
round-robin, with each shard taking its next free slot. Slot counts differ by at most one, and
adding or removing a shard moves few rows between the others.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

from reelmill.functions.names import to_name_list, named

TABLE_SIZE = 65_537
# Cap the table size because it is broadcast. It does not grow with the data.
MAX_TABLE_SIZE = 2_000_003


def _iter_slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield each slot once. The table size is prime, so any stride covers all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % size
    stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def fill_slots(shards: int | Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a count or the active shard ids."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % d == 0 for d in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shard_ids) <= size:
        raise ValueError(f"{size} slots cannot be shared among {len(shard_ids)} shards")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _iter_slot_permutation(shard, size)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def build_lookup_table(
    spark: SparkSession, shards: int | Iterable[int], size: int = TABLE_SIZE
) -> DataFrame:
    """Return the lookup table as a DataFrame of ``slot`` and ``shard``."""
    slot_to_shard = from_json(lit(str(fill_slots(shards, size))), "array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    keys: str | Sequence[str] = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using one hash and one lookup per row, without a shuffle.

    Assignment depends only on the keys, so duplicate rows share a shard, as do rows whose keys are
    all null. For skewed keys, add a higher-cardinality column to ``keys``. The row count is
    preserved, including for empty input. Allow about 100 slots per shard to balance within 1%.
    """
    lookup_table = build_lookup_table(df.sparkSession, shards, table_size)
    slot = pmod(xxhash64(*map(named, to_name_list(keys))), lit(table_size)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    sharded = with_slot.join(broadcast(lookup_table), "slot", "left")
    return sharded.select(*map(named, with_slot.columns), "shard")


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows to a new directory, partitioned by ``shard``; large shards span multiple tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
