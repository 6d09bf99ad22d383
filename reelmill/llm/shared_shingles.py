"""Reduce a corpus's shingle sets to their shared shingles, so joins need not shuffle the texts.

Most shingles occur in only one set, and affect similarity only through the set's size. The rest
are grouped into *bundles* of shingles that occur in exactly the same sets, so two near duplicates
share one bundle rather than hundreds of shingles. Overlap is the total weight of common bundles.

This takes two shuffles. Each *batch* of a few thousand sets sends its shingles in one request per
hash *bucket*, and the buckets respond with those that are shared. Within the shuffles a set is
identified only by its index in the batch, so each shingle costs ten bytes of shuffle data.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelmill.llm.rows import row_key
from reelmill.llm.shingles import shingle_sets
from reelmill.llm.tasks import (
    lengths_to_offsets,
    from_bytes,
    splitmix64,
    make_sliced_udf,
    iter_slices,
    text_or_empty,
    to_bytes,
)
from reelmill.operators.sizing import get_shuffle_partitions
from reelmill.workspace import materialize

_SLICE_BYTES = 4 * 2**20
_SHINGLES_PER_BUCKET = 2_000_000
_MAX_CACHED_SETS = 200_000
# Sample one occurrence in this many to detect hot shingles. This affects only partitioning.
_PROBE_RATE = 256
_HOT_SHARE_OF_BUCKET = 1 / 4
_LEAST_HOT_PROBES = 4
_MAX_HOT_SHINGLES = 1_000_000
_HOT_SHINGLE_FREQUENCY = 2**31 - 1
_SETS_PER_BATCH = 2**16

_SET_DTYPE = np.dtype([("key", "V16"), ("size", "<i8")])
_BUNDLE_COUNT_DTYPES = {
    "owners": "<u2",
    "holders": "<i4",
    "bundles": "<i8",
    "weights": "<i4",
}
# One request per batch, and its response, also carries the batch's set metadata in ``sets``.
_REQUEST_SCHEMA = (
    "bucket int, batch bigint, sets binary, owners binary, shingles binary"
)
_RESPONSE_SCHEMA = (
    "batch bigint, sets binary, received bigint, "
    + " binary, ".join(_BUNDLE_COUNT_DTYPES)
    + " binary"
)
_BUNDLED_SET_SCHEMA = (
    "key binary, size bigint, shared bigint, bundles array<bigint>, weights array<int>"
)


def _summarise_texts(texts: pa.Array, width: int) -> pa.Array:
    sets = shingle_sets(texts, width)
    keys = [xxh3_128_digest(shingles) for shingles in sets]
    samples = [
        shingles[shingles % _PROBE_RATE == key[0]].view(np.int64)
        for shingles, key in zip(sets, keys)
    ]
    columns = [
        keys,
        [len(shingles) for shingles in sets],
        pa.array(samples, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["key", "size", "probes"])


def summarise_sets(docs: DataFrame, width: int) -> DataFrame:
    """Materialise each document's ``row`` key with its set's 128-bit ``key`` and ``size``."""
    return_type = "struct<key: binary, size: bigint, probes: array<bigint>>"
    summary_udf = make_sliced_udf(
        docs.sparkSession,
        partial(_summarise_texts, width=width),
        return_type,
        _SLICE_BYTES,
    )
    summaries = docs.select(
        row_key().alias("row"), summary_udf(text_or_empty()).alias("summary")
    )
    return materialize(summaries.select("row", "summary.*"))


def _is_in(shingles: np.ndarray, hot: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(shingles), pa.array(hot)).to_numpy(zero_copy_only=False)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _unpack_column(column: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    return np.concatenate([to_bytes(chunk)[0] for chunk in column.chunks]).view(dtype)


def _aggregate_weights(
    columns: dict[str, np.ndarray], keys: list[str]
) -> dict[str, np.ndarray]:
    """Group by ``keys``, sum ``weights``, and sort the result by ``keys``."""
    table = (
        pa.table(columns)
        .group_by(keys, use_threads=False)
        .aggregate([("weights", "sum")])
    )
    table = table.rename_columns([*keys, "weights"]).sort_by(
        [(c, "ascending") for c in keys]
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def _pack_bucket_requests(
    sets: dict[bytes, np.ndarray], batch_id: int, buckets: int, hot: np.ndarray
) -> dict:
    """Pack shingles into one row per bucket, routing hot shingles by batch id to avoid skew."""
    set_metadata = np.array(
        [(key, len(shingles)) for key, shingles in sets.items()], _SET_DTYPE
    )
    shingles = np.concatenate(list(sets.values()))
    set_indices = (
        np.arange(len(sets))
        .astype(_BUNDLE_COUNT_DTYPES["owners"])
        .repeat(set_metadata["size"])
    )
    bucket_ids = ((shingles >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    bucket_ids[_is_in(shingles, hot)] = batch_id % buckets
    order = np.argsort(bucket_ids, kind="stable")
    offsets = _run_bounds(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
        "batch": np.full(len(offsets) - 1, batch_id),
        "sets": [set_metadata.tobytes(), *[b""] * (len(offsets) - 2)],
        "owners": from_bytes(set_indices[order], offsets),
        "shingles": from_bytes(shingles[order], offsets),
    }


def _partition_shingles(
    documents: Iterator[pa.RecordBatch], width: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Route shingles to their buckets, deduplicating sets within the task with a bounded cache."""
    seen_keys: set[bytes] = set()
    batch_id = TaskContext.get().partitionId()
    for rows in documents:
        for start in range(0, len(rows), _SETS_PER_BATCH):
            for texts in iter_slices(
                rows["text"].slice(start, _SETS_PER_BATCH), _SLICE_BYTES
            ):
                keyed = (
                    (xxh3_128_digest(shingles), shingles)
                    for shingles in shingle_sets(texts, width)
                )
                if new_sets := {
                    key: shingles
                    for key, shingles in keyed
                    if len(shingles) and key not in seen_keys
                }:
                    batch_id = xxh3_64_intdigest(b"".join(new_sets), seed=batch_id) >> 1
                    yield pa.record_batch(
                        _pack_bucket_requests(new_sets, batch_id, buckets, hot.value)
                    )
                if len(seen_keys) > _MAX_CACHED_SETS:
                    seen_keys.clear()
                seen_keys.update(new_sets)


def _count_bucket_bundles(
    received: Iterator[pa.RecordBatch], hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a response row for each request, with its shingle counts by set and bundle."""
    if not (batches := list(received)):
        return
    requests = pa.Table.from_batches(batches)
    sizes = pc.binary_length(requests["shingles"]).to_numpy().astype(np.int64) // 8
    shingles = _unpack_column(requests["shingles"], "<u8")
    order = np.argsort(shingles)
    offsets = _run_bounds(shingles[order])
    counts = np.diff(offsets)
    distinct = shingles[order[offsets[:-1]]]
    is_hot = _is_in(distinct, hot.value)
    is_shared = is_hot | (counts > 1)
    order = order[is_shared.repeat(counts)]
    counts = counts[is_shared]
    distinct = distinct[is_shared]
    is_hot = is_hot[is_shared]

    # A bundle id sums the hashes of the sets containing it. Each hot shingle is its own bundle.
    request_indices = np.arange(len(sizes), dtype=np.int32).repeat(sizes)[order]
    set_indices = _unpack_column(requests["owners"], _BUNDLE_COUNT_DTYPES["owners"])[
        order
    ]
    set_hashes = splitmix64(
        requests["batch"].to_numpy().view(np.uint64)[request_indices] + set_indices
    )
    bundle_ids = np.where(
        is_hot, distinct, np.add.reduceat(set_hashes, lengths_to_offsets(counts)[:-1])
    )
    bundle_counts = {
        "parcel": request_indices,
        "holders": np.where(is_hot, _HOT_SHINGLE_FREQUENCY, counts).repeat(counts),
        "bundles": bundle_ids.view(np.int64).repeat(counts),
        "owners": set_indices,
    }
    bundle_counts = _aggregate_weights(
        {**bundle_counts, "weights": np.ones(len(order), np.int32)}, list(bundle_counts)
    )
    request_offsets = np.searchsorted(
        bundle_counts["parcel"], np.arange(len(sizes) + 1)
    )
    packed = {
        name: from_bytes(
            bundle_counts[name].astype(_BUNDLE_COUNT_DTYPES[name]), request_offsets
        )
        for name in _BUNDLE_COUNT_DTYPES
    }
    metadata = {"batch": requests["batch"], "sets": requests["sets"], "received": sizes}
    yield from pa.table(metadata | packed).to_batches()


def _merge_bucket_responses(answers: pa.Table) -> pa.Table:
    """Merge all bucket responses for one batch into one row per set."""
    sets = _unpack_column(answers["sets"], _SET_DTYPE)
    if pc.sum(answers["received"]).as_py() != sets["size"].sum():
        raise RuntimeError(
            "a repeated task read its documents in another order; store them first"
        )
    bundle_counts = {
        name: _unpack_column(answers[name], dtype)
        for name, dtype in _BUNDLE_COUNT_DTYPES.items()
    }
    bundle_counts = _aggregate_weights(bundle_counts, ["owners", "holders", "bundles"])
    offsets = np.searchsorted(bundle_counts["owners"], np.arange(len(sets) + 1))
    return pa.table(
        {
            "key": sets["key"].tolist(),
            "size": sets["size"],
            "shared": np.diff(lengths_to_offsets(bundle_counts["weights"])[offsets]),
            "bundles": pa.ListArray.from_arrays(offsets, bundle_counts["bundles"]),
            "weights": pa.ListArray.from_arrays(
                offsets, bundle_counts["weights"].astype(np.int32)
            ),
        }
    )


def _plan_buckets(summaries: DataFrame) -> tuple[int, np.ndarray]:
    """Choose the number of buckets, and find the hot shingles that would skew them."""
    total = summaries.agg(F.sum("size")).first()[0] or 0
    buckets = max(ceil(total / _SHINGLES_PER_BUCKET), get_shuffle_partitions(summaries))
    min_count = max(
        total / buckets * _HOT_SHARE_OF_BUCKET / _PROBE_RATE, _LEAST_HOT_PROBES
    )
    sample_counts = (
        summaries.select(explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    hot = (
        sample_counts.filter(col("count") >= min_count)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_SHINGLES)
    )
    return buckets, np.array([row.shingle for row in hot.collect()], np.int64).view(
        np.uint64
    )


def find_shared_bundles(docs: DataFrame, summaries: DataFrame, width: int) -> DataFrame:
    """Return each non-empty set's ``key``, ``size`` and ``shared`` shingle count.

    A set may appear more than once. Its ``bundles`` are sorted by ascending frequency, in an order
    consistent across all sets, and ``weights`` gives the number of shingles in each bundle.
    """
    buckets, hot_shingles = _plan_buckets(summaries)
    hot = docs.sparkSession.sparkContext.broadcast(hot_shingles)
    return (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(
            partial(_partition_shingles, width=width, buckets=buckets, hot=hot),
            _REQUEST_SCHEMA,
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_count_bucket_bundles, hot=hot), _RESPONSE_SCHEMA)
        .groupBy("batch")
        .applyInArrow(_merge_bucket_responses, _BUNDLED_SET_SCHEMA)
    )
