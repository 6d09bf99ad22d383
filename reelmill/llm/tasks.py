"""Helpers for running vectorised code on text columns in Spark tasks, in size-bounded slices."""

import io
import threading
import zipfile
from collections.abc import Callable
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from reelmill import filesystem
from reelmill.workspace import scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_DISTRIBUTION_LOCK = threading.Lock()


@cache
def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors via the shared scratch directory. Later calls are no-ops.

    A package loaded from an archive was already distributed with ``--py-files`` and is skipped.
    """
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            path = scratch_path(spark, _ARCHIVE_NAME)
            filesystem.create_file(spark, path, _zip_package())
            sc.addPyFile(path)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat byte view of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using the replacement character for invalid UTF-8."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into binary values at ``offsets``, which are in elements, not bytes."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap an array as a single-row list column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 to the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_batch_ranges(
    offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[int, int]]:
    """Yield index ranges covering about ``batch_size`` elements each, never splitting a value."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // batch_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of about ``slice_bytes`` bytes."""
    return (
        values[start:stop]
        for start, stop in iter_batch_ranges(to_bytes(values)[1], slice_bytes)
    )


def make_sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``slice_bytes`` bytes."""
    distribute_package(spark)

    @arrow_udf(return_type)
    def sliced_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(func, iter_slices(values, slice_bytes))
        pa.default_memory_pool().release_unused()

    # Prevent Spark from re-evaluating the UDF for every expression or filter that uses its result.
    return sliced_udf.asNondeterministic()


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers; for hashes, sorting is faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
