"""Array computations that run inside tasks, each on an input of bounded size.

The module travels with the tasks that use it, so executors need NumPy and PyArrow but not this
library.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCTS_PER_STEP = 100_000
_PACK_BUFFER_BYTES = 48 * 2**20


def packed(*arrays: np.ndarray) -> bytes:
    """Compress arrays of 64-bit numbers into one value, at a fraction of their size as rows."""
    words = np.concatenate(
        [[len(arrays), *map(len, arrays)], *(a.view(np.int64) for a in arrays)]
    )
    # Bytes of equal significance are alike, so they compress best side by side.
    planes = words.view(np.uint8).reshape(-1, 8).T.copy()
    return planes.size.to_bytes(8, "little") + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def unpacked(parcel: bytes) -> list[np.ndarray]:
    """Undo ``packed``. All arrays come back as integers; ``view(float)`` restores the others."""
    planes = pa.decompress(parcel[8:], int.from_bytes(parcel[:8], "little"), "zstd")
    words = (
        np.stack(np.frombuffer(planes, np.uint8).reshape(8, -1), axis=1)
        .view(np.int64)
        .ravel()
    )
    start = words[0] + 1
    return np.split(words[start:], np.cumsum(words[1 : start - 1]))


def _random_ranks(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Map node ids one-to-one onto ranks that look random and differ from seed to seed."""
    ranks = nodes.view(np.uint64)
    for multiplier in np.random.default_rng(seed).integers(
        2**64, size=2, dtype=np.uint64
    ):
        ranks = ranks * (multiplier | 1)
        ranks ^= ranks >> 32
    return ranks.view(np.int64)


def _min_connected_node(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Give each of ``size`` nodes the lowest node that the edges connect it to."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return root


def _group_batches(
    batches: Iterator[pa.RecordBatch],
    limit: int,
    size: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[list[pa.RecordBatch]]:
    """Group batches, closing a group once its ``size``, by default in rows, exceeds the limit."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += size(batch)
        if count > limit:
            yield held
            held, count = [], 0
    if held:
        yield held


def pack_rows_by_key(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of 64-bit numbers, without nulls, into parcels by their first column."""
    for batches in _group_batches(rows, _PACK_BUFFER_BYTES, lambda batch: batch.nbytes):
        table = pa.Table.from_batches(batches)
        order = np.argsort(table[0].to_numpy(), kind="stable")
        keys, *columns = (column.to_numpy()[order] for column in table.columns)
        cuts = np.flatnonzero(np.diff(keys)) + 1
        parcels = list(map(packed, *(np.split(column, cuts) for column in columns)))
        yield pa.record_batch(
            {table.column_names[0]: keys[np.append(0, cuts)], "parcel": parcels}
        )


def hash_to_shards(ids: np.ndarray, count: int) -> np.ndarray:
    """Deal ids evenly over ``count`` shards, the same way in every task."""
    return _random_ranks(ids, seed=0) % count


def local_stars(
    edges: Iterator[pa.RecordBatch], seed: int, edges_per_forest: int
) -> Iterator[pa.RecordBatch]:
    """Rewrite edges so that every node points at the lowest-ranked node they connect it to."""
    for batches in _group_batches(edges, edges_per_forest):
        ends = np.concatenate(
            [side.to_numpy() for side in pa.Table.from_batches(batches).columns]
        )
        ranks, first, codes = np.unique(_random_ranks(ends, seed), True, True)
        root = _min_connected_node(*np.split(codes, 2), len(ranks))
        yield pa.record_batch(
            {"node": ends[first], "root": ends[first][root], "rank": ranks[root]}
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _count_cooccurrences(
    codes: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, needed: np.ndarray
) -> Iterator[np.ndarray]:
    """Count the baskets in which each anchor meets each other item, a few anchors at a time.

    ``codes`` holds all baskets end to end, each starting with its ``anchors`` items. Those meet the
    rest of the basket or, if there is no rest, each other. Yields rows of anchor, other item and
    count, where the count is at least what is ``needed`` for the anchor.
    """
    ends = np.cumsum(lengths)
    places = _concat_ranges(ends - lengths, anchors)
    rests = np.repeat(ends - lengths + anchors, anchors)
    stops = np.repeat(ends, anchors)
    firsts = np.where(rests < stops, rests, places + 1)
    order = np.argsort(codes[places])
    anchor, firsts, tails = codes[places][order], firsts[order], (stops - firsts)[order]
    work = np.cumsum(np.bincount(anchor, tails))
    cuts = np.flatnonzero(np.diff(work[anchor] // _PRODUCTS_PER_STEP)) + 1
    for some, first, tail in zip(
        *(np.split(each, cuts) for each in (anchor, firsts, tails))
    ):
        cells = np.repeat(some.astype(np.int64) << 32, tail)
        cells, counts = np.unique(
            cells | codes[_concat_ranges(first, tail)], return_counts=True
        )
        enough = np.flatnonzero(counts >= needed[cells >> 32])
        yield np.stack([*np.divmod(cells[enough], 1 << 32), counts[enough]])


def pack_rows_by_tile(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the rows that are bound for the same tile into parcels."""
    for batches in _group_batches(rows, _PACK_BUFFER_BYTES, lambda batch: batch.nbytes):
        table = pa.Table.from_batches(batches)
        tiles = table["low"].to_numpy() << 32 | table["high"].to_numpy()
        order = np.argsort(tiles)
        table = table.take(order)
        firsts = np.flatnonzero(np.diff(tiles[order], prepend=-1))

        lengths, listed = (
            pc.list_value_length(table[c]).to_numpy() for c in ("item", "facts")
        )
        facts = pc.list_flatten(table["facts"]).flatten()
        cuts = firsts[1:]
        columns = [
            np.split(lengths.astype(np.int64), cuts),
            np.split(table["anchors"].to_numpy().astype(np.int64), cuts),
            np.split(
                pc.list_flatten(table["item"]).to_numpy(), np.cumsum(lengths)[cuts - 1]
            ),
            *(np.split(fact.to_numpy(), np.cumsum(listed)[cuts - 1]) for fact in facts),
        ]
        low, high = np.divmod(tiles[order[firsts]], 1 << 32)
        yield pa.record_batch(
            {"low": low, "high": high, "parcel": list(map(packed, *columns))}
        )


class _TileItems:
    """The items of a tile, coded 0, 1, ..., and what is known of their whole audiences.

    The ``listed`` items, whose ``size`` and ``flags`` are given, get the lowest codes.
    """

    def __init__(
        self,
        entries: np.ndarray,
        listed: np.ndarray,
        size: np.ndarray,
        flags: np.ndarray,
    ):
        coded = pa.array(np.concatenate([listed, entries])).dictionary_encode()
        self.listed = len(listed)
        self.ids, self.codes = (
            coded.dictionary.to_numpy(),
            coded.indices.to_numpy()[self.listed :],
        )
        self.size, self.flags = np.zeros((2, len(self.ids)), np.int64)
        self.size[: self.listed], self.flags[: self.listed] = size, flags

    def flagged(self, item: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Count the flagged members that both items have."""
        return np.bitwise_count(self.flags[item] & self.flags[other]).astype(np.int64)

    def best(self, pairs: np.ndarray, top: int) -> np.ndarray:
        """Keep each item's ``top`` pairs."""
        item, other, shared = pairs
        similarity = shared / (self.size[item] + self.size[other] - shared)
        order = np.lexsort((self.ids[other], -similarity, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        return pairs[:, order[place < top]]


def count_tile_overlaps(tile: pa.Table, min_shared: int, top: int) -> pa.Table:
    """Count one tile's audience overlaps. They are final, so only each item's best are returned."""
    parcels = map(unpacked, tile["parcel"].to_pylist())
    lengths, anchors, entries, *facts = map(np.concatenate, zip(*parcels))
    items = _TileItems(entries, *facts)
    every = np.arange(len(items.ids))
    needed = min_shared - items.flagged(every, every)

    held, room = [], _PRODUCTS_PER_STEP
    for pairs in _count_cooccurrences(items.codes, lengths, anchors, needed):
        pairs[2] += items.flagged(pairs[0], pairs[1])
        pairs = pairs[
            :, (pairs[2] >= min_shared) & (pairs[:2] < items.listed).all(axis=0)
        ]
        held += [pairs, pairs[[1, 0, 2]]]
        room -= pairs.shape[1]
        if room < 0:
            held = [items.best(np.hstack(held), top)]
            room = max(_PRODUCTS_PER_STEP, held[0].shape[1])
    item, other, shared = items.best(np.hstack(held), top)
    return pa.table(
        {
            "item": items.ids[item],
            "other": items.ids[other],
            "sizes": items.size[item] + items.size[other],
            "shared": shared,
        }
    )
