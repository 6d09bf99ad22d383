"""Executor-side aggregations for the bias model, run on one user block or one film shard.

A block holds all ratings of its users, so user offsets are computed locally. A film's offset needs
partial aggregates from all blocks, which are merged in the film's shard.

Like ``operators.kernels``, this module is pickled by value and shipped with the tasks that use it.
"""

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelmill.operators.kernels import packed, hash_to_shards, unpacked

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _aggregate_ratings(ratings: pa.Table, *keys: str) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by the rating count and rating sum per key."""
    groups = ratings.group_by(list(keys), use_threads=False)
    totals = groups.aggregate([("rating", "count"), ("rating", "sum")])
    sorted_totals = totals.sort_by([(key, "ascending") for key in keys])
    return [
        sorted_totals[name].to_numpy() for name in (*keys, "rating_count", "rating_sum")
    ]


def _totals_to_table(*totals: np.ndarray) -> pa.Table:
    return pa.table(
        list(totals), names=["id", "rating_count", "unexplained", "rating_sum"]
    )


def _unpack_ratings(payload: pa.BinaryScalar, shard_count: int) -> pa.RecordBatch:
    user_ids, film_ids, ratings = unpacked(payload.as_py())
    columns = [
        user_ids,
        film_ids,
        ratings.view(float),
        hash_to_shards(film_ids, shard_count),
    ]
    return pa.record_batch(columns, names=["user_id", "movie_id", "rating", "shard"])


def pack_block(payloads: pa.Table, shard_count: int) -> pa.Table:
    """Pack a block's ratings into one row: user totals, film totals and film indices by user."""
    ratings = pa.Table.from_batches(
        [_unpack_ratings(p, shard_count) for p in payloads["parcel"]]
    )
    user_totals = _aggregate_ratings(ratings, "user_id")
    shards, *film_totals = _aggregate_ratings(ratings, "shard", "movie_id")
    film_idx = pc.index_in(ratings["movie_id"], pa.array(film_totals[0])).to_numpy()
    film_idx = film_idx[np.argsort(ratings["user_id"].to_numpy())].astype(np.int64)
    del ratings
    payload = packed(film_idx, shards, *user_totals, *film_totals)
    return pa.table({"block": payloads["block"][:1], "parcel": [payload]})


def _merge_film_totals(payloads: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return a shard's merged per-film totals and each payload's film indices into them."""
    ids, counts, *sums = zip(*map(unpacked, payloads["parcel"].to_pylist()))
    encoded_ids = pa.array(np.concatenate(ids)).dictionary_encode()
    film_idx = encoded_ids.indices.to_numpy()
    totals = [
        encoded_ids.dictionary.to_numpy(),
        np.bincount(film_idx, np.concatenate(counts)).astype(np.int64),
        *(
            np.bincount(film_idx, np.concatenate(partials).view(float))
            for partials in sums
        ),
    ]
    return totals, np.split(
        film_idx, np.cumsum([len(film_ids) for film_ids in ids])[:-1]
    )


def aggregate_film_totals(payloads: pa.Table) -> pa.Table:
    """Merge a shard's partial aggregates from the final iteration into one row per film."""
    totals, _ = _merge_film_totals(payloads)
    return _totals_to_table(*totals)


class _RatingStats:
    """Rating counts, rating sums and residual sums per user or per film within one block."""

    def __init__(
        self, ids: np.ndarray, counts: np.ndarray, sums: np.ndarray, mean: float
    ):
        self.ids = ids
        self.counts = counts
        self.sums = sums.view(float)
        self.unexplained = self.sums - counts * mean


@dataclass(frozen=True)
class BiasIteration:
    """One training iteration. ``split_users`` holds offsets for users too active for one block."""

    mean: float
    damping: float
    split_users: Mapping[int, float] = field(default_factory=dict)
    is_last: bool = False

    def user_totals(self, block: pa.Table, offsets: pa.Table | None) -> pa.Table:
        """Aggregate a block's ratings per user, with residuals after subtracting film offsets."""
        users, _, _ = self._explain(block, offsets)
        return _totals_to_table(users.ids, users.counts, users.unexplained, users.sums)

    def film_parcels(self, block: pa.Table, offsets: pa.Table | None) -> pa.Table:
        """Sum each film's residuals after subtracting user offsets, packing one payload per shard.

        The raw rating sums never change, so they are only sent in the final iteration.
        """
        _, films, shards = self._explain(block, offsets)
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        sums = [films.unexplained, films.sums] if self.is_last else [films.unexplained]
        shard_arrays = (
            np.split(a, shard_starts[1:]) for a in (films.ids, films.counts, *sums)
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shard_starts)),
                "shard": shards[shard_starts].astype(np.int32),
                "parcel": list(map(packed, *shard_arrays)),
            }
        )

    def film_offsets(self, payloads: pa.Table) -> pa.Table:
        """Replace each payload in a shard with the offsets of its films, preserving their order."""
        (_, counts, residual_sums, *_), payload_indices = _merge_film_totals(payloads)
        offsets = residual_sums / (counts + self.damping)
        packed_offsets = [packed(offsets[film_idx]) for film_idx in payload_indices]
        return payloads.drop_columns("parcel").append_column("parcel", [packed_offsets])

    def _explain(
        self, block: pa.Table, offsets: pa.Table | None
    ) -> tuple[_RatingStats, _RatingStats, np.ndarray]:
        """Fit a block's user offsets given the film ``offsets`` and compute the residual sums.

        If ``offsets`` is None, all user and film offsets are zero.
        """
        film_idx, shards, *totals = unpacked(block["parcel"][0].as_py())
        users = _RatingStats(*totals[:3], self.mean)
        films = _RatingStats(*totals[3:], self.mean)
        if offsets is not None:
            payloads = offsets.sort_by("shard")["parcel"].to_pylist()
            film_offsets = np.concatenate([unpacked(p)[0] for p in payloads]).view(
                float
            )
            user_starts = np.cumsum(users.counts) - users.counts
            users.unexplained -= np.add.reduceat(film_offsets[film_idx], user_starts)
            user_offsets = users.unexplained / (users.counts + self.damping)
            for user_id, offset in self.split_users.items():
                user_offsets[users.ids == user_id] = offset
            films.unexplained -= np.bincount(
                film_idx, np.repeat(user_offsets, users.counts)
            )
        return users, films, shards
