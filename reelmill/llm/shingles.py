"""Vectorised word shingling, producing a set of 64-bit hashes per text."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelmill.llm.tasks import lengths_to_offsets, distinct, splitmix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Leading or trailing whitespace produces an empty word, which must be dropped.
    empty_indices = np.flatnonzero(codes == words.dictionary.index(b"").as_py())
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return hashes[np.delete(codes, empty_indices)], offsets - np.searchsorted(
        empty_indices, offsets
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for i in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[i : i + count]
    return splitmix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than ``width`` words
    forms a single shingle, and a text with no words has none.
    """
    word_hashes, offsets = _hash_words(texts)
    shingle_hashes = _hash_shingles(word_hashes, width)
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= width:
            sets.append(distinct(shingle_hashes[start : stop - width + 1]))
        else:
            sets.append(_hash_shingles(word_hashes[start:stop], max(stop - start, 1)))
    return sets
