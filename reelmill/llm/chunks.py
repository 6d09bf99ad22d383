"""Cache token ids by chunk to avoid re-tokenizing repeated words.

Byte-level tokenizers pre-tokenize text with ``SPLIT_PATTERN``, which always starts a new piece at a
space followed by non-whitespace, and at an ASCII non-letter that follows an ASCII letter. Splitting
text into chunks at these boundaries and concatenating their ids matches encoding the whole text.
"""

import os
from collections.abc import Callable, Iterable, Sequence
from struct import pack

import numpy as np
import pyarrow as pa

from reelmill.llm.tasks import from_bytes, to_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 * 2**20

# Lead bytes of multi-byte UTF-8 whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_NEVER_SPACE = np.array(
    [byte > 0x20 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)

_REMEMBERED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 48
_CHUNKS_PER_CALL = 256


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _chunk_bounds(
    data: np.ndarray, text_offsets: np.ndarray, can_start_chunk: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[space_offsets[_IS_NEVER_SPACE[data[space_offsets + 1]]]] = True
    # Do not split at a text's final space here: the lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    is_boundary[word_ends[can_start_chunk[data[word_ends]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Encodes texts with ``encode_chunks``, storing the results in a bounded cache.

    ``special_chars`` lists the characters used in special tokens, which must not be split.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]],
        special_chars: str = "",
    ):
        self._encode_chunks = encode_chunks
        self._may_start = np.array(
            [b < 0x80 and chr(b) not in special_chars for b in range(256)]
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_bytes(texts)
        chunk_offsets = _chunk_bounds(data, text_offsets, self._may_start)
        chunks = from_bytes(data, chunk_offsets).dictionary_encode()
        packed_ids = self._packed_ids(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = to_bytes(
            pa.array(packed_ids, pa.large_binary()).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_CHUNKS:
            # Evict the newest entries first, since common words tend to be cached early.
            while len(self._known) > _REMEMBERED_CHUNKS * 3 // 4:
                self._known.popitem()
        packed_ids = list(map(self._known.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch_indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            texts = [chunks[i].decode(errors="replace") for i in batch_indices]
            for i, ids in zip(batch_indices, self._encode_chunks(texts), strict=True):
                packed_ids[i] = pack(f"<{len(ids)}I", *ids)
                if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                    self._known[chunks[i]] = packed_ids[i]
        return packed_ids
