"""Split texts into passages and extract character and word-repetition features."""

import string

import numpy as np
import pyarrow as pa

from reelmill.llm.tasks import lengths_to_offsets, distinct, splitmix64, to_bytes

PASSAGE_BYTES = 512


def _build_byte_lookup(*groups: str | bytes) -> np.ndarray:
    """Build a lookup table from each byte to its 1-based group id, or 0 if it is in no group."""
    table = np.zeros(256, np.uint8)
    for group_id, group in enumerate(groups, 1):
        table[list(group.encode() if isinstance(group, str) else group)] = group_id
    return table


_NON_ASCII = bytes(range(0x80, 0x100))
_WORD_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _NON_ASCII,
)
_BYTE_TO_CLASS = _build_byte_lookup(*_WORD_GROUPS, " ", "\n", ".!?", ",;:'\"()-")
_BYTE_TO_SYMBOL = _build_byte_lookup(
    *_WORD_GROUPS, "aeiouAEIOU", *" \n\t", *string.punctuation
)
_CLASSES = int(_BYTE_TO_CLASS.max()) + 1
_SYMBOLS = int(_BYTE_TO_SYMBOL.max()) + 1
# A word's hash is the sum of its byte hashes.
_BYTE_HASH = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint32) * (
    np.arange(256) > 0x20
)

NUM_FEATURES = _SYMBOLS + _CLASSES**2 + 4


def _histograms(
    passage_ids: np.ndarray, values: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        passage_ids * num_bins + values, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)


def _compute_word_stats(
    data: np.ndarray, passage_ids: np.ndarray, passage_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return each passage's word count, consecutive repeat ratio and overall repeat ratio."""
    num_passages = len(passage_offsets) - 1
    is_space = data <= 0x20
    is_boundary = np.concatenate([[True], is_space])
    is_boundary[passage_offsets] = True
    word_starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    word_keys = passage_ids[word_starts] << 32 | np.add.reduceat(
        _BYTE_HASH.take(data), word_starts, dtype=np.uint32
    )
    word_counts = np.bincount(word_keys >> 32, minlength=num_passages)
    consecutive_repeats = np.bincount(
        word_keys[1:][word_keys[1:] == word_keys[:-1]] >> 32, minlength=num_passages
    )
    repeats = word_counts - np.bincount(
        distinct(word_keys) >> 32, minlength=num_passages
    )
    return [
        word_counts,
        consecutive_repeats / np.maximum(word_counts, 1),
        repeats / np.maximum(word_counts, 1),
    ]


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` values per passage, and each text's row offsets in it.

    Texts are split evenly into passages of at most ``PASSAGE_BYTES``; an empty text is one passage.
    """
    data, text_offsets = to_bytes(texts)
    text_lengths = np.diff(text_offsets)
    passage_counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    row_offsets = lengths_to_offsets(passage_counts)
    text_ids = np.repeat(np.arange(len(passage_counts)), passage_counts)
    positions = np.arange(len(text_ids)) - row_offsets[text_ids]
    passage_offsets = np.append(
        text_offsets[text_ids]
        + positions * text_lengths[text_ids] // passage_counts[text_ids],
        len(data),
    )

    passage_lengths = np.diff(passage_offsets)
    num_passages = len(text_ids)
    passage_ids = np.repeat(np.arange(num_passages), passage_lengths)
    classes = _BYTE_TO_CLASS.take(data)
    prev_classes = np.concatenate([classes[:1], classes, [np.uint8(0)]])
    prev_classes[passage_offsets] = _BYTE_TO_CLASS[ord(" ")]
    transitions = prev_classes[: len(data)] * np.uint8(_CLASSES) + classes
    word_counts, consecutive_repeat_ratios, repeat_ratios = _compute_word_stats(
        data, passage_ids, passage_offsets
    )
    counts = np.column_stack(
        [
            _histograms(
                passage_ids, _BYTE_TO_SYMBOL.take(data), num_passages, _SYMBOLS
            ),
            _histograms(passage_ids, transitions, num_passages, _CLASSES**2),
            word_counts,
        ]
    )
    sqrt_freqs = np.sqrt(counts / np.maximum(passage_lengths, 1)[:, None])
    features = np.column_stack(
        [
            sqrt_freqs,
            consecutive_repeat_ratios,
            repeat_ratios,
            np.sqrt(passage_lengths / PASSAGE_BYTES),
        ]
    )
    return features.astype(np.float32), row_offsets
