"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Each block is a sequence of little-endian 32-bit words:

    1 word          the block's minimum, which is subtracted from every value to give its delta
    1 word          width | number of exceptions << 8
    4 * width words the low ``width`` bits of the 128 deltas, least significant bit first
    1 word each     exceptions: position in the block | the delta's high bits << 7

The last block is padded with its final value.
"""

from math import ceil

import numpy as np

from reelmill.llm.tasks import lengths_to_offsets

BLOCK_SIZE = 128
WORD_DTYPE = np.dtype("<u4")

_HEADER_WORDS = 2
_WORD_BITS = 32
_POSITION_BITS = 7
_WORDS_PER_BIT = BLOCK_SIZE // _WORD_BITS


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T) & ((1 << width) - 1)
    words = np.zeros((width, lanes.shape[1]), WORD_DTYPE)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        words[word_idx] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_idx + 1] |= lane >> (_WORD_BITS - shift)
    return words.T.reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), WORD_DTYPE)
    for lane_idx in range(_WORD_BITS):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane_idx] |= words[word_idx + 1] << (_WORD_BITS - shift)
    return (lanes & ((1 << width) - 1)).T.reshape(-1, BLOCK_SIZE)


def _body_offsets(block_starts: np.ndarray, width: int) -> np.ndarray:
    return block_starts[:, None] + _HEADER_WORDS + np.arange(_WORDS_PER_BIT * width)


def _exception_offsets(
    block_starts: np.ndarray, widths: np.ndarray, exception_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and word offset of each exception."""
    block_ids = np.repeat(np.arange(len(block_starts)), exception_counts)
    base_offsets = (
        block_starts
        + _HEADER_WORDS
        + _WORDS_PER_BIT * widths
        - lengths_to_offsets(exception_counts)[:-1]
    )
    return block_ids, base_offsets[block_ids] + np.arange(len(block_ids))


def encode(
    values: np.ndarray, percentile: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the packed words and the starting word offset of each block.

    Each block uses the smallest bit width that fits the fraction ``percentile`` of its deltas.
    """
    padded = np.concatenate([values, values[-1:].repeat(-len(values) % BLOCK_SIZE)])
    blocks = padded.astype(WORD_DTYPE, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    mins = sorted_blocks[:, 0]
    quantiles = sorted_blocks[:, ceil(percentile * BLOCK_SIZE) - 1]
    maxes = sorted_blocks[:, -1]
    min_widths = _bit_length(maxes - mins) - (_WORD_BITS - _POSITION_BITS)
    widths = np.maximum(_bit_length(quantiles - mins), min_widths)

    deltas = blocks - mins[:, None]
    high_bits = (deltas >> widths[:, None].astype(WORD_DTYPE)).ravel()
    exception_indices = np.flatnonzero(high_bits != 0)
    exception_counts = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )

    block_offsets = lengths_to_offsets(
        _HEADER_WORDS + _WORDS_PER_BIT * widths + exception_counts
    )
    words = np.empty(block_offsets[-1], WORD_DTYPE)
    block_starts = block_offsets[:-1]
    words[block_starts], words[block_starts + 1] = mins, widths | exception_counts << 8
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        words[_body_offsets(block_starts[has_width], width)] = _pack(
            deltas[has_width], width
        )
    _, patch_offsets = _exception_offsets(block_starts, widths, exception_counts)
    words[patch_offsets] = (
        exception_indices % BLOCK_SIZE | high_bits[exception_indices] << _POSITION_BITS
    )
    return words, block_starts


def decode(
    words: np.ndarray, block_starts: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values at positions ``[start, stop)``, unpacking only the blocks needed."""
    block_starts = block_starts[start // BLOCK_SIZE : ceil(stop / BLOCK_SIZE)].astype(
        np.int64
    )
    exception_counts, widths = np.divmod(
        words[block_starts + 1].astype(np.int64), 1 << 8
    )
    blocks = np.zeros((len(block_starts), BLOCK_SIZE), WORD_DTYPE)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        blocks[has_width] = _unpack(
            words[_body_offsets(block_starts[has_width], width)], width
        )
    block_ids, patch_offsets = _exception_offsets(
        block_starts, widths, exception_counts
    )
    patches = words[patch_offsets]
    blocks[block_ids, patches % BLOCK_SIZE] |= (
        patches >> _POSITION_BITS << widths[block_ids].astype(WORD_DTYPE)
    )
    blocks += words[block_starts][:, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
