"""Byte-level BPE encoding and decoding, with merges ordered by a segment tree.

Each document's token ids are packed into one binary value as little-endian uint32, the format that
training data loaders read. Encoding and decoding are both projections and require no shuffle.
"""

import base64
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Regex, pre_tokenizers

from reelmill.llm.chunks import ID_TYPE, SLICE_BYTES, SPLIT_PATTERN, ChunkEncoder
from reelmill.llm.rows import with_struct_fields
from reelmill.llm.tasks import from_bytes, make_sliced_udf, text_or_empty, to_bytes

_NO_RANK = 1 << 32


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece as token ids, merging the lowest-ranked pair first (leftmost on ties).

    Leaf ``i`` of the segment tree stores the rank of the pair starting at byte ``i``, with ``i`` in
    the low bits, so the minimum at the root identifies the next pair to merge. Each merge updates
    up to three leaves, giving O(n log n) time for a piece of n bytes.
    """
    if piece in ranks:
        return [ranks[piece]]
    length, get_rank = len(piece), ranks.get
    depth = (length - 1).bit_length()
    num_leaves = 1 << depth
    sentinel = _NO_RANK << depth
    next_pos = list(range(1, length + 1))
    prev_pos = list(range(-1, length))

    tree = [sentinel] * (2 * num_leaves)
    for start in range(length - 1):
        tree[num_leaves + start] = (
            get_rank(piece[start : start + 2], _NO_RANK) << depth | start
        )
    for node in range(num_leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_rank(start: int, rank: int) -> None:
        node = num_leaves + start
        min_key = rank << depth | start
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    while tree[1] < sentinel:
        start = tree[1] & (num_leaves - 1)
        right_start = next_pos[start]
        prev_start = prev_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        update_rank(right_start, _NO_RANK)
        if prev_start >= 0:
            update_rank(prev_start, get_rank(piece[prev_start:end], _NO_RANK))
        next_pair = piece[start : next_pos[end]] if end < length else None
        update_rank(start, get_rank(next_pair, _NO_RANK))

    ids, start = [], 0
    while start < length:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class Vocabulary:
    """Byte-level BPE vocabulary mapping tokens to ranks. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a rank file with one space-separated base64 token and rank per line."""
        with open(path, "rb") as rank_file:
            entries = (line.rpartition(b" ") for line in rank_file if line.strip())
            return cls(
                {base64.b64decode(token): int(rank) for token, _, rank in entries}
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return from_bytes(*self._encoder.encode(texts))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        data, offsets = to_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        tokens = self._tokens.take(ids.clip(max=len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        decoded, token_offsets = to_bytes(tokens)
        return from_bytes(decoded, token_offsets[offsets // ID_TYPE.itemsize])

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning its packed ``ids`` and ``decoded`` bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens indexed by id, with nulls for unused ids and a final null for out-of-range ids."""
        token_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [token_by_id.get(rank) for rank in range(max(token_by_id) + 2)],
            pa.large_binary(),
        )

    @cached_property
    def _encoder(self) -> ChunkEncoder:
        # This regex engine's letter and digit classes match tiktoken's; ``regex`` has broader ones.
        split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

        def encode_chunk(chunk: str) -> list[int]:
            return [
                i
                for piece, _ in split(chunk)
                for i in merge_piece(piece.encode(), self.ranks)
            ]

        return ChunkEncoder(lambda chunks: map(encode_chunk, chunks))


def _make_vocabulary_udf(
    df: DataFrame, vocabulary: Vocabulary, method: Callable, return_type: str
) -> Callable[[Column], Column]:
    spark = df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(Vocabulary(vocabulary.ranks))
    return make_sliced_udf(
        spark,
        lambda batch: method(broadcast_vocab.value, batch),
        return_type,
        SLICE_BYTES,
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` without truncation, adding packed ``ids`` and their count ``n_tokens``.

    No special tokens are used. Null or empty text produces no ids. Rows are encoded independently,
    including duplicates, and empty input returns an empty DataFrame.
    """
    encode_udf = _make_vocabulary_udf(docs, vocabulary, Vocabulary.encode, "binary")
    return _with_token_count(docs.withColumn("ids", encode_udf(text_or_empty())))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed ``ids`` into a binary ``decoded`` column.

    Null or empty ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    decode_udf = _make_vocabulary_udf(
        encoded_df, vocabulary, Vocabulary.decode, "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, output_col: str = "decoded"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one Python UDF, with the decoded bytes in ``output_col``."""
    round_trip_udf = _make_vocabulary_udf(
        docs, vocabulary, Vocabulary.round_trip, "struct<ids binary, decoded binary>"
    )
    return _with_token_count(
        with_struct_fields(
            docs, round_trip_udf(text_or_empty()), {"ids": "ids", output_col: "decoded"}
        )
    )
