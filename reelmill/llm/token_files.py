"""Store a corpus as one stream of token ids, in patched frame-of-reference (PFOR) blocks.

A token directory holds two tables. Spark commits both, so failed or retried tasks leave no partial
or duplicate output.

``segments`` has one file per ``part``, a range partition of the documents. Each row holds
consecutive whole documents: their ``doc_ids`` and ``lengths``, the ``offset`` of their first token
within the partition, the packed ``blocks`` (see ``pfor``) and the ``block_starts`` index.

``parts`` gives each partition's offset in the stream as ``part_start``. It is written last.
"""

import os
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from reelmill.llm import pfor
from reelmill.llm.chunks import ID_TYPE, SLICE_BYTES, ChunkEncoder
from reelmill.llm.tasks import (
    lengths_to_offsets,
    from_bytes,
    to_single_list_array,
    iter_batch_ranges,
    distribute_package,
    text_or_empty,
    to_bytes,
)

_SEGMENT_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)
_DOCUMENT_SCHEMA = "part int, doc_id bigint, offset bigint, n_tokens bigint, ids binary"
_IDS_PER_SEGMENT = 2**18
_ROW_GROUP_BYTES = 16 * 2**20


class _TextEncoder:
    """A tokenizer that is lazily loaded from its definition, once per process."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_chunk(self) -> ChunkEncoder | None:
        """An encoder that deduplicates words first, or None if that could change the output."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_chars = "".join(token.content for token in added_tokens)
        is_exact = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and " " not in special_chars
        )
        return ChunkEncoder(self._id_lists, special_chars) if is_exact else None

    def _id_lists(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if self._by_chunk:
            return self._by_chunk.encode(texts)
        id_arrays = [
            np.array(ids, ID_TYPE) for ids in self._id_lists(texts.to_pylist())
        ]
        return np.concatenate(id_arrays), lengths_to_offsets(
            [len(ids) for ids in id_arrays]
        )


def _encode_segments(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    segment_offset = 0
    for batch in batches:
        for start, stop in iter_batch_ranges(to_bytes(batch["text"])[1], SLICE_BYTES):
            docs = batch[start:stop]
            ids, offsets = encoder.value.encode(docs["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_start, doc_stop in iter_batch_ranges(offsets, _IDS_PER_SEGMENT):
                segment = ids[offsets[doc_start] : offsets[doc_stop]]
                words, block_starts = pfor.encode(segment, percentile)
                yield pa.record_batch(
                    {
                        "offset": [segment_offset],
                        "n_tokens": [len(segment)],
                        "doc_ids": to_single_list_array(
                            docs["doc_id"][doc_start:doc_stop]
                        ),
                        "lengths": to_single_list_array(
                            np.diff(offsets[doc_start : doc_stop + 1])
                        ),
                        "block_starts": to_single_list_array(block_starts),
                        "blocks": [words.tobytes()],
                    }
                )
                segment_offset += len(segment)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            lengths = segment["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            words = np.frombuffer(segment["blocks"].as_buffer(), pfor.WORD_DTYPE)
            ids = pfor.decode(
                words, segment["block_starts"].values.to_numpy(), 0, offsets[-1]
            )
            yield pa.record_batch(
                {
                    "part": pa.repeat(segment["part"], len(lengths)),
                    "doc_id": segment["doc_ids"].values,
                    "offset": segment["offset"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": from_bytes(ids, offsets),
                }
            )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(f"{path}/segments")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 0.9,
) -> None:
    """Tokenise each full text, append ``end_id``, and write all token ids in ``doc_id`` order.

    ``path`` must not exist. Null or empty text is stored as just ``end_id``. Null document ids sort
    first, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces an empty stream.
    """
    if not 0 < percentile <= 1:
        raise ValueError(
            f"the percentile must be above 0 and at most 1, not {percentile}"
        )
    spark = docs.sparkSession
    distribute_package(spark)
    with open(tokenizer_path, encoding="utf-8") as tokenizer_file:
        encoder = spark.sparkContext.broadcast(_TextEncoder(tokenizer_file.read()))

    # The last sort key reduces skew by letting heavily duplicated rows span several partitions.
    sort_keys = ["doc_id", "digest", "origin"]
    keyed = docs.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("digest"),
        spark_partition_id().alias("origin"),
    )
    sorted_docs = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = sorted_docs.mapInArrow(
        partial(
            _encode_segments, encoder=encoder, end_id=end_id, percentile=percentile
        ),
        _SEGMENT_SCHEMA,
    )
    segments.withColumn("part", spark_partition_id()).write.options(
        **{"parquet.block.size": _ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1}
    ).parquet(f"{path}/segments")

    # The unpartitioned window is safe because it processes only one row per file.
    sizes = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    sizes.select("part", start.alias("part_start")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from a token directory.

    ``start`` is the total token count of all preceding documents. ``ids`` holds the document's
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    distribute_package(spark)
    parts = spark.read.parquet(f"{path}/parts")
    documents = (
        _read_segments(spark, path)
        .mapInArrow(_decode_segments, _DOCUMENT_SCHEMA)
        .join(parts, "part")
    )
    start = col("part_start") + col("offset")
    return documents.select("doc_id", start.alias("start"), "n_tokens", "ids")
