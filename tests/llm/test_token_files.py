"""Tests for PFOR encoding round trips and for token files matching the tokenizer's ID sequence."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import pfor, token_files
from reelmill.llm.chunks import resolve_tokenizer_path
from tests.helpers import SPARK_FAILURES, assert_same_rows, changed_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    documents_from_rows,
    with_clashing_columns,
)
from tests.llm.libraries import TOKENIZER, TOKENIZER_PATH

ENCODER = token_files._TextEncoder(TOKENIZER.to_str())
PIECES = [*"  \n\t\x1c\x85\u00a0\u2003'sé漢😀9.", "<|endoftext|>"]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=400),
    st.sampled_from([0.01, 0.5, 0.9, 1]),
)
def test_pfor_round_trip(values, percentile):
    words, block_offsets = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(words, block_offsets, 0, len(values)).tolist() == values


@pytest.mark.parametrize("bits", range(33))
def test_pfor_decodes_range_via_block_index_at_any_bit_width(bits):
    values = np.random.default_rng(bits).integers(2**bits, size=1000, dtype=np.uint32)
    words, block_offsets = pfor.encode(values)
    words[: block_offsets[2]] = 0
    assert np.array_equal(pfor.decode(words, block_offsets, 300, 777), values[300:777])


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] += 1 << 20
    words, _ = pfor.encode(values)
    assert words[:2].tolist() == [1_000_000, 3 | 2 << 8]
    assert words[2 + 4 * 3 :].tolist() == [5 | 1 << 17 << 7, 77 | 1 << 17 << 7]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_are_stored_in_order_across_files(spark, tmp_path, name):
    rows = EDGE_CASE_ROWS + [(900 - i, generate_text(i, i)) for i in range(200)]
    docs = with_clashing_columns(
        documents_from_rows(spark, rows), "start", "part", "digest", "ids"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_tokens(
            docs, str(tmp_path), resolve_tokenizer_path(name), end_id=2
        )
    stored = token_files.read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    encode = Tokenizer.from_file(resolve_tokenizer_path(name)).encode
    expected = [
        (i, [*encode(text or "", add_special_tokens=False).ids, 2]) for i, text in rows
    ]
    assert_same_rows(
        [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in stored], expected
    )
    assert [r.doc_id for r in stored] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [r.start for r in stored] == [
        0,
        *accumulate(r.n_tokens for r in stored[:-1]),
    ]
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 4


def test_empty_input_writes_empty_stream_and_rejects_overwrite(spark, tmp_path):
    token_files.write_tokens(
        make_documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2
    )
    with pytest.raises(SPARK_FAILURES, match="already exists"):
        token_files.write_tokens(
            make_documents(spark, ["a"]), str(tmp_path), TOKENIZER_PATH, end_id=2
        )
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
