"""Tests that BPE encoding matches tiktoken and decoding restores the original text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import bpe
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    documents_from_rows,
    with_clashing_columns,
)
from tests.llm.libraries import VOCABULARY, encode_packed_ids

TRICKY_TEXTS = st.lists(
    st.text("  \n\t\r\x1c\x85\u00a0\u2003\u3000'stlé漢😀09.<|"), min_size=1
)


def merge_by_scanning(piece, ranks):
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        pairs = [
            (ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
        ]
        if not (mergeable := [pair for pair in pairs if pair[0] is not None]):
            return [ranks[part] for part in parts]
        _, i = min(mergeable)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@settings(deadline=None, database=None, max_examples=300)
@given(TRICKY_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    encoded = VOCABULARY.encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_packed_ids(text) for text in texts]
    assert VOCABULARY.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points():
    # "'s" is a separate piece after a letter or digit, but is split in two after a symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    encoded = VOCABULARY.encode(pa.array(texts)).to_pylist()
    assert sum(ids != encode_packed_ids(text) for text, ids in zip(texts, encoded)) == 0


def test_merge_breaks_rank_ties_by_leftmost_pair():
    ranks = {
        token: rank for rank, token in enumerate(b"a b aa ba ab aab aaaa bab".split())
    }
    rng = random.Random(0)
    for length in range(5, 200):
        piece = bytes(rng.choices(b"aab", k=length))
        assert bpe.merge_piece(piece, ranks) == merge_by_scanning(piece, ranks)


def test_merges_very_long_piece_in_reasonable_time():
    text = "ab" * 60_000 + " " * 50_000
    assert VOCABULARY.encode(pa.array([text])).to_pylist() == [encode_packed_ids(text)]


def test_full_chunk_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("reelmill.llm.chunks._REMEMBERED_CHUNKS", 4)
    vocabulary = bpe.Vocabulary(VOCABULARY.ranks)
    for text in ("one two three four five six", "six seven one two eight nine"):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            encode_packed_ids(text)
        ]


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        VOCABULARY.decode(pa.array([np.array([1, 10**6], "<u4").tobytes()]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark):
    docs = with_clashing_columns(
        documents_from_rows(spark, EDGE_CASE_ROWS), "ids", "n_tokens", "decoded"
    )
    result = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY)
    expected = [
        (
            doc_id,
            text,
            encode_packed_ids(text or ""),
            len(encode_packed_ids(text or "")) // 4,
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result, expected)
    assert_same_rows(bpe.round_trip(docs, VOCABULARY), expected)
    assert "Exchange" not in get_physical_plan(result)
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )
