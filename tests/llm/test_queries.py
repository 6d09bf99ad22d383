"""Tests for the named queries on sample data, against brute force, libraries and held-out labels."""

import re
from hashlib import sha256
from html import unescape
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest

from reelmill.llm import queries, sharding
from tests.helpers import assert_same_rows, read_rows
from tests.llm import brute_force, libraries


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )


def test_document_shards(spark, sample_dir, docs):
    sharded = queries.document_shards(spark, sample_dir)
    slot_to_shard = sharding.fill_slots(queries.NUM_SHARDS)
    assert_same_rows(
        [row[:2] for row in sharded.collect() if row.shard == slot_to_shard[row.slot]],
        docs,
    )


def test_nearest_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    expected = brute_force.nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    result = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "query, label, fold, threshold, least_accuracy",
    [
        (queries.quality_scores, "quality", (4, 2), 0.7, 0.98),
        (queries.toxicity_scores, "toxic", (5, 0), 0.5, 0.96),
    ],
)
def test_classifier_scores(
    spark, sample_dir, docs, query, label, fold, threshold, least_accuracy
):
    rows = query(spark, sample_dir).collect()
    labels = {row["doc_id"]: row[label] for row in read_rows(sample_dir, "labels")}
    expected_split = [
        (doc_id, crc32(str(doc_id).encode()) % fold[0] == fold[1]) for doc_id, _ in docs
    ]
    assert_same_rows([row[:2] for row in rows], expected_split)
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows])
        >= least_accuracy
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path, query):
    scores = query(spark, sample_dir)
    labels = queries.read_table(spark, sample_dir, "labels").join(scores, "doc_id")
    flipped = (
        f"if(held_out, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    )
    labels.selectExpr("doc_id", *flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    texts = queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), scores)


def test_page_texts(spark, sample_dir):
    def extract_article(page):
        segments = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(unescape(segment).split())
            for segment in segments
            if segment.strip()
        )

    pages = [
        (p["page_id"], p["url"], extract_article(p["html"]))
        for p in read_rows(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir), [(*p, len(p[2])) for p in pages]
    )


def test_near_duplicates(spark, sample_dir, docs):
    expected = brute_force.near_duplicate_classes(docs)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_stored_tokens(spark, sample_dir, docs):
    texts = [text for _, text in docs]
    encodings = libraries.TOKENIZER.encode_batch(texts, add_special_tokens=False)
    token_ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, len(ids), crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)


def test_bpe_round_trip(spark, sample_dir, docs):
    encoded = (
        (doc_id, libraries.encode_packed_ids(text), text.encode())
        for doc_id, text in docs
    )
    expected = [
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_benchmark_contamination(spark, sample_dir, docs):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = list(brute_force.contamination(docs, items))
    assert expected
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_personal_data(spark, sample_dir, docs):
    expected = []
    for doc_id, text in docs:
        spans = ",".join(
            ":".join(map(str, span)) for span in brute_force.base_spans(text)
        )
        counts = map(spans.count, ("email", "ip", "card", "phone"))
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest(), spans, 0))
    assert_same_rows(queries.personal_data(spark, sample_dir), expected)
