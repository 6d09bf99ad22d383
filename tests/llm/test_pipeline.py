"""End-to-end tests for the corpus pipeline. The insult and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    documents_from_rows,
    with_clashing_columns,
)
from tests.llm.libraries import encode_packed_ids

ITEM = generate_text("item", 30)
INTERNAL_COLUMN_NAMES = ("score", "row", "place", "spans", "decoded")


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_tables(rows, labels, items):
        docs = documents_from_rows(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
        tables = {
            "documents": with_clashing_columns(docs, *INTERNAL_COLUMN_NAMES),
            "labels": table(spark, "doc_id bigint, toxic int", labels),
            "benchmark": table(spark, "item_id bigint, text string", items),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_drops_or_redacts_flagged_documents_and_preserves_others(spark, data_dir):
    clean = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100, 200)]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 60)} grumblewort")
        for doc_id in range(200, 240)
    ]
    duplicates = [(300, clean[0][1]), (301, replace_words(clean[1][1], 0, 2))]
    contaminated_doc = (302, f"{generate_text(302, 500)} {ITEM}")
    pii_doc = (303, "write to ann@example.org today")
    labels = [(n, 0) for n, _ in clean[:80]] + [(n, 1) for n, _ in toxic[:30]]
    input_dir = data_dir(
        [*clean, *toxic, *duplicates, contaminated_doc, pii_doc, *EDGE_CASE_ROWS],
        labels,
        [(0, ITEM)],
    )

    result = corpus_pipeline.run(spark, input_dir)

    expected_docs = [*clean, *set(EDGE_CASE_ROWS), (303, "write to [EMAIL] today")]
    expected = [
        (
            doc_id,
            text,
            None if text is None else len(text),
            encode_packed_ids(text or ""),
            True,
        )
        for doc_id, text in expected_docs
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_chars", "ids", "round_trips"), expected
    )
    assert_same_rows(
        result.select(*INTERNAL_COLUMN_NAMES).distinct(),
        [["mine"] * len(INTERNAL_COLUMN_NAMES)],
    )


def test_toxicity_filter_keeps_all_documents_when_labels_are_empty(spark, data_dir):
    input_dir = data_dir([(1, "a text")], [], [])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    assert (
        corpus_pipeline.drop_toxic(spark, docs, input_dir).collect() == docs.collect()
    )


def test_empty_tables_pass_through_all_stages(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([], [], [])).collect() == []
