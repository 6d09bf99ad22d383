"""Tests for the classifiers trained on document labels. All insults and spam are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import quality, toxicity
from reelmill.llm.learning import SampleLimits, sample_labelled_docs
from reelmill.llm.passages import extract_passage_features
from tests.helpers import assert_same_rows, get_physical_plan, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    documents_from_rows,
    with_clashing_columns,
)

INSULTS = ("grumblewort", "snivvox", "蠢笨蛋啊")
CLASSIFIERS = {
    "quality": (quality.fit_quality, quality.score_quality),
    "toxic": (toxicity.fit_toxicity, toxicity.score_toxicity),
}


def make_labels(spark, column, rows):
    return table(spark, f"doc_id bigint, {column} int", rows)


def text_with_insertion(seed, num_words, insertion):
    position = random.Random(seed).randrange(num_words)
    return f"{generate_text(seed, position)} {insertion} {generate_text(-seed, num_words - position)}"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        text_with_insertion(n, 20 + n, INSULTS[n % 3] * (n % 5 == 0))
        for n in range(400)
    ]
    labels = make_labels(spark, "toxic", [(n, int(n % 5 == 0)) for n in range(400)])
    return toxicity.fit_toxicity(make_documents(spark, texts), labels)


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        text_with_insertion(n, 20 + 4 * n, "BUY NOW!!! $$$ " * 30 * (n % 3 == 0))
        for n in range(300)
    ]
    labels = make_labels(spark, "quality", [(n, int(n % 3 > 0)) for n in range(300)])
    return quality.fit_quality(make_documents(spark, texts), labels)


def test_detects_single_insult_at_end_of_long_unseen_text(toxicity_model):
    clean = [
        generate_text(f"unseen{num_words}", num_words)
        for num_words in (0, 3, 200, 30_000)
    ]
    toxic = [f"{text} {insult.upper()}!" for text in clean for insult in INSULTS]
    assert max(toxicity_model.score(pa.array(clean)).to_pylist()) < 0.1
    assert min(toxicity_model.score(pa.array(toxic)).to_pylist()) > 0.9


def test_insult_ngrams_have_high_log_count_ratios(toxicity_model):
    _, features = toxicity_model.features(pa.array([INSULTS[0]]))
    assert len(features) > 30 and np.median(toxicity_model.ratios[features]) > 3


def test_attention_focuses_on_spam_passage_in_long_unseen_text(quality_model):
    clean = generate_text("unseen", 3_000)
    good, bad = quality_model.judge(
        pa.array([clean, clean + " BUY NOW!!! $$$" * 30])
    ).to_pylist()
    assert good["score"] > 0.9 and bad["score"] < 0.1
    assert sum(bad["attention"]) == pytest.approx(1, abs=1e-4)
    assert bad["attention"][-1] > 10 * np.median(bad["attention"])


def test_attention_gradient_matches_finite_differences():
    features, bags = extract_passage_features(
        pa.array([generate_text(1, 400), "", "A!! " * 300 + generate_text(2, 99)])
    )
    data = features.astype(np.float64), bags, np.array([1, 0, 0])
    initial_params = quality.QualityModel.untrained().parameters
    point = np.random.default_rng(0).normal(0, 0.4, initial_params.shape)
    steps = 1e-6 * np.eye(len(point))

    def loss(parameters):
        return quality.QualityModel(parameters).loss(*data)

    numerical_grad = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6 for step in steps
    ]
    assert loss(point)[1] == pytest.approx(numerical_grad, abs=1e-6)


def test_scores_are_independent_of_other_texts_in_batch(toxicity_model, quality_model):
    texts = ["grumble", "wort", "", " ", "A!!", generate_text(1, 300), "snivvox", "x x"]
    for score in (
        toxicity_model.score,
        lambda batch: quality_model.judge(batch).field("score"),
    ):
        individual_scores = [score(pa.array([text]))[0].as_py() for text in texts]
        assert score(pa.array(texts)).to_pylist() == pytest.approx(
            individual_scores, abs=1e-9
        )


def test_scores_edge_case_rows_without_shuffle(spark, toxicity_model, quality_model):
    docs = with_clashing_columns(
        documents_from_rows(spark, EDGE_CASE_ROWS), "score", "fields"
    )
    for scored in (
        toxicity.score_toxicity(docs, toxicity_model),
        quality.score_quality(docs, quality_model),
    ):
        rows = scored.collect()
        assert_same_rows(
            [row[:2] for row in rows if row.fields == "mine"], EDGE_CASE_ROWS
        )
        assert all(0 <= row.score <= 1 for row in rows)
        assert len({row.score for row in rows if not row.text}) == 1
        assert "Exchange" not in get_physical_plan(scored)


def test_sampling_handles_conflicting_and_invalid_labels(spark):
    docs = documents_from_rows(
        spark, [*enumerate("abcde"), (5, "a"), (6, None), (None, "f")]
    )
    labels = [
        (0, 0),
        (5, 1),
        (1, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (6, 0),
        (None, 1),
        (99, 1),
    ]
    docs = with_clashing_columns(docs, "toxic", "label", "draw")
    sample = sample_labelled_docs(
        docs, make_labels(spark, "toxic", labels), "toxic", SampleLimits(9, 99)
    )
    assert_same_rows(sample.drop("draw"), [("a", 1), ("b", 0), ("", 0)])


def test_sampling_respects_row_and_size_limits(spark):
    docs = make_documents(spark, [f"text {doc_id:05}" for doc_id in range(100)])
    labels = make_labels(
        spark, "toxic", [(doc_id, int(doc_id < 3)) for doc_id in range(100)]
    )
    row_limited = sample_labelled_docs(docs, labels, "toxic", SampleLimits(10, 10**6))
    assert dict(row_limited.groupBy("label").count().collect()) == {0: 10, 1: 3}
    assert (
        sample_labelled_docs(docs, labels, "toxic", SampleLimits(100, 75)).count() == 7
    )


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_handles_empty_and_single_class_training_data(spark, column):
    fit, score = CLASSIFIERS[column]
    docs = make_documents(spark, [generate_text(n, 30) for n in range(20)])
    empty_df = make_documents(spark, [])
    untrained_model = fit(empty_df, make_labels(spark, column, []))
    assert {row.score for row in score(docs, untrained_model).collect()} == {0.5}
    assert score(empty_df, untrained_model).collect() == []
    single_class_model = fit(
        docs, make_labels(spark, column, [(doc_id, 0) for doc_id in range(20)])
    )
    assert max(row.score for row in score(docs, single_class_model).collect()) < 0.2
