"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Spark computes the document frequency of each hashed n-gram per label. An n-gram's feature value is
its log-count ratio if it occurs in the text and 0 otherwise, and a logistic regression is fitted on
those features (Wang and Manning, 2012). Features are not normalised by text length, so an insult is
not diluted by a long surrounding text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, log, try_divide, zeroifnull

from reelmill.llm.learning import (
    SampleLimits,
    sample_labelled_docs,
    log_loss,
    minimise_lbfgs,
    sigmoid,
)
from reelmill.llm.tasks import (
    distinct,
    from_bytes,
    iter_batch_ranges,
    distribute_package,
    make_sliced_udf,
    iter_slices,
    text_or_empty,
    to_bytes,
    to_strings,
)
from reelmill.workspace import materialize

NGRAM_LENGTHS = range(3, 8)
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows_per_label=10_000, total_bytes=64 * 2**20)

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_FEATURES = 2**15
_SMOOTHING = 1.0
_L2_PENALTY = 0.3
_FEATURES_PER_BATCH = 2**18
_SLICE_BYTES = 2**17
_PADDING = " " * (max(NGRAM_LENGTHS) - 1)


@cache
def _build_normalisation_table() -> np.ndarray:
    """Build a code point lookup that maps non-alphanumeric ASCII and all whitespace to a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[[code for code in range(0x80) if not chr(code).isalnum()]] = ord(" ")
    table[[code for code in range(0x3001) if chr(code).isspace()]] = ord(" ")
    return table


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their text indices for each n-gram length."""
    # Padding prevents an n-gram from spanning two texts.
    padded = [_PADDING + text.lower() for text in to_strings(texts)]
    text_idx = np.repeat(np.arange(len(padded)), [len(text) for text in padded])
    code_points = np.frombuffer("".join([*padded, _PADDING]).encode("utf-32-le"), "<u4")
    code_points = _build_normalisation_table().take(code_points)
    hashes = np.zeros(len(text_idx), np.uint32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes ^= code_points[length - 1 :][: len(text_idx)]
        hashes *= _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            yield hashes >> (32 - _HASH_BITS), text_idx


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency per label within one partition."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        for label, doc_freqs in enumerate(counts):
            label_texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for texts in iter_slices(label_texts, _SLICE_BYTES):
                pairs = [
                    text_idx << _HASH_BITS | hashes
                    for hashes, text_idx in _hash_ngrams(texts)
                ]
                np.add.at(
                    doc_freqs,
                    distinct(np.concatenate(pairs)) % len(doc_freqs),
                    np.int32(1),
                )
    seen = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {"gram": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Selected n-gram hashes (``grams``) with log-count ``ratios`` and regression ``weights``."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    @cached_property
    def _numbers(self) -> np.ndarray:
        """Lookup table from n-gram hash to 1-based feature ID, with 0 for unselected hashes."""
        table = np.zeros(1 << _HASH_BITS, np.uint16)
        table[self.grams] = np.arange(1, len(self.grams) + 1)
        return table

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) pairs as two arrays, sorted by text."""
        pairs = []
        for hashes, text_idx in _hash_ngrams(texts):
            feature_ids = self._numbers.take(hashes)
            matched = np.flatnonzero(feature_ids != 0)
            pairs.append(text_idx[matched] * _MAX_FEATURES + feature_ids[matched] - 1)
        return np.divmod(distinct(np.concatenate(pairs)), _MAX_FEATURES)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx = self.features(texts)
        terms = self.ratios[feature_idx] * self.weights[feature_idx]
        return pa.array(sigmoid(self.bias + np.bincount(text_idx, terms, len(texts))))


def _g_statistic(num_clean: int, num_toxic: int) -> Column:
    """Return the G-test statistic for the association between an n-gram and the label."""

    def entropy(*counts: Column) -> Column:
        return -sum(zeroifnull(n * log(try_divide(n, sum(counts)))) for n in counts)

    clean, toxic = col("clean"), col("toxic")
    label_entropy = entropy(lit(num_clean), lit(num_toxic))
    return 2 * (
        label_entropy
        - entropy(clean, toxic)
        - entropy(num_clean - clean, num_toxic - toxic)
    )


def _fit_naive_bayes(sample: DataFrame, min_evidence: float) -> ToxicityModel:
    """Select the most discriminative n-grams and compute their log-count ratios."""
    label_counts = dict(sample.groupBy("label").count().collect())
    num_clean = label_counts.get(0, 0)
    num_toxic = label_counts.get(1, 0)
    counts = sample.mapInArrow(_count_ngrams, "gram int, clean int, toxic int")
    counts = counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in ("clean", "toxic"))
    )
    scored = materialize(
        counts.withColumn("evidence", _g_statistic(num_clean, num_toxic))
    )
    # Small samples cannot reach significance, so cap the threshold relative to the top G statistic.
    threshold = min(
        min_evidence, max(scored.agg(F.max("evidence")).first()[0] or 0, 1) / 2
    )
    selected = scored.filter(col("evidence") > threshold).orderBy(
        desc("evidence"), "gram"
    )
    hashes, clean, toxic, _ = (
        c.to_numpy() for c in selected.limit(_MAX_FEATURES).toArrow().columns
    )
    # Additive smoothing, with pseudocounts split between the labels in proportion to class size.
    alpha = _SMOOTHING / (num_clean + num_toxic + 1)
    ratios = np.log(
        (toxic / max(num_toxic, 1) + alpha) / (clean / max(num_clean, 1) + alpha)
    )
    return ToxicityModel(hashes, ratios, np.ones(len(hashes)))


def _fit_logistic_regression(
    model: ToxicityModel, packed: pa.Array, labels: np.ndarray
) -> ToxicityModel:
    """Fit the weights and bias on the packed features, evaluating the loss in bounded batches."""
    data, offsets = to_bytes(packed)
    features = data.view(np.uint16)
    offsets = offsets // features.itemsize

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        terms = params[:-1] * model.ratios
        bias = params[-1]
        total_loss = _L2_PENALTY * (params @ params) / 2
        gradient = _L2_PENALTY * params
        for start, stop in iter_batch_ranges(offsets, _FEATURES_PER_BATCH):
            feature_idx = features[offsets[start] : offsets[stop]].astype(np.intp)
            text_idx = np.arange(stop - start).repeat(
                np.diff(offsets[start : stop + 1])
            )
            margins = bias + np.bincount(text_idx, terms[feature_idx], stop - start)
            loss, errors = log_loss(margins, labels[start:stop])
            weight_grad = (
                np.bincount(feature_idx, errors[text_idx], len(terms)) * model.ratios
            )
            total_loss = total_loss + loss
            gradient = gradient + np.append(weight_grad, errors.sum())
        return total_loss, gradient

    fitted_params = minimise_lbfgs(objective, np.zeros(len(model.grams) + 1), steps=200)
    return replace(model, weights=fitted_params[:-1], bias=fitted_params[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    bound: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    min_evidence: float = 10.83,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks 0 or 1 in ``column``, sampled up to ``bound``.

    An n-gram is selected if its G statistic exceeds ``min_evidence``, which defaults to the 0.1%
    significance level. See ``sample_labelled_docs`` for how invalid labels are handled. With no
    labels, every text scores 0.5; with a single class, scores are close to that class's label.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    sample = sample_labelled_docs(docs, labels, column, bound)
    nb_model = spark.sparkContext.broadcast(_fit_naive_bayes(sample, min_evidence))

    def pack_features(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = nb_model.value.features(texts)
        return from_bytes(
            feature_idx.astype(np.uint16),
            np.searchsorted(text_idx, range(len(texts) + 1)),
        )

    features_udf = make_sliced_udf(spark, pack_features, "binary", _SLICE_BYTES)
    rows = sample.select("draw", "label", features_udf("text").alias("packed"))
    rows = rows.toArrow().sort_by("draw")
    return _fit_logistic_regression(
        nb_model.value, rows["packed"].combine_chunks(), rows["label"].to_numpy()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, out: str = "score"
) -> DataFrame:
    """Add column ``out`` with the probability that the full ``text`` is toxic, without a shuffle.

    The score depends only on the text, so duplicates get the same score. Null text is scored as an
    empty string. Returns exactly one row per input row, so an empty input gives an empty result.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(replace(model))
    score_udf = make_sliced_udf(
        spark, lambda texts: model_bc.value.score(texts), "double", _SLICE_BYTES
    )
    return docs.withColumn(out, score_udf(text_or_empty()))
