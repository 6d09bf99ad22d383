"""Document quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only documents have labels. Each passage is encoded, a gated
attention network weights the passages within a document, and a logistic layer scores their
weighted mean. All three are trained jointly, so the model learns which passages determine a
document's quality without passage-level labels.
"""

from dataclasses import dataclass
from math import prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.llm.learning import (
    SampleLimits,
    sample_labelled_docs,
    log_loss,
    minimise_lbfgs,
    sigmoid,
)
from reelmill.llm.passages import NUM_FEATURES, extract_passage_features
from reelmill.llm.rows import with_struct_fields
from reelmill.llm.tasks import (
    lengths_to_offsets,
    from_bytes,
    make_sliced_udf,
    text_or_empty,
    to_bytes,
)

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows_per_label=3_000, total_bytes=20 * 2**20)

_ENCODING, _ATTENTION = 16, 8
_PARAM_SHAPES = {
    "encoder": (NUM_FEATURES, _ENCODING),
    "encoder_bias": (_ENCODING,),
    "content": (_ENCODING, _ATTENTION),
    "gate": (_ENCODING, _ATTENTION),
    "focus": (_ATTENTION,),
    "classifier": (_ENCODING,),
    "bias": (1,),
}
_L2_PENALTY = 0.02
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class _ForwardPass:
    """Per-passage activations and per-bag outputs of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A gated attention network, with its ``parameters`` flattened in layer order."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> "QualityModel":
        """Initialise random weights, with a zeroed classifier so that every text scores 0.5."""
        rng = np.random.default_rng(seed)
        layers = {
            name: rng.normal(0, 1 / sqrt(s[0]), s) for name, s in _PARAM_SHAPES.items()
        }
        for name in ("encoder_bias", "classifier", "bias"):
            layers[name][:] = 0
        return cls(np.concatenate([layer.ravel() for layer in layers.values()]))

    def _layers(self, dtype: np.dtype) -> dict[str, np.ndarray]:
        offsets = lengths_to_offsets([prod(shape) for shape in _PARAM_SHAPES.values()])
        parts = np.split(self.parameters.astype(dtype), offsets[1:-1])
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(_PARAM_SHAPES.items(), parts)
        }

    def forward(self, features: np.ndarray, bag_offsets: np.ndarray) -> _ForwardPass:
        """Run the network on passage features, grouped into documents by ``bag_offsets``."""
        layers = self._layers(features.dtype)
        starts = bag_offsets[:-1]
        sizes = np.diff(bag_offsets)
        encoded = np.tanh(features @ layers["encoder"] + layers["encoder_bias"])
        content = np.tanh(encoded @ layers["content"])
        gate = sigmoid(encoded @ layers["gate"])
        logits = (content * gate) @ layers["focus"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts).repeat(sizes))
        attention = exp_logits / np.add.reduceat(exp_logits, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        margins = pooled @ layers["classifier"] + layers["bias"]
        return _ForwardPass(encoded, content, gate, attention, pooled, margins)

    def loss(
        self, features: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the L2-regularised logistic loss on labelled bags, and its gradient."""
        layers = self._layers(features.dtype)
        outputs = self.forward(features, bag_offsets)
        loss, errors = log_loss(outputs.margins, labels.astype(features.dtype))
        bag_error, bag_margin = (
            x.repeat(np.diff(bag_offsets)) for x in (errors, outputs.margins)
        )

        # An attention logit's gradient scales with the gap between its passage and bag margins.
        passage_margin = outputs.encoded @ layers["classifier"] + layers["bias"]
        grad_logit = bag_error * outputs.attention * (passage_margin - bag_margin)
        grad_product = np.outer(grad_logit, layers["focus"])
        grad_content = grad_product * outputs.gate * (1 - outputs.content**2)
        grad_gate = grad_product * outputs.content * outputs.gate * (1 - outputs.gate)
        grad_encoded = np.outer(bag_error * outputs.attention, layers["classifier"])
        grad_encoded += (
            grad_content @ layers["content"].T + grad_gate @ layers["gate"].T
        )
        grad_encoder = grad_encoded * (1 - outputs.encoded**2)
        layer_grads = {
            "encoder": features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": outputs.encoded.T @ grad_content,
            "gate": outputs.encoded.T @ grad_gate,
            "focus": grad_logit @ (outputs.content * outputs.gate),
            "classifier": errors @ outputs.pooled,
            "bias": errors.sum(),
        }
        gradient = np.concatenate(
            [np.ravel(layer_grads[name]) for name in _PARAM_SHAPES]
        )
        penalty = _L2_PENALTY * (self.parameters @ self.parameters) / 2
        return loss + penalty, gradient + _L2_PENALTY * self.parameters

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and per-passage ``attention`` weights."""
        features, bag_offsets = extract_passage_features(texts)
        outputs = self.forward(features.astype(np.float64), bag_offsets)
        # Round off floating-point noise, which varies with a text's position in a matrix product.
        scores = pa.array(sigmoid(outputs.margins).round(10))
        attention = pa.ListArray.from_arrays(
            bag_offsets, outputs.attention.astype(np.float32)
        )
        return pa.StructArray.from_arrays([scores, attention], ["score", "attention"])


def _pack_bag_features(texts: pa.Array) -> pa.Array:
    features, bag_offsets = extract_passage_features(texts)
    return from_bytes(features.ravel(), bag_offsets * NUM_FEATURES)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    bound: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    steps: int = 150,
) -> QualityModel:
    """Train on the documents that ``labels`` marks 0 or 1 in ``column``, sampled up to ``bound``.

    See ``sample_labelled_docs`` for label edge cases. With no labels, every text scores 0.5; with
    only one class, scores are close to that label.
    """
    features_udf = make_sliced_udf(
        docs.sparkSession, _pack_bag_features, "binary", _SLICE_BYTES
    )
    sample = sample_labelled_docs(docs, labels, column, bound)
    rows = (
        sample.select("draw", "label", features_udf("text").alias("bag"))
        .toArrow()
        .sort_by("draw")
    )
    data, byte_offsets = to_bytes(rows["bag"].combine_chunks())
    features = data.view(np.float32).reshape(-1, NUM_FEATURES)
    bag_offsets = byte_offsets // (NUM_FEATURES * features.itemsize)
    targets = rows["label"].to_numpy()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        return QualityModel(params).loss(features, bag_offsets, targets)

    return QualityModel(
        minimise_lbfgs(objective, QualityModel.untrained().parameters, steps)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and per-passage ``attention`` weights.

    Scores depend only on the text, so duplicate texts get the same score. Null text is scored as
    an empty string, which is a single empty passage. Returns one row per input row without a
    shuffle; empty input produces empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = "struct<score: double, attention: array<float>>"
    score_udf = make_sliced_udf(
        spark,
        lambda texts: broadcast_model.value.judge(texts),
        return_type,
        _SLICE_BYTES,
    )
    return with_struct_fields(
        docs, score_udf(text_or_empty()), {"score": "score", "attention": "attention"}
    )
