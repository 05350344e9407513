"""Train a document quality classifier with positive-unlabelled (PU) learning.

Trusted documents are the positives, and unlabelled text is a mixture of positives and negatives.
Given the class prior (the fraction of positives), the risk on negatives equals the risk on all
text minus the contribution of the positives, so no negative examples are needed. That difference
is clipped at zero, since negative values would only reward overfitting (Kiryo, Niu, du Plessis and
Sugiyama, 2017).

The prior comes from best-bin estimation (Garg et al., 2021): it is the ratio between the fractions
of unlabelled and of trusted texts that fall in the highest-scoring bins.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrays import matrix_to_binary_array, from_binary_array
from vitrine.llm.batches import sanitize_text, with_arrow_columns
from vitrine.llm.text_features import N_FEATURES, surface_features
from vitrine.sources.scratch import materialize_with_metrics, scratch_scope

# Quantiles over the trusted texts that define each feature's typical range.
_TYPICAL_RANGE_QUANTILES = 0.02, 0.98
_LEAST_SPREAD, _MAX_DEVIATION = 0.02, 3
_STEPS, _LEARNING_RATE = 400, 0.05
_SCORE_BINS = 1000
_PRIOR_DOUBT = 0.1
_MAX_PRIOR = 0.99


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over each feature's deviation below ``low`` or above ``high``.

    All weights except the bias are non-positive, so deviating from the range of the trusted texts
    never increases the score.
    """

    low: np.ndarray
    high: np.ndarray
    spread: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 * N_FEATURES + 1))
    prior: float = 0.5

    def inputs(self, features: np.ndarray) -> np.ndarray:
        deviations = [
            (features - self.high) / self.spread,
            (self.low - features) / self.spread,
        ]
        return np.column_stack(
            [np.ones(len(features)), *np.clip(deviations, 0, _MAX_DEVIATION)]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((self.inputs(features) * self.weights).sum(axis=1))


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train on all ``(doc_id, text)`` rows as unlabelled and ``trusted`` ``doc_id``s as positives.

    The weights are fitted on hash-based samples of at most ``max_examples`` trusted and as many
    unlabelled texts. The prior is estimated from the full data. Null text is treated as empty, and
    duplicate documents count once per row. Duplicate, null or unmatched trusted ids have no effect.
    If there are no trusted documents, the model scores every text 0.5.
    """
    with scratch_scope():
        examples, n_trusted, n_total = _build_training_examples(docs, trusted)
        if not n_trusted:
            return QualityModel(*np.ones((3, N_FEATURES)))
        positive = _sample_features(
            examples.where("is_trusted"), n_trusted, max_examples
        )
        unlabelled = _sample_features(examples, n_total, max_examples)
        low, high = np.quantile(positive, _TYPICAL_RANGE_QUANTILES, axis=0)
        model = QualityModel(low, high, unlabelled.std(axis=0) + _LEAST_SPREAD)
        p = model.inputs(positive)
        u = model.inputs(unlabelled)
        initial_weights = _optimize_with_adam(
            lambda w: _logistic_loss_gradient(w, p, u),
            model.weights,
            penalty=1 / len(p),
        )
        prior = estimate_prior(
            *_compute_score_histograms(
                examples, replace(model, weights=initial_weights)
            )
        )
    final_weights = _optimize_with_adam(
        lambda w: non_negative_risk(w, p, u, prior)[1],
        initial_weights,
        penalty=1 / len(p),
    )
    return replace(model, weights=final_weights, prior=prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Score each row's full ``text``, adding or replacing the ``score`` and ``predicted`` columns.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 if it is at least ``threshold``. Null text
    is treated as empty, and identical texts get identical scores. Empty input produces empty
    output. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.scores(surface_features(texts))]

    scored = with_arrow_columns(
        docs, "score double", score_batch, sanitize_text("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored = score_quality(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.where(F.col("predicted") == 1).select("row.*")


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior from the score histograms of the trusted and unlabelled texts.

    At any threshold, the fraction of unlabelled texts above it divided by the fraction of trusted
    texts above it is an upper bound on the prior. The estimate uses the threshold at which this
    bound, including its sampling error, is tightest.
    """
    error = sum(
        np.sqrt(np.log(4 / _PRIOR_DOUBT) / (2 * h.sum())) for h in (trusted, unlabelled)
    )
    p, u = (counts[::-1].cumsum() / counts.sum() for counts in (trusted, unlabelled))
    p, u = p[p > 0], u[p > 0]
    return min(float((u / p)[np.argmin((u + error) / p)]), _MAX_PRIOR)


def non_negative_risk(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient."""

    def mean_score_and_grad(inputs: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(inputs @ weights)
        return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)

    (p_mean, p_grad), (u_mean, u_grad) = mean_score_and_grad(
        positive
    ), mean_score_and_grad(unlabelled)
    risk, grad = prior * (1 - p_mean), -prior * p_grad
    if (negative_class_risk := u_mean - prior * p_mean) > 0:
        risk = risk + negative_class_risk
        grad = grad + u_grad - prior * p_grad
    return risk, grad


def _logistic_loss_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Return the gradient of the logistic loss, treating every unlabelled text as a negative."""
    p_errors = _sigmoid(positive @ weights) - 1
    u_errors = _sigmoid(unlabelled @ weights)
    return p_errors @ positive / len(positive) + u_errors @ unlabelled / len(unlabelled)


def _optimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Adam with linear learning rate decay.

    All weights except the bias are L2-regularized and constrained to be non-positive.
    """
    moment1 = moment2 = 0.0
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + penalty * np.append(0, weights[1:])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.999 * moment2 + 0.001 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / (_STEPS + 1)) * direction
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _build_training_examples(
    docs: DataFrame, trusted: DataFrame
) -> tuple[DataFrame, int, int]:
    """Return materialized ``(lot, features, is_trusted)`` rows and the trusted and total counts."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [matrix_to_binary_array(surface_features(texts))]

    rows = with_arrow_columns(
        docs.select("doc_id", "text"),
        "features binary",
        extract_features,
        sanitize_text("text"),
    )
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("mark")).distinct()
    examples = rows.join(trusted_ids, "doc_id", "left").select(
        (F.xxhash64("doc_id", "features") / 2.0**64 + 0.5).alias("lot"),
        "features",
        F.isnotnull("mark").alias("is_trusted"),
    )
    materialized, counts = materialize_with_metrics(
        examples, trusted=F.count_if("is_trusted"), all=F.count("*")
    )
    return materialized, counts["trusted"], counts["all"]


def _sample_features(examples: DataFrame, n_rows: int, max_examples: int) -> np.ndarray:
    """Collect the features of the rows with the lowest hash (``lot``), in deterministic order."""
    oversample_fraction = (max_examples + 8 * np.sqrt(max_examples) + 32) / n_rows
    sample = (
        examples.where(F.col("lot") <= float(oversample_fraction))
        .orderBy("lot")
        .limit(max_examples)
    )
    return _unpack_features(sample.toArrow()["features"].combine_chunks().sort())


def _compute_score_histograms(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """Return two score histograms: one for the trusted texts and one for all texts."""

    def to_bin(packed: pa.Array) -> list[np.ndarray]:
        return [(_SCORE_BINS * model.scores(_unpack_features(packed))).astype(np.int32)]

    binned = with_arrow_columns(examples, "bin int", to_bin, F.col("features"))
    counts = np.zeros((2, _SCORE_BINS + 1))
    for row in (
        binned.groupBy("bin").agg(F.count_if("is_trusted"), F.count("*")).collect()
    ):
        counts[:, row.bin] = row[1:]
    return counts


def _unpack_features(features: pa.Array) -> np.ndarray:
    return from_binary_array(features, np.float32)[0].reshape(-1, N_FEATURES)
