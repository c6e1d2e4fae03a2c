"""A text quality classifier trained by positive-unlabelled (PU) learning.

The model is linear in text statistics and hashed word features. It minimises the non-negative risk
of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017). The
required class prior comes from the best-bin estimator of Garg et al., "Mixture Proportion
Estimation and PU Learning" (NeurIPS 2021), computed over all documents.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_bytes
from tillbook.llm.training import train_until_converged, sample_ids
from tillbook.storage.folders import Folder
from tillbook.storage.publish import publish_json

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MASK = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    float,
)
_NUM_TEXT_STATS = len(_BYTE_CLASSES) + 8
_WORD_BUCKETS = 256

_RATE, _TOLERANCE, _ROUND_STEPS = 0.1, 1e-4, 25
# L2 strength, later divided by the positive count. Higher for the many, easily overfit, words.
_STATISTIC_SHRINKAGE, _WORD_SHRINKAGE = 0.3, 5.0
# The prior estimator's model only needs to rank rows, so it is regularised much more strongly.
_RANKING_WEIGHT_DECAY = 0.05
_MIN_FEATURE_SCALE = 0.05

# The loss and its gradients with respect to each positive and each unlabelled row's margin.
_LossResult = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``extract_text_features``, with its class prior and training steps."""

    weights: np.ndarray
    bias: float
    prior: float
    steps: int = 0

    def score(self, text: bytes) -> float:
        if not text or text.isspace():
            return 0.0
        return float(
            _sigmoid((extract_text_features(text) * self.weights).sum() + self.bias)
        )

    def save(self, file: Folder) -> None:
        """Save the model as JSON so that later runs can score new texts consistently."""
        publish_json(vars(self) | {"weights": self.weights.tolist()}, file)

    @classmethod
    def load(cls, file: Folder) -> QualityModel:
        fields = file.parent.read_json(file.name)
        return cls(**fields | {"weights": np.array(fields["weights"])})


class PriorEstimator:
    """Estimates the positive class prior from a histogram of scores.

    For a threshold that no negative row reaches, the prior is the fraction of all rows above it
    divided by the fraction of positives above it. The threshold that minimises the upper bound on
    this ratio is used. Rows are split into two folds by content hash, and each fold is scored by a
    positive-versus-unlabelled logistic regression trained on the other. This prevents leakage: no
    row is scored by a model trained on that row or a duplicate of it.
    """

    def __init__(
        self,
        positives: np.ndarray,
        unlabelled: np.ndarray,
        weight_decay: np.ndarray | float = 0.0,
    ):
        def logistic_loss(
            positive_margins: np.ndarray, unlabelled_margins: np.ndarray
        ) -> _LossResult:
            loss = (
                np.logaddexp(0, -positive_margins).mean()
                + np.logaddexp(0, unlabelled_margins).mean()
            )
            return loss, _sigmoid(positive_margins) - 1, _sigmoid(unlabelled_margins)

        self._weights = np.zeros((2, positives.shape[1]))
        positive_folds = _assign_hash_folds(positives)
        unlabelled_folds = _assign_hash_folds(unlabelled)
        for fold in (0, 1):
            train_sets = (
                positives[positive_folds != fold],
                unlabelled[unlabelled_folds != fold],
            )
            if min(map(len, train_sets)):
                self._weights[fold], _ = _minimise_loss(
                    *train_sets, logistic_loss, weight_decay + _RANKING_WEIGHT_DECAY
                )
        scores = self._scores(positives, positive_folds)
        self._edges = [np.sort(scores[positive_folds == fold]) for fold in (0, 1)]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's bin, encoded as ``fold + 2 * rank``.

        The rank is the number of positives in the same fold that score no higher than the row.
        """
        folds = _assign_hash_folds(features)
        scores = self._scores(features, folds)
        ranks = [np.searchsorted(edges, scores, side="right") for edges in self._edges]
        return folds + 2 * np.choose(folds, ranks)

    def estimate(self, bins: np.ndarray, counts: np.ndarray) -> float:
        """Estimate the prior from per-bin row counts, or return 0.5 if no fold has usable data."""
        estimates = []
        for fold, edges in enumerate(self._edges):
            fold_mask = bins % 2 == fold
            if edges.size and fold_mask.any():
                histogram = np.bincount(
                    bins[fold_mask] // 2, counts[fold_mask], len(edges) + 1
                )
                estimates.append(_estimate_prior_from_histogram(edges, histogram))
        return float(np.mean(estimates)) if estimates else 0.5

    def _scores(self, features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Score rows, rounding so that duplicates of a positive row tie with it on any machine."""
        return (features * self._weights[folds]).sum(axis=1).round(6)


def fit_quality_model(
    docs: DataFrame,
    trusted_df: DataFrame,
    *,
    sample_size: int = 10_000,
    prior: float | None = None,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with ``docs`` listed in ``trusted_df`` as positives and all as unlabelled.

    Training runs to convergence on at most ``sample_size`` documents from each set, and only their
    features are collected to the driver. ``prior`` is the fraction of high-quality documents. If
    omitted, it is estimated with a full scan of ``docs``.

    Sampling skips null ``doc_id`` values and deduplicates the rest. With fewer than two trusted
    documents the model cannot be trained, and every non-blank text scores 0.5.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("prior must be above 0 and at most 1")
    positives, unlabelled = _sample_features(docs, trusted_df, sample_size, seed)
    if min(len(positives), len(unlabelled)) < 2:
        return QualityModel(
            np.zeros(_NUM_TEXT_STATS + _WORD_BUCKETS), 0.0, prior or 0.5
        )

    centre = positives.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), _MIN_FEATURE_SCALE)
    # Word features already form a unit vector, so together they contribute as much as one statistic.
    scale[_NUM_TEXT_STATS:] = 1

    def preprocess(features: np.ndarray) -> np.ndarray:
        return np.insert((features - centre) / scale, 0, 1, axis=1)

    positives = preprocess(positives)
    unlabelled = preprocess(unlabelled)
    shrinkage = [
        0,
        *[_STATISTIC_SHRINKAGE] * _NUM_TEXT_STATS,
        *[_WORD_SHRINKAGE] * _WORD_BUCKETS,
    ]
    weight_decay = np.array(shrinkage) / len(positives)
    prior = prior or _estimate_corpus_prior(
        docs, PriorEstimator(positives, unlabelled, weight_decay), preprocess
    )
    coefficients, steps = minimise_risk(positives, unlabelled, prior, weight_decay)
    weights = coefficients[1:].astype(float) / scale
    return QualityModel(
        weights, float(coefficients[0] - weights @ centre), prior, steps
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, a value from 0 to 1 computed solely from the full ``text``.

    Null and blank texts score 0, and identical texts get identical scores. Duplicate rows are each
    scored, and empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return docs.withColumn("quality_score", score(text_bytes()))


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the square roots of a UTF-8 text's statistics and hashed word frequencies, in order."""
    words = text.lower().split() or [b""]
    num_words = len(words)
    hashes = np.fromiter(map(crc32, words), np.int64, num_words)
    lengths = np.fromiter(map(len, words), np.int64, num_words)
    word_counts = np.unique(hashes, return_counts=True)[1]
    trigrams = np.sort((hashes[:-2] << 30) + (hashes[1:-1] << 15) + hashes[2:])
    lines = [line for line in text.splitlines() if line.strip()] or [b""]
    byte_class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MASK
    )
    stats = [
        20 / (20 + num_words),
        max(0.0, 1 - num_words / 50) ** 2,
        np.count_nonzero(lengths <= 3) / num_words,
        np.count_nonzero(lengths > 20) / num_words,
        (1 - len(word_counts) / num_words) ** 4,
        word_counts.max() / num_words,
        (np.count_nonzero(trigrams[1:] == trigrams[:-1]) / num_words) ** 2,
        (1 - len(set(lines)) / len(lines)) ** 2,
    ]
    bucket_counts = np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS)
    return np.sqrt(
        np.concatenate(
            [byte_class_counts / max(len(text), 1), stats, bucket_counts / num_words]
        )
    )


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    weight_decay: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, int]:
    """Minimise the non-negative PU risk and return the linear weights and the step count.

    False negatives incur the log loss, so the model never ignores any kind of trusted text. False
    positives incur the sigmoid loss, which is bounded and can therefore be estimated without
    negative examples: the mean unlabelled score minus the positives' contribution. This estimate
    only drops below zero when the model overfits, in which case a gradient ascent step raises it.
    """

    def compute_risk(
        positive_margins: np.ndarray, unlabelled_margins: np.ndarray
    ) -> _LossResult:
        positive_scores = _sigmoid(positive_margins)
        unlabelled_scores = _sigmoid(unlabelled_margins)
        positive_risk = prior * np.logaddexp(0, -positive_margins).mean()
        negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        positive_grad = -prior * positive_scores * (1 - positive_scores)
        unlabelled_grad = unlabelled_scores * (1 - unlabelled_scores)
        if negative_risk < 0:
            return positive_risk, -positive_grad, -unlabelled_grad
        return (
            positive_risk + negative_risk,
            positive_grad + prior * (positive_scores - 1),
            unlabelled_grad,
        )

    return _minimise_loss(positives, unlabelled, compute_risk, weight_decay)


def _estimate_corpus_prior(
    docs: DataFrame,
    estimator: PriorEstimator,
    preprocess: Callable[[np.ndarray], np.ndarray],
) -> float:
    """Estimate the prior from a histogram of all documents, about one bin per sampled positive."""

    @F.arrow_udf("long")
    def assign_bins(texts: pa.Array) -> pa.Array:
        return pa.array(
            estimator.bins(preprocess(_build_feature_matrix(texts))), pa.int64()
        )

    counts = (
        docs.select(assign_bins(text_bytes()).alias("bin"))
        .groupBy("bin")
        .count()
        .toArrow()
    )
    return estimator.estimate(counts["bin"].to_numpy(), counts["count"].to_numpy())


def _minimise_loss(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    loss_fn: Callable[[np.ndarray, np.ndarray], _LossResult],
    weight_decay: np.ndarray | float,
) -> tuple[np.ndarray, int]:
    """Minimise a margin-based ``loss_fn`` and return the weights and the step count."""
    weights = np.zeros(positives.shape[1], positives.dtype)
    samples = (positives, unlabelled)

    def compute_loss_and_gradients() -> tuple[float, list[np.ndarray]]:
        loss, *margin_grads = loss_fn(
            *(np.einsum("ij,j->i", features, weights) for features in samples)
        )
        gradient = weight_decay * weights
        for features, margin_grad in zip(samples, margin_grads, strict=True):
            gradient += np.einsum("i,ij->j", margin_grad, features) / len(features)
        return loss + (weight_decay * weights**2).sum() / 2, [gradient]

    return weights, train_until_converged(
        [weights],
        compute_loss_and_gradients,
        rate=_RATE,
        tolerance=_TOLERANCE,
        round_steps=_ROUND_STEPS,
    )


def _estimate_prior_from_histogram(
    positive_scores: np.ndarray, histogram: np.ndarray
) -> float:
    """Estimate the prior from a histogram of all rows, binned by the sorted ``positive_scores``."""
    positive_tail = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positive_scores
    )
    unlabelled_tail = 1 - histogram.cumsum()[:-1] / histogram.sum()
    # With probability 0.9, each tail fraction's error is within its term at every threshold.
    error_bound = sum(
        (np.log(40) / (2 * num_rows)) ** 0.5
        for num_rows in (len(positive_scores), histogram.sum())
    )
    best_bin = ((unlabelled_tail + error_bound) / positive_tail).argmin()
    return float(np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 1))


def _assign_hash_folds(features: np.ndarray) -> np.ndarray:
    return np.fromiter(
        (crc32(row.tobytes()) % 2 for row in features), int, len(features)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = (extract_text_features(text.as_py()) for text in texts)
    return np.fromiter(rows, (np.float32, _NUM_TEXT_STATS + _WORD_BUCKETS), len(texts))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _sample_features(
    docs: DataFrame, trusted_df: DataFrame, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature matrices for the positive and unlabelled samples, scanning the texts once."""

    @F.arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _build_feature_matrix(texts)], pa.binary()
        )

    trusted_ids = docs.select("doc_id").join(
        trusted_df.select("doc_id"), "doc_id", "left_semi"
    )
    positive_ids = sample_ids(trusted_ids, sample_size, seed).withColumn(
        "trusted", F.lit(True)
    )
    unlabelled_ids = sample_ids(docs, sample_size, seed + 1).withColumn(
        "trusted", F.lit(False)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(positive_ids.union(unlabelled_ids)), "doc_id")
        .withColumn("features", encode_features(text_bytes()))
        .groupBy("doc_id", "trusted")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    sample.sort(key=lambda row: crc32(row.features))

    def decode_features(is_trusted: bool) -> np.ndarray:
        packed = b"".join(row.features for row in sample if row.trusted == is_trusted)
        return np.frombuffer(packed, np.float32).reshape(
            -1, _NUM_TEXT_STATS + _WORD_BUCKETS
        )

    return decode_features(True), decode_features(False)
