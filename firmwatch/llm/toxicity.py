"""Toxicity severity grading with cumulative-link ordinal regression.

A text's score is the sum of its word weights, and ordered thresholds divide the score range into grades:
``P(grade > k) = sigmoid(score - threshold[k])``. All thresholds share the same word weights, so a rare top grade
benefits from examples of milder grades and the cumulative probabilities stay monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmwatch.llm.arrays import matrix_to_list_array, struct_array
from firmwatch.llm.fitting import (
    FtrlOptimizer,
    TrainingSample,
    SparseRows,
    sample_labelled_documents,
)
from firmwatch.llm.frames import with_text_fields
from firmwatch.llm.words import ALPHANUMERIC, hash_words

# Large enough that hash collisions between harmless and toxic words are rare. Only features in use take memory.
FEATURE_BITS = 30

OPTIMIZER = FtrlOptimizer(rate=6.0, l1=0.1, l2=0.002, passes=6)

_THRESHOLD_LEARNING_RATE = 0.5
_MIN_THRESHOLD_GAP = 1e-3
_PRIOR_PSEUDOCOUNT = 2.0

_OUTPUT_SCHEMA = "severity DOUBLE, grade INT, toxic_probability DOUBLE, toxic BOOLEAN, grade_probabilities ARRAY<DOUBLE>"


@dataclass(frozen=True)
class SeverityModel:
    """Ascending ``grades``, the ``thresholds`` between them, and the sorted word features with their weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def train_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 2**27,
    optimizer: FtrlOptimizer = OPTIMIZER,
) -> SeverityModel:
    """Fit a model on ``grades`` rows of ``(doc_id, grade)``, where 0 is harmless and higher integers are more severe.

    Uses at most ``max_rows`` labelled documents and ``max_bytes`` of text; see ``sample_labelled_documents``. Rare
    grades are oversampled and reweighted to compensate. With a single grade the model always predicts it; with no
    labels it always predicts 0.
    """
    labels = grades.selectExpr("doc_id", "CAST(grade AS INT) AS label")
    return _fit_model(
        sample_labelled_documents(
            documents, labels, _extract_word_features, max_rows, max_bytes
        ),
        optimizer,
    )


def with_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected ``severity``, the median ``grade`` and the probability of each of the model's grades.

    ``toxic_probability`` is the probability of any grade above 0, and ``toxic`` is true when it exceeds 0.5. Each
    row, including duplicates, is scored on its text alone. A text with no words scores zero and gets the base rates.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    grades = model.grades
    thresholds = model.thresholds

    def predict(texts: pa.Array) -> pa.StructArray:
        prob_above = _sigmoid(
            _compute_scores(_extract_word_features(texts), *broadcast_model.value)[
                :, None
            ]
            - _pad_thresholds(thresholds)
        )
        probabilities = prob_above[:, :-1] - prob_above[:, 1:]
        toxic_probability = probabilities[:, grades > 0].sum(axis=1)
        return struct_array(
            severity=probabilities @ grades,
            grade=grades[(prob_above[:, 1:] > 0.5).sum(axis=1)],
            toxic_probability=toxic_probability,
            toxic=toxic_probability > 0.5,
            grade_probabilities=matrix_to_list_array(probabilities),
        )

    return with_text_fields(documents, predict, _OUTPUT_SCHEMA)


def _extract_word_features(texts: pa.Array) -> SparseRows:
    """Return binary bag-of-words features. They are not length-normalised, so an insult in a long text still counts."""
    word_hashes, offsets = hash_words(pc.utf8_lower(texts), ALPHANUMERIC)
    row_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    counts = SparseRows.counting(
        row_idx << FEATURE_BITS | word_hashes >> (64 - FEATURE_BITS),
        FEATURE_BITS,
        len(texts),
    )
    return SparseRows(counts.offsets, counts.features, np.ones_like(counts.values))


def _compute_scores(
    rows: SparseRows, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    weight_idx = (
        pc.index_in(rows.features, pa.array(features, pa.int64()))
        .fill_null(len(features))
        .to_numpy()
    )
    return rows.row_sums(np.append(weights, 0.0)[weight_idx])


def _fit_model(sample: TrainingSample, optimizer: FtrlOptimizer) -> SeverityModel:
    grades = np.array(sample.classes or [0], np.int32)
    if len(grades) == 1:
        return SeverityModel(grades, np.empty(0), np.empty(0, np.int32), np.empty(0))

    class_priors = sample.class_sizes / sample.class_sizes.sum()
    class_weights = class_priors * len(sample.rows) / np.bincount(sample.targets)
    cumulative_priors = np.cumsum(class_priors)[:-1]
    thresholds = np.log(cumulative_priors / (1 - cumulative_priors))
    grad_sq_sum = np.zeros(len(cumulative_priors))

    def compute_gradients(span: slice, scores: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient with respect to the scores, and update thresholds in place."""
        targets = sample.targets[span]
        bounds = _pad_thresholds(thresholds)
        lower = bounds[targets] - scores[:, 0]
        upper = bounds[targets + 1] - scores[:, 0]
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = class_weights[targets] * (_sigmoid(lower) + gap_term)
        grad_upper = -class_weights[targets] * (_sigmoid(-upper) + gap_term)

        grad_thresholds = (
            np.bincount(targets, grad_lower, len(bounds))
            + np.bincount(targets + 1, grad_upper, len(bounds))
        )[1:-1]
        grad_sq_sum[:] += grad_thresholds**2
        min_gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
        updated_thresholds = thresholds - _THRESHOLD_LEARNING_RATE * grad_thresholds / (
            1 + np.sqrt(grad_sq_sum)
        )
        thresholds[:] = np.maximum.accumulate(updated_thresholds - min_gaps) + min_gaps
        return -(grad_lower + grad_upper)[:, None]

    vocabulary, word_idx = np.unique(sample.rows.features, return_inverse=True)
    above_threshold_masks = (
        sample.rows.per_entry(sample.targets > threshold_idx)
        for threshold_idx in range(len(thresholds))
    )
    scales = np.max(
        [_log_count_ratios(word_idx, mask) for mask in above_threshold_masks], axis=0
    )
    rows = SparseRows(sample.rows.offsets, word_idx, scales[word_idx])
    active_features, weights = optimizer.fit(rows, len(rows), 1, compute_gradients)
    return SeverityModel(
        grades,
        thresholds,
        vocabulary[active_features],
        weights[0] * scales[active_features],
    )


def _log_count_ratios(
    word_idx: np.ndarray, is_above_threshold: np.ndarray
) -> np.ndarray:
    """Return each word's smoothed log ratio of observed to expected count above a threshold, clipped at zero.

    Scaling features by it (Wang and Manning, 2012) stops common words from acting as proxies for length or language.
    """
    observed = np.bincount(word_idx, is_above_threshold)
    expected = np.bincount(word_idx) * is_above_threshold.sum() / max(len(word_idx), 1)
    return (
        np.log((observed + _PRIOR_PSEUDOCOUNT) / (expected + _PRIOR_PSEUDOCOUNT))
        .clip(0)
        .astype(np.float32)
    )


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
