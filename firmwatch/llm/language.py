"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained on a bounded sample using
follow-the-regularised-leader (FTRL) with an elastic-net penalty. A fifth of that sample is held out for temperature
scaling, which converts scores into calibrated probabilities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.arrays import (
    counts_to_offsets,
    struct_array,
    get_text_buffers,
    slice_texts,
)
from firmwatch.llm.fitting import (
    FtrlOptimizer,
    TrainingSample,
    SparseRows,
    sample_labelled_documents,
)
from firmwatch.llm.frames import sanitize_text, with_text_fields

UNDETERMINED = "und"

FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3

OPTIMIZER = FtrlOptimizer(
    rate=2.0, l1=0.02, l2=0.01, passes=3, smoothing=0.1, batch_rows=16
)

_LETTER_PATTERN = r"\p{L}"
_TEMPERATURE_GRID = np.geomspace(0.05, 20, 121)

# ASCII digits, punctuation and control characters carry no language signal, so treat them as word separators.
_SEPARATOR_BYTES = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATOR_BYTES, b" " * len(_SEPARATOR_BYTES))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``idf`` covers every feature, while ``features`` lists only those with a non-zero weight. ``weights`` has shape
    (languages, features).
    """

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_model(
    documents: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 2**26,
    optimizer: FtrlOptimizer = OPTIMIZER,
) -> LanguageModel:
    """Train a language classifier on the documents with a non-null ``lang``.

    The weights are fitted on a sample of at most ``max_rows`` documents and ``max_bytes`` of text, balanced across
    languages; see ``sample_labelled_documents``. If no documents are labelled, the model has no languages.
    """
    labelled = documents.filter("lang IS NOT NULL").select(
        "doc_id", sanitize_text(), F.col("lang").alias("label")
    )
    idf = _compute_idf(labelled)
    idf_bc = documents.sparkSession.sparkContext.broadcast(idf)
    sample = sample_labelled_documents(
        labelled,
        labelled,
        lambda texts: _tf_idf(texts, idf_bc.value),
        max_rows,
        max_bytes,
    )
    if not sample.classes:
        return LanguageModel([], idf, np.empty(0, np.int32), np.empty((0, 0)), 1.0)
    return LanguageModel(sample.classes, idf, *_fit_model(sample, optimizer))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable language as ``lang_pred`` and its calibrated probability as ``score``.

    Each row, including duplicates, is classified from its text alone. Ties go to the language that sorts first. A
    text with no letters gets ``und`` and a score of 0, as does every text if the model has no languages.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    dense_weights = np.zeros((len(model.languages), 2**FEATURE_BITS), np.float32)
    dense_weights[:, model.features] = model.weights / model.temperature
    model_bc = documents.sparkSession.sparkContext.broadcast((model.idf, dense_weights))
    labels = [*model.languages, UNDETERMINED]

    def predict_language(texts: pa.Array) -> pa.StructArray:
        idf, weights = model_bc.value
        probabilities = np.exp(
            _log_softmax(_tf_idf(texts, idf).scores(weights).astype(float))
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(
            has_letter, probabilities.argmax(axis=1), len(labels) - 1
        )
        return struct_array(
            lang_pred=pa.array(labels).take(label_indices),
            score=probabilities.max(axis=1) * has_letter,
        )

    return with_text_fields(
        documents, predict_language, "lang_pred STRING, score DOUBLE"
    )


def _count_char_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character 1- to 3-grams in each text, after lowercasing it and padding it with spaces."""
    texts = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    code_points = np.frombuffer(
        get_text_buffers(texts)[0]
        .translate(_SEPARATORS_TO_SPACES)
        .decode()
        .encode("utf-32-le"),
        "<u4",
    )
    lengths = pc.utf8_length(texts).to_numpy()
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )

    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[counts_to_offsets(lengths)[:-1]] = True
    code_points = code_points[keep_mask]
    row_bits = row_bits[keep_mask]

    keys = []
    ngram_hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes[:-1] ^ (ngram_hashes[:-1] >> 15) ^ code_points[offset:]
        ) * 0x9E3779B1
        start_row_bits = row_bits[: len(ngram_hashes)]
        keys.append(
            (start_row_bits | ngram_hashes >> (32 - FEATURE_BITS))[
                start_row_bits == row_bits[offset:]
            ]
        )
    return SparseRows.counting(np.concatenate(keys), FEATURE_BITS, len(texts))


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = _count_char_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    return SparseRows(
        counts.offsets,
        counts.features,
        values / counts.per_entry(np.sqrt(counts.row_sums(values**2))),
    )


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every feature.

    An extra slot after the last feature accumulates the total document count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**FEATURE_BITS + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for span in slice_texts(batch["text"]):
                np.add.at(
                    doc_freqs, _count_char_ngrams(batch["text"][span]).features, 1
                )
        nonzero_slots = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"slot": nonzero_slots, "holders": doc_freqs[nonzero_slots]}
        )

    partition_counts = documents.select("text").mapInArrow(
        count_doc_freqs, "slot BIGINT, holders BIGINT"
    )
    totals = (
        partition_counts.groupBy("slot")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(2**FEATURE_BITS + 1)
    doc_freqs[totals["slot"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_model(
    sample: TrainingSample, optimizer: FtrlOptimizer
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return features and weights trained on the first 80% of the sample, and a temperature fitted on the rest."""
    num_languages = len(sample.classes)
    num_train = len(sample.rows) - len(sample.rows) // 5
    y_true = np.eye(num_languages)[sample.targets]
    features, weights = optimizer.fit(
        sample.rows,
        num_train,
        num_languages,
        lambda span, scores: np.exp(_log_softmax(scores)) - y_true[span],
    )
    dense_weights = np.zeros((num_languages, 2**FEATURE_BITS), np.float32)
    dense_weights[:, features] = weights
    return (
        features,
        weights,
        fit_temperature(
            sample.rows.scores(dense_weights)[num_train:], y_true[num_train:]
        ),
    )


def fit_temperature(scores: np.ndarray, y_true: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy against the one-hot ``y_true``, or 1 if empty.

    As in Platt scaling, the labels are smoothed with one pseudo-observation, so the confidence learned from a
    perfectly classified validation set is limited by its size.
    """
    if not len(scores):
        return 1.0
    y_smooth = (y_true * len(y_true) + 1 / y_true.shape[1]) / (len(y_true) + 1)
    return float(
        min(
            _TEMPERATURE_GRID,
            key=lambda temperature: -(
                y_smooth * _log_softmax(scores / temperature)
            ).sum(),
        )
    )


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
