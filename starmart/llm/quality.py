"""Quality filtering using exact text statistics and a calibrated logistic regression on hashed n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import coverage_mask, runs, mix64
from starmart.llm.batches import Columns, map_batches
from starmart.llm.documents import texts
from starmart.llm.ngrams import TEXT_BYTES_PER_BATCH, NgramBags, NgramConfig
from starmart.llm.sparse import SparseRows
from starmart.llm.training import minimise_with_adam, sigmoid, build_training_set
from starmart.llm.words import RollingHash, Words

FEATURES = NgramConfig(character_sizes=(2, 3, 4), word_pairs=True)
SYMBOL = "[#*$%&|<>]"

_REPEAT_WIDTH = 3
_REGULARISATION = 0.1
_FOLDS = 4
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Absolute thresholds, so that a document's result is independent of the other documents being scored."""

    min_words: int = 50
    max_repeated_percent: int = 50
    keep: float = 0.5
    prefer: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """N-gram bucket weights and the monotonic calibration curve that maps scores to probabilities."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    curve: tuple[np.ndarray, np.ndarray]

    def probability(self, words: Words) -> np.ndarray:
        scores = sigmoid(
            NgramBags(words, FEATURES).mean(self.buckets, self.weights) + self.intercept
        )
        return np.interp(scores, *self.curve)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 6000
) -> QualityModel:
    """Train on at most `max_examples` documents, given `labels` as (doc_id, 1 if good else 0).

    The model is calibrated by isotonic regression on out-of-fold scores.
    Without usable labels, it predicts 0.5 for every text.
    """
    examples = build_training_set(docs, labels, FEATURES, max_examples)
    inputs = examples.inputs
    targets = examples.labels.astype(np.float32)
    indices = np.arange(len(targets))
    out_of_fold_scores = np.zeros(len(targets))
    for fold in range(_FOLDS):
        weights, intercept = _fit(inputs, targets, indices[indices % _FOLDS != fold])
        out_of_fold_scores[fold::_FOLDS] = sigmoid(
            inputs.take(indices[fold::_FOLDS]) @ weights + intercept
        )
    curve = calibration_curve(out_of_fold_scores, targets)
    weights, intercept = _fit(inputs, targets, indices)
    return QualityModel(examples.buckets, weights * examples.scales, intercept, curve)


def _fit(
    inputs: SparseRows, targets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, float]:
    weights = np.zeros(inputs.width, np.float32)
    intercept = np.zeros(1, np.float32)

    def compute_gradients(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        batch_inputs = inputs.take(rows[batch])
        errors = (
            sigmoid(batch_inputs @ weights + intercept) - targets[rows[batch]]
        ) / len(batch)
        return (
            batch_inputs.weighted_sum(errors) + _REGULARISATION / len(rows) * weights,
            errors.sum(),
        )

    minimise_with_adam(
        [weights, intercept], compute_gradients, len(rows), steps=800, rate=0.05
    )
    return weights, float(intercept[0])


def calibration_curve(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit increasing (score, positive rate) points with the pool adjacent violators algorithm.

    Pseudo-examples with a target of 0.5 at scores 0 and 1 keep the probabilities away from 0 and 1.
    """
    unique_scores, inverse = np.unique(np.append(scores, [0, 1]), return_inverse=True)
    counts = np.bincount(inverse)
    positives = np.bincount(inverse, np.append(targets, [0.5, 0.5]))
    pools = []
    for pool in np.column_stack([unique_scores * counts, positives, counts]):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    totals = np.array(pools)
    return totals[:, 0] / totals[:, 2], totals[:, 1] / totals[:, 2]


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Score the quality of each row, without a shuffle.

    Columns are doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank
    lines that duplicate an earlier line), n_repeat_words (words covered by a repeated trigram),
    base_failed (too short or too repetitive), kept, probability and grade.

    Null and empty texts have no words and fail. Null and duplicate ids pass through unchanged.
    """

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        lengths = pc.utf8_length(words.vocabulary).to_numpy()
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "word_chars": words.sum_by_text(lengths[words.codes]),
            "n_symbols": pc.count_substring_regex(batch["text"], SYMBOL),
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": words.sum_by_text(_repeated_ngram_mask(words)),
            "probability": model.probability(words),
        }

    schema = f"doc_id long, {_METRICS_SCHEMA}, probability double"
    metrics = map_batches(
        texts(docs), compute_metrics, schema, limit=TEXT_BYTES_PER_BATCH
    )
    n_words = F.col("n_words")
    probability = F.col("probability")
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * n_words
    )
    is_kept = ~failed & (probability >= limits.keep)
    grade = (
        F.when(~is_kept, "low")
        .when(probability >= limits.prefer, "high")
        .otherwise("middle")
    )
    return metrics.select(
        *metrics.columns[:-1],
        failed.alias("base_failed"),
        is_kept.alias("kept"),
        probability,
        grade.alias("grade"),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WIDTH)
    doc_word_hashes = mix64(words.owners << 32 | words.codes)
    fingerprints = RollingHash(doc_word_hashes).of(starts, starts + _REPEAT_WIDTH)
    order = np.argsort(fingerprints)
    _, counts = runs(fingerprints[order])
    repeated_starts = starts[order[np.repeat(counts > 1, counts)]]
    return coverage_mask(repeated_starts, repeated_starts + _REPEAT_WIDTH, len(words))
