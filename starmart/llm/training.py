"""Sparse training matrix construction and the optimiser shared by the text classifiers.

Spark samples the labelled rows, feature-hashes their full texts and selects the hash buckets that
discriminate between the two labels. Each selected bucket becomes a column, and only the non-zero
entries of the sampled rows are collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import binary_column, binary_values, records
from starmart.llm.batches import Columns, map_batches, map_partitions, slice_by_bytes
from starmart.llm.documents import normalise_documents
from starmart.llm.ngrams import BUCKETS, NgramBags, NgramConfig
from starmart.llm.sparse import SparseRows
from starmart.llm.words import Words
from starmart.plans.checkpoints import Checkpoint, materialize, scratch_scope

# Enumerating every n-gram takes about 100 times as much memory as the input text.
_BATCH_BYTES = 512 << 10
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.8
# A column's scale is proportional to its G statistic raised to this power.
_SCALE_EXPONENT = 1.5

_SPARSE_ENTRY_DTYPE = np.dtype([("column", "<u4"), ("share", "<f4")])


@dataclass(frozen=True)
class TrainingSet:
    """A scaled sparse feature matrix and its labels.

    Entry (i, j) of `inputs` is the fraction of example i's n-gram bag in `buckets[j]`, times `scales[j]`.
    The most informative columns are scaled to about 1 and the rest to less, so regularisation
    penalises potentially spurious features most. Examples are in a deterministic pseudorandom order.
    """

    buckets: np.ndarray
    scales: np.ndarray
    inputs: SparseRows
    labels: np.ndarray


def build_training_set(
    docs: DataFrame, labels: DataFrame, config: NgramConfig, max_examples: int
) -> TrainingSet:
    """Build a training set from at most `max_examples` documents, given `labels` as (doc_id, 0 or 1).

    Labels that are null, neither 0 nor 1, or have no matching document are ignored. Identical texts
    are deduplicated into one example, and conflicting labels resolve to 1.
    """
    with scratch_scope(docs.sparkSession):
        sample = Checkpoint(
            _sample_labelled_texts(docs, labels, max_examples),
            size=F.count("*"),
            ones=F.sum("label"),
        )
        counts = _bucket_counts(sample.rows, config)
        g_statistic = _g_statistic(
            F.col("ones"), F.col("texts"), sample["ones"] or 0, sample["size"]
        )
        selected_features = (
            counts.select("bucket", g_statistic.alias("evidence"))
            .filter(F.col("evidence") >= _MIN_G_STATISTIC)
            .groupBy("bucket")
            .agg(F.max("evidence").alias("evidence"))
            .toArrow()
            .sort_by([("evidence", "descending"), ("bucket", "ascending")])
        )
        buckets = selected_features["bucket"].to_numpy().astype(np.int64)
        inputs, targets = _collect_feature_matrix(sample.rows, config, buckets)
    g_scores = selected_features["evidence"].to_numpy()
    nonzero_counts = np.bincount(inputs.columns, minlength=len(buckets))
    column_sums = inputs.weighted_sum(np.ones(len(targets), np.float32))
    scales = (
        (g_scores / g_scores[:1]) ** _SCALE_EXPONENT * nonzero_counts / column_sums
    ).astype(np.float32)
    inputs.values *= scales[inputs.columns]
    return TrainingSet(buckets, scales, inputs, targets)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    corpus = normalise_documents(docs)
    valid_labels = (
        labels.toDF("doc_id", "label")
        .filter("label IN (0, 1)")
        .join(corpus, "doc_id", "left_semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    doc_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    return (
        corpus.join(F.broadcast(doc_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def _bucket_counts(sample: DataFrame, config: NgramConfig) -> DataFrame:
    """Count the texts that contain each bucket (`texts`) and how many of them are positive (`ones`).

    A second row (`marks` = 1) counts only the texts for which `NgramBags.members` flags the bucket,
    which gives a stronger signal when labels are scarce.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((2 * BUCKETS, 2), np.int32)
        for batch in batches:
            for chunk in slice_by_bytes(batch, "text", _BATCH_BYTES):
                doc_idx, buckets, is_flagged = NgramBags(
                    Words(chunk["text"]), config
                ).members()
                flat_idx = 4 * buckets + chunk["label"].to_numpy()[doc_idx]
                np.add.at(
                    counts.reshape(-1),
                    np.append(flat_idx, flat_idx[is_flagged] + 2),
                    np.int32(1),
                )
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield {
            "bucket": seen // 2,
            "marks": seen % 2,
            "texts": counts[seen].sum(axis=1),
            "ones": counts[seen, 1],
        }

    partial_counts = map_partitions(
        sample, count_partition, "bucket int, marks int, texts int, ones int"
    )
    return partial_counts.groupBy("bucket", "marks").agg(
        F.sum("texts").alias("texts"), F.sum("ones").alias("ones")
    )


def _g_statistic(
    n_pos: Column, n_docs: Column, total_pos: int, total_docs: int
) -> Column:
    """Return the G-test (likelihood-ratio) statistic for independence of bucket presence and label."""

    def entropy_term(count: Column | int) -> Column:
        return F.lit(count) * F.log(F.greatest(F.lit(count), F.lit(1)))

    cells = (
        n_pos,
        n_docs - n_pos,
        total_pos - n_pos,
        total_docs - total_pos - n_docs + n_pos,
        total_docs,
    )
    marginals = (n_docs, total_docs - n_docs, total_pos, total_docs - total_pos)
    return 2 * (sum(map(entropy_term, cells)) - sum(map(entropy_term, marginals)))


def _collect_feature_matrix(
    sample: DataFrame, config: NgramConfig, buckets: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def vectorise(batch: pa.RecordBatch) -> Columns:
        matrix = NgramBags(Words(batch["text"]), config).shares(buckets)
        entries = records(
            _SPARSE_ENTRY_DTYPE, column=matrix.columns, share=matrix.values
        )
        return {
            "place": batch["place"],
            "label": batch["label"],
            "cells": binary_column(entries, matrix.sizes),
        }

    df = sample.withColumn("place", F.xxhash64("text"))
    table = map_batches(
        df, vectorise, "place long, label int, cells binary", limit=_BATCH_BYTES
    ).toArrow()
    table = table.sort_by("place")
    entries, sizes = binary_values(table["cells"].combine_chunks(), _SPARSE_ENTRY_DTYPE)
    return (
        SparseRows(
            entries["column"].copy(), entries["share"].copy(), sizes, len(buckets)
        ),
        table["label"].to_numpy(),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_examples: int,
    steps: int,
    rate: float,
    batch_size: int = 256,
) -> None:
    """Run Adam with a learning rate that decays linearly to zero.

    `gradient_fn` receives the example indices of each mini-batch. The parameters are updated in
    place, and the result is deterministic.
    """
    rng = np.random.default_rng(0)
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1 if n_examples else 0):
        batch_idx = rng.choice(n_examples, min(batch_size, n_examples), replace=False)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            params, gradient_fn(batch_idx), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
