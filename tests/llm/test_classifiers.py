"""Tests for the quality and toxicity classifiers: exact statistics and accuracy on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.ngrams import NgramBags, NgramConfig
from starmart.llm.quality import calibration_curve, score_quality, train_quality_model
from starmart.llm.toxicity import score_toxicity, train_toxicity_model
from starmart.llm.training import build_training_set
from starmart.llm.words import Words
from starmart.sources.datasets import load, load_all, store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCS_WITH_INVALID_IDS,
    collect_by_id,
    create_documents_df,
    build_edge_case_corpus,
    generate_text,
    load_sample_corpus,
    load_sample_labels,
    words,
)
from tests.support import sample_data_dir

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(doc_words) < 50 or 100 * n_repeat_words > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def untrained(spark):
    empty_inputs = create_documents_df(spark, []), create_labels_df(spark, [])
    return train_quality_model(*empty_inputs), train_toxicity_model(*empty_inputs)


def test_scoring_and_training_use_same_ngram_features():
    bags = NgramBags(
        Words(pa.array([text or "" for text in EDGE_CASE_TEXTS])),
        NgramConfig((2, 5), word_pairs=True, plain=True),
    )
    text_indices, buckets, _ = bags.members()
    unique_buckets = np.unique(buckets)
    features = bags.shares(unique_buckets)
    weights = np.random.default_rng(0).normal(size=len(unique_buckets))
    assert np.allclose(
        features @ weights, bags.mean(unique_buckets, weights), atol=1e-5
    )
    assert np.allclose(
        features @ np.ones(len(unique_buckets)),
        [bool(words(text)) for text in EDGE_CASE_TEXTS],
    )
    assert features.values.all() and np.array_equal(
        np.repeat(np.arange(len(EDGE_CASE_TEXTS)), features.sizes), text_indices
    )


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = create_documents_df(
        spark,
        [*((i, generate_text(i, 5)) for i in range(3, 40)), *DOCS_WITH_INVALID_IDS],
    )
    labels_df = create_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (99, 1)]
    )
    assert sorted(
        build_training_set(docs_df, labels_df, NgramConfig((3,)), 100).labels
    ) == [0, 1]
    all_labels_df = create_labels_df(spark, [(i, i % 2) for i in range(40)])
    assert (
        len(build_training_set(docs_df, all_labels_df, NgramConfig((3,)), 12).labels)
        == 12
    )


def test_quality_statistics_match_reference_on_sample(spark, larger_data):
    quality_df = queries.quality_verdicts(spark, larger_data)
    assert collect_by_id(quality_df, *STATISTICS) == {
        i: reference_statistics(text) for i, text in load_sample_corpus("sf0.01")
    }
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_quality_statistics_match_reference_on_edge_cases(spark, untrained):
    quality_df = score_quality(
        create_documents_df(spark, build_edge_case_corpus()), untrained[0]
    )
    assert collect_by_id(quality_df, *STATISTICS) == {
        i: reference_statistics(text) for i, text in build_edge_case_corpus()
    }
    assert quality_df.filter("probability != 0.5 OR kept = base_failed").isEmpty()


def test_quality_model_is_accurate_and_calibrated_on_held_out_labels(spark):
    docs_df, labels_df = load_all(
        spark, sample_data_dir("sf0.1"), "documents", "labels"
    )
    model = train_quality_model(
        docs_df, labels_df.filter("doc_id % 4 != 0").select("doc_id", "quality")
    )
    predictions = collect_by_id(
        score_quality(docs_df.filter("doc_id % 4 = 0"), model),
        "base_failed",
        "kept",
        "probability",
    )
    true_labels = {
        i: label
        for i, label in load_sample_labels("sf0.1", "quality").items()
        if i in predictions
    }
    base_failed, kept, probability = (
        np.array(column) for column in zip(*(predictions[i] for i in true_labels))
    )
    is_positive = np.array(list(true_labels.values())) == 1
    assert (
        kept[is_positive & ~base_failed].mean() > 0.99
        and kept[~is_positive & ~base_failed].mean() < 0.05
    )
    for bin_mask in (probability < 0.5, probability >= 0.5):
        assert abs(probability[bin_mask].mean() - is_positive[bin_mask].mean()) < 0.05


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.random(50_000)
    eval_scores = np.linspace(0.05, 0.95, 10)
    curve = calibration_curve(scores, rng.random(len(scores)) < scores**3)
    assert np.interp(eval_scores, *curve) == pytest.approx(eval_scores**3, abs=0.04)


def test_toxicity_model_is_accurate_on_held_out_labels(spark):
    predictions = collect_by_id(
        queries.toxicity_scores(spark, sample_data_dir("sf0.1")),
        "held_out",
        "predicted",
    )
    confusion_matrix = Counter(
        (toxic, predictions[i][1])
        for i, toxic in load_sample_labels("sf0.1", "toxic").items()
        if predictions[i][0]
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, larger_data, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    store(
        load(spark, larger_data, "labels").withColumn("toxic", flipped_label),
        str(tmp_path),
        "labels",
    )
    store(
        load(spark, larger_data, "documents").repartition(3), str(tmp_path), "documents"
    )
    scores = [
        collect_by_id(queries.toxicity_scores(spark, data_dir), "score")
        for data_dir in (larger_data, str(tmp_path))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_learns_rare_toxic_words_alongside_many_common_ones(spark):
    # The toxic words are random letters generated for this test.
    toxic_words = [
        "".join(letters)
        for letters in np.random.default_rng(0).choice(
            list("klmnopqrstuvwxyz"), (160, 8)
        )
    ]
    common = " ".join(toxic_words[:150])
    rare = " ".join(toxic_words[150:])
    docs = [
        (i, f"{generate_text(i, 30)} {common if i < 60 else rare if i < 90 else ''}")
        for i in range(400)
    ]
    model = train_toxicity_model(
        create_documents_df(spark, docs),
        create_labels_df(spark, [(i, int(i < 90)) for i in range(400)]),
    )
    eval_docs = [
        (1, f"{generate_text(900, 30)} {common}"),
        (2, f"{generate_text(900, 30)} {rare}"),
        (3, generate_text(900, 30)),
    ]
    assert collect_by_id(
        score_toxicity(create_documents_df(spark, eval_docs), model), "predicted"
    ) == {1: 1, 2: 1, 3: 0}


def test_unseen_misspellings_are_recognised(spark):
    # The insults are synthetic test data.
    docs = [
        (
            i,
            f"{generate_text(i, 30)} {'you worthless nincompoop' if i % 4 == 0 else 'you'}",
        )
        for i in range(200)
    ]
    model = train_toxicity_model(
        create_documents_df(spark, docs),
        create_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(200)]),
    )
    eval_docs = [
        (1, f"{generate_text(900, 20)} WORTHLESSS nincompooop!"),
        (2, f"{generate_text(900, 20)} wonderful neighbour"),
    ]
    assert collect_by_id(
        score_toxicity(create_documents_df(spark, eval_docs), model), "predicted"
    ) == {1: 1, 2: 0}
    assert set(
        collect_by_id(
            score_toxicity(create_documents_df(spark, build_edge_case_corpus()), model),
            "predicted",
        ).values()
    ) == {0}


@pytest.mark.parametrize("docs", [DOCS_WITH_INVALID_IDS, [], [(1, None)]])
def test_every_row_is_scored(spark, untrained, docs):
    quality_model, toxicity_model = untrained
    id_counts = Counter(doc_id for doc_id, _ in docs)
    assert (
        Counter(
            row.doc_id
            for row in score_quality(
                create_documents_df(spark, docs), quality_model
            ).collect()
        )
        == id_counts
    )
    scores = score_toxicity(create_documents_df(spark, docs), toxicity_model).collect()
    assert Counter(row.doc_id for row in scores) == id_counts
    assert all(row.score == pytest.approx(0.1) for row in scores)
