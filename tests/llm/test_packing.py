from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.packing import chunk_documents, assemble_sequences, pack_chunks
from starmart.llm.packing_plan import best_fit, plan_bins
from starmart.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    create_documents_df,
    build_edge_case_corpus,
    load_sample_corpus,
    token_ids,
)


def count_bins(patterns) -> int:
    return sum(pattern.bins for pattern in patterns)


def reference_chunks(docs, capacity=2048) -> list[tuple]:
    chunks = []
    for doc_id, text in docs:
        ids = np.array(token_ids(queries.TRAINING_TOKENIZER, text), "<u4")
        chunks += [
            (doc_id, n, start, ids[start : start + capacity])
            for n, start in enumerate(range(0, len(ids), capacity))
        ]
    return chunks


def assert_packed(rows, docs) -> int:
    """Assert that chunks match the reference and have valid offsets; return the sequence count."""
    expected = Counter(
        (*chunk_key, len(ids), crc32(ids)) for *chunk_key, ids in reference_chunks(docs)
    )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in rows
        )
        == expected
    )
    return assert_contiguous(rows)


def assert_contiguous(rows) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= 2048
    return len(sequence_lengths)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 30) | st.integers(1, 10**10)),
    st.integers(1, 12),
)
@settings(deadline=None, max_examples=300)
def test_plan_bins_assigns_each_item_once_within_capacity(length_counts, groups):
    assigned_counts = Counter()
    for pattern in plan_bins(
        np.array([length_counts.get(length, 0) for length in range(61)]), 60, 11, groups
    ):
        assert (
            pattern.bins > 0
            and 0 < sum(length * count for length, count in pattern.runs) <= 60
        )
        for length, count in pattern.runs:
            assigned_counts[length] += count * pattern.bins
    assert assigned_counts == length_counts


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= length), default=30
        )
        if capacity < 30:
            free_capacities.remove(capacity)
        free_capacities.append(capacity - length)
    patterns = best_fit([], np.bincount(np.array(lengths, int), minlength=31), 30)
    actual = [
        30 - sum(length * n for length, n in p.runs)
        for p in patterns
        for _ in range(p.bins)
    ]
    assert sorted(actual) == sorted(free_capacities)


def test_plan_bins_outperforms_best_fit_worst_case():
    counts = np.zeros(1001, np.int64)
    counts[[510, 270, 260, 230]] = np.array([6, 6, 6, 12]) * 10**6
    assert count_bins(best_fit([], counts, 1000)) == 11 * 10**6
    # The optimum is nine million bins; rounding the solution adds at most one bin per group.
    assert count_bins(plan_bins(counts, 1000, 200, 30)) <= 9 * 10**6 + 30


def test_sample_packing_is_near_optimal(spark, larger_data):
    rows = queries.packed_sequences(spark, larger_data).collect()
    assert (
        assert_packed(rows, load_sample_corpus("sf0.01"))
        <= 1.01 * sum(row.length for row in rows) / 2048
    )


@pytest.mark.parametrize(
    "docs",
    [[*build_edge_case_corpus(), *DOCS_WITH_INVALID_IDS], []],
    ids=["odd", "empty"],
)
def test_every_row_is_packed(spark, many_partitions, docs):
    assert_packed(
        queries.packing_layout(create_documents_df(spark, docs)).collect(), docs
    )


def test_equal_length_chunks_are_distributed_across_patterns(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id < 900, 1100 + id, 17) AS length"
    )
    rows = pack_chunks(chunks_df).collect()
    assert sorted(row.doc_id for row in rows) == list(range(30_000))
    assert assert_contiguous(rows) <= 1.01 * sum(row.length for row in rows) / 2048


def test_assembled_sequences_preserve_chunk_tokens(spark):
    docs = [*load_sample_corpus("sf0.001")[:20], *DOCS_WITH_INVALID_IDS]
    chunks_df = chunk_documents(
        create_documents_df(spark, docs),
        Vocabulary.from_file(queries.TRAINING_TOKENIZER),
        128,
    )
    actual = Counter()
    for row in assemble_sequences(pack_chunks(chunks_df, 128, groups=8)).collect():
        assert len(row.ids) <= 4 * 128
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(
            (doc_id, chunk.tobytes()) for doc_id, chunk in zip(row.doc_ids, chunks)
        )
    assert actual == Counter(
        (doc_id, ids.tobytes()) for doc_id, *_, ids in reference_chunks(docs, 128)
    )
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_chunks(chunks_df, 64)
