import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.arrays import mix64
from starmart.llm.recompression import find_anchors
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.words import RollingHash
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    build_edge_case_corpus,
    generate_text,
    load_sample_corpus,
    words,
)


def reference_substring_dedup(docs, width) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(docs):
        doc_words, removed[doc_id] = words(text), set()
        for start in range(len(doc_words) - width + 1):
            window = tuple(doc_words[start : start + width])
            if window in seen:
                removed[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed


def generate_overlapping_texts(seed: int, vocab_size: int) -> list[str]:
    """Generate texts from overlapping slices of shared passages, repeated words and random filler."""
    rng = random.Random(seed)
    passages = [words(generate_text(seed + i, 120, vocab_size)) for i in range(4)] + [
        ["a"] * 120,
        ["a", "b", "c"] * 40,
    ]

    def generate_segment() -> str:
        start = rng.randrange(100)
        excerpt = rng.choice(passages)[start : start + rng.choice([5, 19, 20, 21, 45])]
        return (
            rng.choice(" \n\t").join(excerpt)
            + " "
            + generate_text(rng.getrandbits(30), rng.randrange(25), vocab_size)
        )

    return [
        " ".join(generate_segment() for _ in range(rng.randrange(6))) for _ in range(60)
    ]


@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.lists(st.integers(0, 3), max_size=9)),
    st.integers(1, 24),
)
@settings(deadline=None, max_examples=400)
def test_identical_windows_have_same_anchor_regardless_of_context(
    passage, fillers, width
):
    sequence = [word for filler in fillers for word in passage + filler]
    hashes = mix64(np.array(sequence, np.int64))
    starts, ends = find_anchors(hashes, RollingHash(hashes), width)
    anchor_by_window = {}
    for offset in range(len(sequence) - width + 1):
        anchor = (starts[offset] - offset, ends[offset] - offset)
        assert 0 <= anchor[0] < anchor[1] <= width
        assert (
            anchor_by_window.setdefault(
                tuple(sequence[offset : offset + width]), anchor
            )
            == anchor
        )


def test_neighbouring_windows_share_anchors():
    hashes = mix64(np.arange(20_000))
    assert (
        len(set(zip(*find_anchors(hashes, RollingHash(hashes), 20)))) < len(hashes) / 6
    )


def test_sample_dedup_matches_reference(spark, larger_data):
    docs, expected = load_sample_corpus("sf0.01"), {}
    removed = reference_substring_dedup(docs, 20)
    for doc_id, text in docs:
        deduped_text = " ".join(
            word for i, word in enumerate(words(text)) if i not in removed[doc_id]
        )
        expected[doc_id] = (
            len(words(text)),
            len(removed[doc_id]),
            sha256(deduped_text.encode()).hexdigest(),
        )
    assert (
        collect_by_id(
            queries.repeated_passages(spark, larger_data),
            "n_words",
            "n_removed",
            "kept_sha256",
        )
        == expected
    )


@pytest.mark.parametrize("width", [1, 7, 20, 50])
def test_dedup_matches_brute_force_reference(spark, many_partitions, width):
    docs = assign_doc_ids(
        [text for _, text in build_edge_case_corpus()]
        + generate_overlapping_texts(1, 3)
        + 2 * generate_overlapping_texts(2, 5000)
    )
    removed = reference_substring_dedup(docs, width)
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, docs), width),
        "n_removed",
        "removed",
        "text",
    )
    for doc_id, text in docs:
        n_removed, spans, deduped_text = actual[doc_id]
        assert [i for start, end in spans for i in range(start, end)] == sorted(
            removed[doc_id]
        )
        assert words(deduped_text) == [
            word for i, word in enumerate(words(text)) if i not in removed[doc_id]
        ]
        assert n_removed == len(removed[doc_id]) and (
            n_removed or deduped_text == (text or "")
        )


def test_handles_invalid_ids_and_empty_corpora(spark):
    actual = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, DOCS_WITH_INVALID_IDS), 3),
        "text",
    )
    assert (actual[1], actual[2], len(actual)) == ("", "the longer one", 4)
    assert collect_by_id(
        remove_repeated_passages(create_documents_df(spark, [(1, None)])),
        "n_words",
        "text",
    ) == {1: (0, "")}
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
