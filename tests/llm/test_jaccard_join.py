import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.batches import map_groups
from starmart.llm.documents import normalise_documents
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.prefix_tree import PrefixTree, Sets
from starmart.llm.shingle_sets import shingle_sets
from starmart.llm.stars import connected_components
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

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def shingles(text: str | None, width: int = 5) -> set:
    doc_words = words((text or "").encode().lower().decode())
    return {
        tuple(doc_words[i : i + width])
        for i in range(max(len(doc_words) - width + 1, bool(doc_words)))
    }


def reference_jaccard_join(docs, width=5, threshold_percent=80) -> dict:
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    neighbours = defaultdict(set)
    for a, b in combinations(sets, 2):
        if (
            100 * min(len(sets[a]), len(sets[b]))
            >= threshold_percent * max(len(sets[a]), len(sets[b]))
            > 0
        ):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= threshold_percent * (
                len(sets[a]) + len(sets[b]) - overlap
            ):
                neighbours[a].add(b)
                neighbours[b].add(a)
    components = {}
    for root_id in sorted(sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbours[doc_id]
    return {
        doc_id: (len(sets[doc_id]), components[doc_id], len(neighbours[doc_id]))
        for doc_id in sets
    }


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by applying small edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed + i, size) for i, size in enumerate((6, 30, 60, 60, 200))
    ]
    for i in range(250):
        doc_words = words(rng.choice(texts))
        position = rng.randrange(len(doc_words) + 1)
        doc_words[position : position + rng.randrange(2)] = [
            f"edit{i % 40}"
        ] * rng.randrange(3)
        texts.append(" ".join(doc_words))
    return texts


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
        min_size=1,
        max_size=14,
    ),
    st.lists(st.booleans(), min_size=8, max_size=8),
    st.sampled_from([30, 50, 80, 100]),
)
@settings(deadline=None, max_examples=300)
def test_prefix_tree_returns_each_matching_pair_once(
    set_specs, leading_mask, threshold_percent
):
    weights = np.array([1, 2, 1, 5, 1, 3, 9, 1])
    members = [sorted(elements) for elements, _ in set_specs]
    sizes = [
        weights[elements].sum() + num_unshared
        for elements, (_, num_unshared) in zip(members, set_specs)
    ]
    sets = Sets(
        np.concatenate(members),
        np.array([len(elements) for elements in members]),
        np.array(sizes),
    )
    matches = PrefixTree(sets, weights).search(
        sets, threshold_percent, np.array(leading_mask)
    )

    def is_match(a: int, b: int) -> bool:
        intersection = sorted({*members[a]} & {*members[b]})
        overlap = weights[intersection].sum()
        return (
            100 * overlap >= threshold_percent * (sizes[a] + sizes[b] - overlap)
            and leading_mask[intersection[0]]
        )

    expected = [
        (a, b) for a in range(len(sizes)) for b in range(len(sizes)) if is_match(a, b)
    ]
    assert (
        sorted(
            (a, b)
            for indexed_ids, probe_ids in matches
            for a in indexed_ids
            for b in probe_ids
        )
        == expected
    )


def test_compact_shingle_sets_preserve_pairwise_overlap(spark):
    docs = assign_doc_ids(generate_near_duplicates(3)[:60])
    elements_by_id = collect_by_id(
        shingle_sets(
            normalise_documents(create_documents_df(spark, docs)), 5, bucket_bytes=500
        ),
        "elements",
    )
    for (a, text_a), (b, text_b) in combinations(docs, 2):
        assert sum(
            element.weight for element in {*elements_by_id[a]} & {*elements_by_id[b]}
        ) == len(shingles(text_a) & shingles(text_b))


def test_near_duplicates_match_reference_on_sample(spark, larger_data):
    assert collect_by_id(
        queries.near_duplicates(spark, larger_data), *RESULT_COLUMNS
    ) == reference_jaccard_join(load_sample_corpus("sf0.01"))


@pytest.mark.parametrize(
    "width, percent, block_size", [(5, 80, 1024), (5, 80, 7), (2, 55, 30), (5, 100, 3)]
)
def test_matches_all_pairs_reference(spark, width, percent, block_size):
    boundary_texts = [
        generate_text(77, 12),
        generate_text(77, 14),
        "Hot copy OF a text",
        *["hot copy of a text"] * 90,
        "É",
        "é",
    ]
    docs = assign_doc_ids(
        [text for _, text in build_edge_case_corpus()]
        + generate_near_duplicates(1)
        + boundary_texts
    )
    result_df = jaccard_join(
        create_documents_df(spark, docs), width, percent, block_size
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == reference_jaccard_join(
        docs, width, percent
    )


def test_handles_invalid_ids_and_corpora_without_words(spark):
    actual = collect_by_id(
        jaccard_join(create_documents_df(spark, DOCS_WITH_INVALID_IDS)), *RESULT_COLUMNS
    )
    assert (
        actual[2] == (1, 2, 0)
        and actual[1] == actual[actual[1][1]]
        and actual[1][2] == 1
        and len(actual) == 4
    )
    assert collect_by_id(
        jaccard_join(create_documents_df(spark, [(1, None), (2, "")])), *RESULT_COLUMNS
    ) == {1: (0, 1, 0), 2: (0, 2, 0)}
    assert jaccard_join(create_documents_df(spark, [])).count() == 0


def test_connected_components_of_long_chains(spark):
    ids = random.Random(0).sample(range(-500, 500), 300)
    chains = [ids[:200], sorted(ids[200:298]), ids[298:]]
    edges_df = spark.createDataFrame(
        [pair for chain in chains for pair in zip(chain, chain[1:])] + [(900, 900)]
    )
    expected = [
        (vertex, min(chain))
        for chain in chains
        for vertex in chain
        if vertex != min(chain)
    ]
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected
    )


def generate_edited_copies(seed: int, edit_counts: list[int]) -> list[str]:
    """Generate one copy of a 300-word text per edit count, with up to that many words replaced."""
    rng = random.Random(seed)
    original_words = words(generate_text(seed, 300))
    edits_per_copy = [
        {rng.randrange(300): f"edit{rng.random()}" for _ in range(count)}
        for count in edit_counts
    ]
    return [
        " ".join(
            edits.get(position, word) for position, word in enumerate(original_words)
        )
        for edits in edits_per_copy
    ]


def test_highly_similar_documents_avoid_pair_explosion(spark):
    docs = assign_doc_ids(generate_edited_copies(3, [2] * 2000))
    with mock.patch(
        "starmart.llm.jaccard_join.map_groups", wraps=map_groups
    ) as map_groups_spy:
        actual = collect_by_id(
            jaccard_join(create_documents_df(spark, docs), block_size=16),
            "component_id",
            "n_links",
        )
    assert actual == {doc_id: (min(docs)[0], 1999) for doc_id, _ in docs}
    assert sum(
        tile["count"] for tile in map_groups_spy.call_args.args[0].count().collect()
    ) < len(docs)


def test_cliques_preserve_edges_to_less_similar_documents(spark):
    texts = [
        *generate_edited_copies(4, [0, 1, 1, 2, 2, 3, 4, 5, 7, 9] * 12),
        *generate_edited_copies(5, [1, 2, 3, 6] * 10),
    ]
    docs = list(enumerate([*texts, *texts[::7]]))
    result_df = jaccard_join(create_documents_df(spark, docs), block_size=24)
    assert collect_by_id(result_df, *RESULT_COLUMNS) == reference_jaccard_join(docs)
