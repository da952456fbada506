import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.mixing import mix_sources, named_weights, permute, cyclic_weights
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCS_WITH_INVALID_IDS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
    load_sample_corpus,
    words,
)
from tests.support import to_multiset, get_executed_plan


def reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = Fraction(
            source_sizes.total() - sum(capped_targets.values()),
            sum(uncapped_weights.values()),
        )
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_targets_met(rows, docs):
    assert {row.doc_id: row.size for row in rows} == {
        i: len(words(text)) for i, text in docs
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


@pytest.fixture(scope="module")
def uneven(spark):
    """Mix a skewed corpus: a hot source, tiny sources that hit the epoch cap, a null source and one with no words."""
    rng = random.Random(0)
    docs = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(i, rng.choice([3, 40, 40, 300])) for i in range(120)),
        ]
    )
    sources = ["blank"] * 3 + rng.choices(
        ["hot", "Z", "é", "😀", "\uffff", None], [60, 2, 12, 2, 9, 9], k=130
    )
    docs_df = create_documents_df(spark, docs, sources)
    return (
        docs,
        docs_df,
        mix_sources(docs_df, cyclic_weights(5, 2, 1), block_words=32, shard_blocks=50),
    )


def test_sample_mix_meets_targets_and_is_deterministic(spark, larger_data, configure):
    mix_df = queries.source_mix(spark, larger_data)
    rows = mix_df.collect()
    assert_targets_met(rows, load_sample_corpus("sf0.01"))
    assert "Python" not in get_executed_plan(mix_df)
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(queries.source_mix(spark, larger_data).collect()) == sorted(rows)


def test_redistributes_excess_budget_from_capped_sources(uneven):
    docs, _, mix = uneven
    rows = mix.taken().collect()
    assert_targets_met(rows, docs)
    assert any(row.taken == 3 * row.size > 0 for row in rows)


def test_blocks_match_planned_spans_and_fill_shards(uneven):
    docs, docs_df, mix = uneven
    text_by_id, expected = dict(docs), {}
    for span in mix.spans.orderBy("offset").collect():
        block = expected.setdefault((span.shard, span.slot), [])
        assert len(block) == span.offset
        block += words(text_by_id[span.doc_id])[span.start : span.start + span.length]
    blocks = mix.blocks(docs_df).collect()
    assert {(row.shard, row.slot): row.words for row in blocks} == expected
    assert sorted(expected) == [
        divmod(position, 50) for position in range(len(expected))
    ]
    assert (
        max(Counter(row.source for row in blocks if len(row.words) != 32).values()) <= 3
    )
    assert len({row.source for row in blocks if row.shard == 0}) >= 4


def test_whole_document_sampling_is_within_half_a_document_of_target(uneven):
    *_, mix = uneven
    stats_by_id = collect_by_id(mix.taken(), "source", "size", "target")
    doc_epoch_counts = to_multiset(mix.whole_documents())
    sampled_sizes = Counter()
    for doc_id, _ in doc_epoch_counts:
        sampled_sizes[stats_by_id[doc_id][0]] += stats_by_id[doc_id][1]
    assert set(doc_epoch_counts.values()) == {1} and {
        epoch for _, epoch in doc_epoch_counts
    } == {0, 1, 2}
    assert all(
        abs(sampled_sizes[source] - target) <= 150.5
        for source, _, target in stats_by_id.values()
    )


def test_permute_is_bijective_for_any_size(spark):
    positions_df = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS i FROM VALUES 1, 2, 7, 1000 AS t(size)"
    )
    permuted_rows = positions_df.select(
        "size", "i", permute(F.col("i"), F.col("size"), F.lit(9)).alias("to")
    ).collect()
    assert sorted((row.size, row.to) for row in permuted_rows) == sorted(
        (row.size, row.i) for row in permuted_rows
    )
    assert (
        200
        < sum(row.i < 500 and row.to < 500 for row in permuted_rows if row.size == 1000)
        < 300
    )


def test_named_weights_with_downsampling(spark):
    docs_df = create_documents_df(
        spark, [(i, generate_text(i, 100)) for i in range(4)], ["a", "b", "c", None]
    )
    mix = mix_sources(docs_df, named_weights({"a": 3, "b": 1}), share=0.5)
    assert collect_by_id(mix.taken(), "taken") == {0: 150, 1: 50, 2: 0, 3: 0}


@pytest.mark.parametrize(
    "docs, taken", [([], []), ([(1, " ")], [0]), (DOCS_WITH_INVALID_IDS, [0, 3, 3, 3])]
)
def test_degenerate_corpora(spark, docs, taken):
    assert (
        sorted(
            collect_by_id(
                queries.standard_mix(create_documents_df(spark, docs)).taken(), "taken"
            ).values()
        )
        == taken
    )
