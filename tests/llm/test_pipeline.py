from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.packing import assemble_sequences
from starmart.llm.queries import toxicity_scores
from starmart.plans.checkpoints import materialize
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    create_documents_df,
    build_edge_case_corpus,
    load_sample_corpus,
    load_sample_labels,
    words,
)
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.llm.test_packing import assert_packed, reference_chunks
from tests.support import to_multiset, get_executed_plan


def run_stages(spark, docs_df, data_dir) -> tuple[list[list[tuple]], list]:
    """Return the (doc_id, text) rows from each intermediate stage and the final stage's output."""
    stage_outputs = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage_fn(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes and set(
            to_multiset(result_df)
        ) <= set(to_multiset(docs_df))
        docs_df = result_df
        stage_outputs.append(
            [tuple(row) for row in docs_df.select("doc_id", "text").collect()]
        )
    return (
        stage_outputs,
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect(),
    )


def test_each_stage_produces_expected_output(spark, larger_data):
    docs_df = spark.read.parquet(f"{larger_data}/documents.parquet")
    (non_toxic, exact_deduped, fuzzy_deduped, resampled), packed = run_stages(
        spark, docs_df, larger_data
    )

    retention_counts = Counter(
        (toxic, doc_id in dict(non_toxic))
        for doc_id, toxic in load_sample_labels("sf0.01", "toxic").items()
    )
    assert (
        retention_counts[1, False] > 4 * retention_counts[1, True]
        and retention_counts[0, True] > 99 * retention_counts[0, False]
    )
    assert sorted("".join(words(text)) for _, text in exact_deduped) == sorted(
        {"".join(words(t)) for _, t in non_toxic}
    )
    assert sorted(i for i, _ in fuzzy_deduped) == sorted(
        {
            component
            for _, component, _ in reference_jaccard_join(exact_deduped).values()
        }
    )
    assert (
        len(load_sample_corpus("sf0.01"))
        > len(non_toxic)
        > len(exact_deduped)
        > len(fuzzy_deduped)
        > len(set(resampled))
    )
    assert max(Counter(resampled).values()) in (2, 3)
    assert_packed(packed, resampled)
    assert sorted(corpus_pipeline.run(spark, larger_data).collect()) == sorted(packed)


def test_pack_sequences_output_includes_token_ids(spark, larger_data):
    docs = [*load_sample_corpus("sf0.001")[:20], *DOCS_WITH_INVALID_IDS]
    packed_df = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, docs), larger_data
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    assert actual == Counter(
        (doc_id, ids.tobytes()) for doc_id, *_, ids in reference_chunks(docs)
    )


def test_drop_toxic_uses_single_scan_without_shuffle(spark, larger_data):
    docs_df = spark.read.parquet(f"{larger_data}/documents.parquet").selectExpr(
        "*", "1.0 AS score", "1 AS predicted"
    )
    filtered_df = corpus_pipeline.drop_toxic(spark, docs_df, larger_data)
    plan = get_executed_plan(filtered_df).partition("Initial Plan")[0]
    assert (
        "Exchange" not in plan
        and plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        toxicity_scores(spark, larger_data).filter("predicted = 0").select("doc_id")
    )


@pytest.mark.parametrize(
    "docs",
    [[*build_edge_case_corpus(), *DOCS_WITH_INVALID_IDS], []],
    ids=["odd", "empty"],
)
def test_stages_handle_edge_case_input(spark, larger_data, docs):
    input_df = create_documents_df(spark, docs)
    input_rows = set(to_multiset(input_df))
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        result_df = stage_fn(spark, input_df, larger_data)
        output_rows = set(to_multiset(result_df))
        assert (
            result_df.dtypes == input_df.dtypes
            and output_rows <= input_rows
            and bool(output_rows) == bool(docs)
        )
