from hashlib import sha256

import duckdb
import pytest

from starmart.definitions import definition
from starmart.llm import queries
from starmart.llm.exact_dedup import DigestIndex
from starmart.sources.datasets import table_path
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    collect_by_id,
    create_documents_df,
    build_edge_case_corpus,
    words,
)
from tests.support import assert_same_table, to_multiset, get_executed_plan


def test_query_matches_reference_sql(spark, larger_data):
    connection = duckdb.connect()
    connection.read_parquet(table_path(larger_data, "documents")).create_view(
        "documents"
    )
    expected = connection.sql(definition("exact_duplicates")).to_arrow_table()
    assert_same_table(queries.exact_duplicates(spark, larger_data).toArrow(), expected)


def test_deduplicates_edge_case_texts(spark, tmp_path):
    docs, expected = build_edge_case_corpus(), {}
    for doc_id, text in docs:
        normalised_text = "".join(words(text))
        group = [
            (-len(other or ""), i)
            for i, other in docs
            if "".join(words(other)) == normalised_text
        ]
        expected[doc_id] = (
            min(group)[1],
            len(group),
            min(group)[1] == doc_id,
            sha256(normalised_text.encode()).hexdigest(),
        )
    result_df = DigestIndex(spark, str(tmp_path), 4).add(
        create_documents_df(spark, docs)
    )
    assert (
        collect_by_id(result_df, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_incremental_batches_deduplicate_against_index_and_are_idempotent(
    spark, tmp_path
):
    DigestIndex(spark, str(tmp_path), 4).add(
        create_documents_df(spark, [(5, "old text"), (6, "other")])
    )
    for table in spark.catalog.listTables(pattern="digests_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened_index = DigestIndex(spark, str(tmp_path), 4)
    for _ in range(2):
        result_df = reopened_index.add(
            create_documents_df(spark, [(1, "old    text"), (2, "new"), (3, "n e w")])
        )
        assert collect_by_id(result_df, "keep_id", "kept") == {
            1: (5, False),
            2: (3, False),
            3: (3, True),
        }
        assert to_multiset(reopened_index.entries().select("keep_id")) == {
            (5,): 1,
            (6,): 1,
            (3,): 1,
        }
    with pytest.raises(ValueError, match="8 buckets"):
        DigestIndex(spark, str(tmp_path), 8).entries()


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 8)
    index.add(create_documents_df(spark, [(i, f"text {i}") for i in range(50)]))
    plan = get_executed_plan(
        index.unseen(spark.range(9).selectExpr("string(id) AS text_sha256"))
    )
    final_plan = plan.partition("Initial Plan")[0]
    assert (
        "SortMergeJoin" in final_plan
        and "LeftAnti" in final_plan
        and "Bucketed: true" in final_plan
    )
    assert final_plan.count("Exchange") == 1


def test_handles_invalid_ids_and_empty_batches(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 2)
    assert index.add(create_documents_df(spark, [])).count() == 0
    assert to_multiset(
        index.add(create_documents_df(spark, DOCS_WITH_INVALID_IDS)).select(
            "group_size", "kept"
        )
    ) == {
        (1, True): 2,
        (2, True): 1,
        (2, False): 1,
    }
