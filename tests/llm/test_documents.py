from starmart.llm.documents import normalise_documents, select_documents
from tests.llm.corpora import DOCS_WITH_INVALID_IDS, collect_by_id, create_documents_df
from tests.support import to_multiset, get_executed_plan


def test_keeps_longest_text_per_id_and_assigns_surrogate_keys_to_null_ids(spark):
    text_by_id = collect_by_id(
        normalise_documents(create_documents_df(spark, DOCS_WITH_INVALID_IDS)), "text"
    )
    assert (text_by_id.pop(1), text_by_id.pop(2)) == ("a b c", "the longer one")
    assert sorted(text_by_id.values()) == ["", "a b c"] and max(text_by_id) < 0


def test_unique_ids_need_no_shuffle(spark):
    docs_df = spark.range(5).selectExpr("id AS doc_id", "'text' AS text")
    assert "Exchange" not in get_executed_plan(normalise_documents(docs_df))


def test_selected_rows_are_unchanged(spark):
    docs_df = create_documents_df(spark, DOCS_WITH_INVALID_IDS)
    selected_df = select_documents(docs_df, normalise_documents(docs_df))
    assert selected_df.dtypes == docs_df.dtypes
    assert (
        set(to_multiset(selected_df)) <= set(to_multiset(docs_df))
        and selected_df.count() == 4
    )
