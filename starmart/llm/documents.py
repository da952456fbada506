"""Document and word definitions shared by the corpus operators.

A corpus has an integer `doc_id` and a `text` column. Null text is treated as empty, and texts are
always processed in full. Operators read the columns they need by name and ignore all others.

Operators that compare documents need one row per ID, which `normalise_documents` provides:

- Rows that share an ID are versions of one document, and the one with the longest text is kept.
- A row with a null ID gets a negative surrogate ID, hashed from its text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_SIGN_BIT = -(1 << 63)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def texts(docs_df: DataFrame) -> DataFrame:
    """Select (doc_id, text) for every row, without deduplicating."""
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_id() -> Column:
    return F.coalesce(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).bitwiseOR(F.lit(_SIGN_BIT)),
    )


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Keep the full row with the longest text for each document. Text isn't shuffled if IDs are unique."""
    grouped_by_id = docs_df.select(
        document_id().alias("id"), F.struct("*").alias("row")
    ).groupBy("id")
    if docs_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_df
    sort_key = F.struct(
        F.length("row.text"), F.col("row.text"), F.col("row").cast("string")
    )
    return grouped_by_id.agg(F.max_by("row", sort_key).alias("row")).select("row.*")


def normalise_documents(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return (doc_id, text, *extra_columns) with one row per ID and no null IDs or texts."""
    deduplicated_df = deduplicate_by_doc_id(docs_df)
    return deduplicated_df.select(
        document_id().alias("doc_id"), text_or_empty().alias("text"), *extra_columns
    )


def select_documents(docs_df: DataFrame, selected_ids_df: DataFrame) -> DataFrame:
    """Return each document's row unchanged, once per occurrence of its doc_id in `selected_ids_df`."""
    keyed_df = deduplicate_by_doc_id(docs_df).select(
        document_id().alias("doc_id"), F.struct("*").alias("row")
    )
    return keyed_df.join(selected_ids_df.select("doc_id"), "doc_id").select("row.*")
