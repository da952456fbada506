"""Small test corpora. All texts here are synthetic."""

import os
import random
import re
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import sample_data_dir

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One\tONE one",
    "  leading and trailing  \n",
    "no\xa0break\u2003inside \x85 \x1c these",
    "\ufeffé e\u0301 İ ΟΔΟΣ 漢字 😀😀 \x00 nul",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "it's we'll 'quoted' <|endoftext|> 12,345.60 #*$%&|<>",
    "la " * 300,
    "ping pong " * 120,
    "x" * 30_000,
]

# Column names that the operators use for their outputs and intermediate values.
CONFLICTING_COLUMNS = (
    "row id count size length start offset kept score predicted label bucket address entry own turn page "
    "spans rest first profile elements key content verdict keep_id luck piece ids sequence_id taken part"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join("abcdefghij"[int(d)] for d in str(rng.randrange(vocab_size)))
        for _ in range(num_words)
    )


def assign_doc_ids(texts: Sequence[str | None]) -> list[Document]:
    """Assign each text a unique pseudorandom ID. IDs are sparse, unordered and may be negative."""
    return list(
        zip(
            random.Random(1).sample(range(-50, 10 * len(texts) + 50), len(texts)), texts
        )
    )


def build_edge_case_corpus() -> list[Document]:
    """Build a corpus with two copies of each edge-case text and one very long document."""
    return assign_doc_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 60_000)]
    )


def load_sample_corpus(scale: str) -> list[Document]:
    table = pq.read_table(Path(sample_data_dir(scale), "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_sample_labels(scale: str, name: str) -> dict[int, int]:
    table = pq.read_table(Path(sample_data_dir(scale), "labels.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table[name].to_pylist()))


def create_documents_df(
    spark: SparkSession, docs: Sequence[Document], sources: Sequence[str | None] = ()
) -> DataFrame:
    """Create a multi-partition documents DataFrame, with extra columns to expose column name collisions."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
            "text": pa.array([text for _, text in docs], pa.string()),
            "source": pa.array(sources or [None] * len(docs), pa.string()),
        }
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(name: str, text: str | None) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


# A duplicate row, an ID with conflicting texts, and rows with null IDs.
DOCS_WITH_INVALID_IDS = [
    (1, "a b c"),
    (1, "a b c"),
    (2, "short"),
    (2, "the longer one"),
    (None, "a b c"),
    (None, None),
]
