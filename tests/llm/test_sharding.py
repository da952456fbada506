from collections import Counter

from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.sharding import assign_shards, document_bytes
from starmart.sources.datasets import load
from tests.llm.corpora import (
    DOCS_WITH_INVALID_IDS,
    collect_by_id,
    create_documents_df,
    build_edge_case_corpus,
)
from tests.support import to_multiset


def reference_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) == 1 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"b{prefix}-0" for doc_id, *_ in rows}
    child_buckets = (
        [row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"
    )
    return {
        k: v
        for bit, bucket in zip("01", child_buckets)
        for k, v in reference_shards(bucket, max_bytes, prefix + bit).items()
    }


def test_only_oversized_buckets_are_split(spark, larger_data):
    docs_df = load(spark, larger_data, "documents")
    rows = docs_df.select(
        "doc_id", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"), document_bytes()
    ).collect()
    for max_bytes in (80_000, 5_000):
        shards = assign_shards(docs_df, max_bytes)
        assert collect_by_id(shards.rows, "shard") == reference_shards(rows, max_bytes)
        directory = shards.directory.collect()
        assert sum(2**-bucket.depth for bucket in directory) == 1
        assert sum(bucket.n_rows for bucket in directory) == len(rows)
        assert len({bucket.depth for bucket in directory}) > 1


def test_shards_respect_size_limit_with_hot_keys_and_edge_cases(
    spark, many_partitions, tmp_path
):
    docs_df = create_documents_df(
        spark,
        [
            *build_edge_case_corpus(),
            *DOCS_WITH_INVALID_IDS,
            *[(7000, "one hot row")] * 900,
        ],
    )
    stored_df = assign_shards(docs_df.withColumn("shard", F.lit(3)), 4000).write(
        str(tmp_path)
    )
    assert to_multiset(stored_df.drop("shard")) == to_multiset(docs_df)
    shard_sizes = (
        stored_df.groupBy("shard").agg(F.sum(document_bytes()), F.count("*")).collect()
    )
    assert all(size <= 4000 or row_count == 1 for _, size, row_count in shard_sizes)
    file_counts = Counter(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert file_counts == {f"shard={name}": 1 for name, *_ in shard_sizes}


def test_sharded_sample_round_trip(spark, larger_data):
    stored_df = queries.sharded_documents(spark, larger_data)
    assert to_multiset(stored_df.drop("shard", "n_bytes")) == to_multiset(
        load(spark, larger_data, "documents")
    )


def test_empty_table(spark, tmp_path):
    shards = assign_shards(create_documents_df(spark, []))
    assert shards.write(str(tmp_path)).count() == 0
    assert to_multiset(shards.directory) == {(1, 0, 0, 0, None): 1}
