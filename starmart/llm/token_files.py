"""Read and write a corpus as Huffman-coded token ids, in files range-partitioned by ascending doc_id.

A token directory contains three Parquet tables:

- `code`: (id, length, block_size) for every token id in use, enough to rebuild the canonical code.
- `streams`: (part, offset, doc_id, n_tokens, checkpoints, bits) per document. `bits` holds the
  encoded ids, `checkpoints` the bit offset of each block, and `offset` the number of preceding
  tokens in the document's partition (`part`).
- `parts`: (part, first), where `first` is the partition's global token offset. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_column,
    binary_values,
    list_column,
    list_values,
    sizes_to_offsets,
)
from starmart.llm.batches import Columns, map_batches, map_partitions
from starmart.llm.documents import texts
from starmart.llm.huffman import HuffmanCode, EncodedBatch, code_lengths
from starmart.llm.tokenizing import Vocabulary
from starmart.plans.checkpoints import materialize, scratch_scope

_CODE_SCHEMA = "id int, length int, block_size int"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
_STREAMS_SCHEMA = f"part int, offset long, {_ENCODED_SCHEMA}"
_PARTS_SCHEMA = "part int, first long"
# Huffman coding needs tens of bytes of working memory per token.
_BATCH_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    max_bits: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize every row and write the token ids under `path`, which must not already contain a corpus.

    A single Huffman code, limited to `max_bits` per token, is built from the global token counts.
    Each block of `block_size` tokens can be decoded independently.

    Every document ends with the vocabulary's `end_id`, so a null or empty text yields only that id.
    Rows are not deduplicated. Null doc_ids sort first, and rows with the same doc_id are ordered by
    content hash. An empty corpus produces empty tables.
    """
    spark = docs.sparkSession
    vocab_size = vocabulary.size()
    id_dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"

    def tokenize(batch: pa.RecordBatch) -> Columns:
        ids, counts = vocabulary.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": binary_column(ids.astype(id_dtype), counts),
        }

    with scratch_scope(spark):
        tokens = materialize(
            map_batches(texts(docs), tokenize, "doc_id long, ids binary"),
            compression="zstd",
        )
        code = HuffmanCode(
            code_lengths(_count_token_ids(tokens, vocab_size, id_dtype), max_bits),
            block_size,
        )
        used_ids = np.flatnonzero(code.lengths)
        table = pa.table(
            {
                "id": used_ids,
                "length": code.lengths[used_ids],
                "block_size": np.full(len(used_ids), block_size),
            }
        )
        spark.createDataFrame(table, _CODE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/code"
        )
        streams = _sort_and_add_offsets(_encode(tokens, code, id_dtype))
        streams.write.parquet(f"{path}/streams", compression="uncompressed")

    sizes = (
        _read_table(spark, path, "streams", _STREAMS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", partition_offset.alias("first")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) per document, using only the files under `path`.

    `start` is the total token count of all preceding documents, and `ids` holds little-endian
    unsigned 32-bit integers.
    """
    code = read_huffman_code(spark, path)

    def decode(batch: pa.RecordBatch) -> Columns:
        counts = batch["n_tokens"].to_numpy()
        encoded = EncodedBatch(
            *binary_values(batch["bits"], "u1"), *list_values(batch["checkpoints"])
        )
        ids = binary_column(
            code.decode(encoded, counts).astype("<u4", copy=False), counts
        )
        return {
            "doc_id": batch["doc_id"],
            "start": batch["start"],
            "n_tokens": counts,
            "ids": ids,
        }

    # Small enough to broadcast: the table has one row per written file.
    partition_offsets = F.broadcast(_read_table(spark, path, "parts", _PARTS_SCHEMA))
    streams = _read_table(spark, path, "streams", _STREAMS_SCHEMA).join(
        partition_offsets, "part"
    )
    streams = streams.selectExpr(
        "doc_id", "first + offset AS start", "n_tokens", "checkpoints", "bits"
    )
    return map_batches(
        streams,
        decode,
        "doc_id long, start long, n_tokens long, ids binary",
        "bits",
        _BATCH_BYTES,
    )


def read_huffman_code(spark: SparkSession, path: str) -> HuffmanCode:
    ids, used_lengths, block_sizes = (
        c.to_numpy()
        for c in _read_table(spark, path, "code", _CODE_SCHEMA).toArrow().columns
    )
    lengths = np.zeros(ids.max(initial=0) + 1, np.int64)
    lengths[ids] = used_lengths
    return HuffmanCode(lengths, int(block_sizes.max(initial=1)))


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{table}")


def _count_token_ids(tokens: DataFrame, vocab_size: int, id_dtype: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                binary_values(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition, "id int, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _encode(tokens: DataFrame, code: HuffmanCode, id_dtype: str) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> Columns:
        ids, counts = binary_values(batch["ids"], id_dtype)
        encoded = code.encode(ids, counts)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": counts,
            "checkpoints": list_column(encoded.checkpoints, encoded.block_counts),
            "bits": binary_column(encoded.data, encoded.byte_counts),
        }

    return map_batches(tokens, encode, _ENCODED_SCHEMA, "ids", _BATCH_BYTES)


def _sort_and_add_offsets(encoded: DataFrame) -> DataFrame:
    """Sort the documents and add each one's token offset within its partition.

    Sorting happens after encoding to minimise the shuffle size.
    """

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + sizes_to_offsets(batch["n_tokens"].to_numpy())
            base_offset = offsets[-1]
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "offset": offsets[:-1],
            }

    # `row` only breaks ties between identical rows, so any number of them can span several partitions.
    sort_keys = ["doc_id", "content", "row"]
    df = encoded.withColumns(
        {
            "content": F.xxhash64("bits", "n_tokens"),
            "row": F.monotonically_increasing_id(),
        }
    )
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_partitions(
        df.withColumn("part", F.spark_partition_id()), add_offsets, _STREAMS_SCHEMA
    )
