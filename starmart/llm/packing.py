"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import binary_column, concat_ranges
from starmart.llm.batches import Columns, map_batches
from starmart.llm.documents import texts
from starmart.llm.packing_plan import Pattern, plan_bins
from starmart.llm.tokenizing import Vocabulary
from starmart.operators.ordering import add_row_numbers
from starmart.plans.checkpoints import materialize

_SLOT_COLUMNS = ["first", "items", "per_sequence", "sequence_id", "offset"]


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize documents into (doc_id, piece, start, length, ids) chunks, splitting only those over `capacity`.

    `ids` holds little-endian unsigned 32-bit integers. Every document ends with the vocabulary's
    end token, so a null or empty text yields one single-token chunk. Null and duplicate doc_ids
    pass through unchanged, and duplicate rows produce duplicate chunks.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, token_counts = vocabulary.encode(batch["text"])
        chunks_per_doc = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(token_counts)), chunks_per_doc)
        chunk_indices = concat_ranges(np.zeros_like(token_counts), chunks_per_doc)
        lengths = np.minimum(
            token_counts[doc_indices] - chunk_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": binary_column(token_ids.astype("<u4", copy=False), lengths),
        }

    return map_batches(
        texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    large_fraction: float = 0.25,
    groups: int = 256,
) -> DataFrame:
    """Bin-pack chunks into sequences, adding `sequence_id` and `offset` columns.

    `chunks` must have doc_id, piece and length columns. Other columns pass through.

    Chunks longer than `large_fraction` of the capacity are rounded up within `groups` equal-frequency
    groups and packed optimally on the rounded lengths. The rest fill the gaps using best fit.

    Only the length histogram, at most `capacity` rows, is collected to the driver. The resulting plan
    maps the ranks of each length to sequences and is joined back to the chunks. Length ties are broken
    by a hash of doc_id, so a sequence holds unrelated documents. Empty input produces no sequences.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    length = F.col("length").cast("long")
    histogram = dict(
        chunks.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    length_counts = np.array(
        [histogram.get(size, 0) for size in range(capacity + 1)], np.int64
    )
    patterns = plan_bins(
        length_counts, capacity, int(capacity * large_fraction) + 1, groups
    )

    tiebreaker = F.xxhash64("doc_id", "piece").alias("luck")
    keyed = chunks.select(
        length,
        tiebreaker,
        F.xxhash64(F.struct("*")).alias("content"),
        F.struct("*").alias("row"),
    )
    keyed = keyed.withColumn("copy", F.monotonically_increasing_id())
    ranked = add_row_numbers(keyed, ["length", "luck", "content", "copy"], "rank", 0)
    slots, bucket_size = _build_slots(chunks.sparkSession, patterns, length_counts)
    return (
        ranked.withColumn("cell", F.expr(f"rank DIV {bucket_size}"))
        .join(F.broadcast(slots), "cell")
        .filter("rank >= first AND rank < first + items")
        .selectExpr(
            "row.*",
            "sequence_id + (rank - first) DIV per_sequence AS sequence_id",
            "offset + (rank - first) % per_sequence * length AS offset",
        )
    )


def _build_slots(
    spark: SparkSession, patterns: list[Pattern], length_counts: np.ndarray
) -> tuple[DataFrame, int]:
    """Return a lookup table of each pattern run's rank range and start position, and the join bucket size.

    For the range join, ranks are split into equal-width buckets, with no more buckets than runs, and
    each run is replicated to every bucket (`cell`) it overlaps. This at most doubles the row count,
    and a chunk joins to about two rows on average, even if one length fills the gaps in thousands
    of patterns.
    """
    next_rank = np.cumsum(length_counts) - length_counts
    rows, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.runs:
            rows.append(
                (
                    next_rank[length],
                    pattern.bins * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += pattern.bins * per_sequence
            offset += length * per_sequence
        sequence_id += pattern.bins
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    bucket_size = -(-int(length_counts.sum()) // len(rows)) if rows else 1
    buckets = F.expr(
        f"explode(sequence(first DIV {bucket_size}, (first + items - 1) DIV {bucket_size}))"
    )
    return (
        spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS)).withColumn(
            "cell", buckets
        ),
        bucket_size,
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed chunks into (sequence_id, doc_ids, offsets, ids) sequences."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
