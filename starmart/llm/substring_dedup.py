"""Substring deduplication: use recompression to find and remove every repeat of an earlier passage.

Recompression assigns each window of words an anchor symbol, and equal windows get the same anchor.
Adjacent windows usually share an anchor and are grouped into a *span*. Only spans are shuffled,
keyed by anchor, and each falls into one of three cases:

- Unique: its anchor occurs nowhere else, so neither do its windows.
- Duplicate: an earlier span has the same anchor and words, so all of its windows are duplicates.
- Ambiguous: its anchor also occurs with different words, such as at the end of a repeated passage.
  Only these spans are compared window by window.

Word sequences are compared by 128 bits of fingerprints. Each batch resolves what it can locally and
emits one row per key, so even a passage that makes up a third of the corpus causes no key skew.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_column,
    binary_values,
    coverage_mask,
    list_column,
    sizes_to_offsets,
    run_start_mask,
    concat_ranges,
    runs,
    mix64,
)
from starmart.llm.batches import Columns, map_batches
from starmart.llm.documents import normalise_documents
from starmart.llm.recompression import MAX_WIDTH, find_anchors
from starmart.llm.words import RollingHash, Words
from starmart.plans.checkpoints import materialize

_OPEN, _REPEAT, _DOUBT = range(3)
# Each row covers the windows of a document that begin at words `start` to `start + size - 1`.
_CANDIDATES_SCHEMA = (
    "key long, content long, doc_id long, start int, size int, verdict tinyint"
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_words, n_removed, removed, text) per document.

    A word is removed if it lies in a window of `width` words that also occurs earlier, in the same
    document or one with a smaller id. Windows are compared on the original input. `removed` lists
    the removed word ranges, and `text` holds the remaining words, each with its trailing whitespace.

    Texts shorter than `width` words are unchanged, null texts are treated as empty, and null and
    duplicate ids are handled as in `normalise_documents`.
    """
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"a window has 1 to {MAX_WIDTH} words")
    corpus = normalise_documents(docs)
    ranges_by_doc = materialize(
        _classify_spans(corpus, width)
        .groupBy("doc_id")
        .agg(
            _collect_ranges(_REPEAT).alias("repeats"),
            _collect_ranges(_DOUBT).alias("doubts"),
        )
    )
    annotated = corpus.join(ranges_by_doc, "doc_id", "left")
    confirmed = (
        _find_duplicate_windows(annotated, width)
        .groupBy("doc_id")
        .agg(_collect_ranges(_REPEAT).alias("confirmed"))
    )
    duplicate_ranges = F.flatten(
        F.array_compact(F.array("repeats", "confirmed"))
    ).alias("repeats")
    joined = annotated.join(confirmed, "doc_id", "left").select(
        "doc_id", "text", duplicate_ranges
    )
    return map_batches(joined, lambda batch: _cut(batch, width), _RESULT_SCHEMA)


def _collect_ranges(status: int) -> Column:
    return F.collect_list(F.when(F.col("verdict") == status, F.struct("start", "size")))


def _generate_candidates(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    # Local results depend on a batch's rows, so sort to ensure a retried task forms the same batches.
    return map_batches(df.sortWithinPartitions("doc_id"), batch_fn, _CANDIDATES_SCHEMA)


def _classify_spans(corpus: DataFrame, width: int) -> DataFrame:
    by_anchor = Window.partitionBy("key").orderBy("content", "doc_id", "start")
    full_frame = by_anchor.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = (
        F.when(F.col("verdict") != _OPEN, F.col("verdict"))
        .when(F.lag("content").over(by_anchor) == F.col("content"), _REPEAT)
        .when(
            F.min("content").over(full_frame) != F.max("content").over(full_frame),
            _DOUBT,
        )
    )
    spans = _generate_candidates(corpus, lambda batch: _span_candidates(batch, width))
    return spans.withColumn("verdict", status).filter(
        "verdict IS NOT NULL AND size > 0"
    )


def _find_duplicate_windows(annotated: DataFrame, width: int) -> DataFrame:
    ambiguous_docs = annotated.filter("size(doubts) > 0").select(
        "doc_id", "text", "doubts"
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("key", "content").orderBy("doc_id", "start")
        )
        > 1
    )
    windows = _generate_candidates(
        ambiguous_docs, lambda batch: _window_candidates(batch, width)
    )
    classified = windows.withColumn(
        "verdict", F.when(is_duplicate, _REPEAT).otherwise(F.col("verdict"))
    )
    return classified.filter(F.col("verdict") == _REPEAT)


class _CandidateBuilder:
    """Accumulates the candidate rows emitted by one batch. Positions are word indices across the batch."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = Words(batch["text"])
        self._doc_ids = batch["doc_id"].to_numpy()
        self._parts: list[dict[str, np.ndarray]] = []

    def add(
        self,
        keys: np.ndarray,
        content_hashes: np.ndarray,
        positions: np.ndarray,
        sizes: np.ndarray,
        status: int,
    ):
        doc_idx = self.words.owners[positions]
        self._parts.append(
            {
                "key": keys.view(np.int64),
                "content": content_hashes.view(np.int64),
                "doc_id": self._doc_ids[doc_idx],
                "start": positions - self.words.offsets[doc_idx],
                "size": sizes,
                "verdict": np.full(len(positions), status),
            }
        )

    def settle(self, positions: np.ndarray, sizes: np.ndarray, status: int) -> None:
        """Add already classified windows as merged ranges, keyed only to spread them across partitions."""
        windows = np.flatnonzero(
            coverage_mask(positions, positions + sizes, len(self.words))
        )
        range_starts, sizes = runs(
            windows - np.arange(len(windows)), self.words.owners[windows]
        )
        positions = windows[range_starts]
        keys = mix64(self._doc_ids[self.words.owners[positions]])
        self.add(keys, np.zeros_like(keys), positions, sizes, status)

    def columns(self) -> Columns:
        return {
            name: np.concatenate([part[name] for part in self._parts])
            for name in self._parts[0]
        }


def _span_candidates(batch: pa.RecordBatch, width: int) -> Columns:
    builder = _CandidateBuilder(batch)
    hashes = builder.words.hashes()
    windows = builder.words.window_starts(width)
    rolling_hash = RollingHash(hashes)
    anchor_starts, anchor_ends = find_anchors(hashes, rolling_hash, width)
    span_starts, sizes = runs(anchor_starts[windows], anchor_ends[windows])
    positions = windows[span_starts]
    keys = rolling_hash.of(anchor_starts[positions], anchor_ends[positions])
    content_hashes = rolling_hash.of(positions, positions + sizes + width - 1)

    order = np.lexsort((content_hashes, keys))
    is_first = run_start_mask(keys[order], content_hashes[order])
    builder.settle(positions[order[~is_first]], sizes[order[~is_first]], _REPEAT)

    distinct = order[is_first]
    key_starts, variant_counts = runs(keys[distinct])
    ambiguous = distinct[np.repeat(variant_counts > 1, variant_counts)]
    builder.settle(positions[ambiguous], sizes[ambiguous], _DOUBT)
    # Emit one empty span per ambiguous anchor so its spans in other batches are marked ambiguous too.
    markers = distinct[key_starts[variant_counts > 1]]
    builder.add(
        keys[markers],
        np.zeros_like(markers),
        positions[markers],
        np.zeros_like(markers),
        _OPEN,
    )

    unresolved = np.sort(distinct[key_starts[variant_counts == 1]])
    builder.add(
        keys[unresolved],
        content_hashes[unresolved],
        positions[unresolved],
        sizes[unresolved],
        _OPEN,
    )
    return builder.columns()


def _window_candidates(batch: pa.RecordBatch, width: int) -> Columns:
    builder = _CandidateBuilder(batch)
    hashes = builder.words.hashes()
    positions = np.sort(
        concat_ranges(*_batch_ranges(batch["doubts"], builder.words.offsets))
    )
    keys, content_hashes = (
        RollingHash(hashes, base).of(positions, positions + width)
        for base in RollingHash.BASES
    )
    order = np.lexsort((content_hashes, keys))
    is_first = run_start_mask(keys[order], content_hashes[order])
    duplicates = order[~is_first]
    distinct = np.sort(order[is_first])
    builder.settle(positions[duplicates], np.ones_like(duplicates), _REPEAT)
    builder.add(
        keys[distinct],
        content_hashes[distinct],
        positions[distinct],
        np.ones_like(distinct),
        _OPEN,
    )
    return builder.columns()


def _batch_ranges(
    ranges: pa.ListArray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document (start, size) ranges to batch-level word positions and sizes."""
    starts, sizes = (field.to_numpy() for field in ranges.flatten().flatten())
    return (
        np.repeat(word_offsets[:-1], ranges.value_lengths().to_numpy()) + starts,
        sizes,
    )


def _cut(batch: pa.RecordBatch, width: int) -> Columns:
    data, lengths = binary_values(batch["text"], "u1")
    text_offsets = sizes_to_offsets(lengths)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) < 5)
    after_separator = np.append(True, is_whitespace)
    after_separator[text_offsets] = True
    word_byte_starts = np.flatnonzero(after_separator[:-1] & ~is_whitespace)
    word_offsets = np.searchsorted(word_byte_starts, text_offsets)

    positions, sizes = _batch_ranges(batch["repeats"], word_offsets)
    removed_words = np.flatnonzero(
        coverage_mask(positions, positions + sizes + width - 1, len(word_byte_starts))
    )
    n_removed = np.diff(np.searchsorted(removed_words, word_offsets))
    doc_idx = np.repeat(np.arange(len(lengths)), n_removed)
    range_starts, sizes = runs(removed_words - np.arange(len(removed_words)), doc_idx)
    positions = removed_words[range_starts]
    doc_idx = doc_idx[range_starts]

    byte_ends = np.minimum(
        np.append(word_byte_starts, len(data))[positions + sizes],
        text_offsets[doc_idx + 1],
    )
    byte_counts = byte_ends - word_byte_starts[positions]
    remaining_bytes = np.delete(
        data, concat_ranges(word_byte_starts[positions], byte_counts)
    )
    remaining_lengths = lengths - np.bincount(
        doc_idx, byte_counts, len(lengths)
    ).astype(np.int64)
    starts = positions - word_offsets[doc_idx]
    removed_ranges = pa.StructArray.from_arrays(
        [starts, starts + sizes], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(word_offsets),
        "n_removed": n_removed,
        "removed": list_column(
            removed_ranges, np.bincount(doc_idx, minlength=len(lengths))
        ),
        "text": binary_column(remaining_bytes, remaining_lengths).view(pa.string()),
    }
