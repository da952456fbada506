"""Build a compact, equivalent form of each document's word shingle set, in a single global order.

A shingle's posting list (`circle`) is the set of documents that contain it. Shingles with the same
posting list appear in exactly the same intersections, so they are merged into one element weighted
by their count. A shingle unique to one document only contributes to that document's set size. The
compacted set usually has just a few elements and still gives exact intersection sizes.

Each batch assigns ids to its partial posting lists (`part`), which cover only its own documents.
A posting list's id is the sum of its hashed part ids, so a shingle costs one entry per batch
regardless of its document frequency. Shingles and posting lists are identified by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_column,
    binary_values,
    list_column,
    sizes_to_offsets,
    run_start_mask,
    concat_ranges,
    records,
    run_starts,
    runs,
    mix64,
)
from starmart.llm.batches import Columns, map_batches, map_groups
from starmart.llm.words import RollingHash, Words

# This much text yields about two million shingles, which a single task counts in memory.
TEXT_BYTES_PER_BUCKET = 12 << 20

# Records are packed into one row per batch and bucket for the shuffle.
_POSTING_DTYPE = np.dtype([("part", "<u4"), ("holders", "<u4")])
_MEMBER_DTYPE = np.dtype([("part", "<u4"), ("doc_id", "<i8"), ("n_shingles", "<u4")])
_ELEMENT_DTYPE = np.dtype(
    [("circle", "<i8"), ("part", "<u4"), ("weight", "<i4"), ("frequency", "<i8")]
)

_SETS_SCHEMA = "doc_id long, n_shingles long, elements array<struct<frequency: long, circle: long, weight: int>>"


def shingle_sets(
    corpus: DataFrame, shingle_size: int, bucket_bytes: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Return (doc_id, n_shingles, elements) for the output of `normalise_documents`, rarest elements first."""
    text_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        corpus.sparkSession.sparkContext.defaultParallelism, text_bytes // bucket_bytes
    )

    # Part ids depend on a batch's rows, so sort to ensure a retried task forms the same batches.
    postings = map_batches(
        corpus.sortWithinPartitions("doc_id"),
        lambda batch: _build_postings(batch, shingle_size, n_buckets),
        "bucket long, batch long, shingles binary, holdings binary, members binary",
    )
    merged = map_groups(
        postings.groupBy("bucket"),
        _merge_postings,
        "batch long, elements binary, members binary",
    )
    return map_groups(
        merged.groupBy("batch"), _assign_elements_to_documents, _SETS_SCHEMA
    )


def _pack_by_key(
    key_column: str, **columns: tuple[np.ndarray, np.ndarray]
) -> dict[str, object]:
    """Pack records into one row per key. Each column is a (keys, records) pair in ascending key order."""
    unique_keys = np.unique(
        np.concatenate([keys[run_starts(keys)] for keys, _ in columns.values()])
    )
    packed = {
        name: binary_column(
            values, np.diff(np.searchsorted(keys, unique_keys), append=len(keys))
        )
        for name, (keys, values) in columns.items()
    }
    return {key_column: unique_keys, **packed}


def _shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, document index) pairs of a batch."""
    words = Words(pc.ascii_lower(texts))
    starts = concat_ranges(
        words.offsets[:-1],
        np.maximum(words.counts - shingle_size + 1, words.counts > 0),
    )
    doc_idx = words.owners[starts]
    hashes = mix64(
        RollingHash(words.hashes()).of(
            starts, np.minimum(starts + shingle_size, words.offsets[doc_idx + 1])
        )
    )
    order = np.argsort(hashes)
    hashes = hashes[order]
    pairs = np.sort(np.cumsum(run_start_mask(hashes)) << 32 | doc_idx[order])
    distinct = run_starts(pairs)
    return hashes[distinct], pairs[distinct] & 0xFFFFFFFF


def _build_postings(
    batch: pa.RecordBatch, shingle_size: int, n_buckets: int
) -> Columns:
    """Hash-partition a batch's shingles into buckets.

    The batch is identified by its first doc_id. A single output row lists the members of all its parts.
    """
    doc_ids = batch["doc_id"].to_numpy()
    hashes, doc_idx = _shingles(batch["text"], shingle_size)
    starts, doc_counts = runs(hashes)

    # Each document gets a singleton part. Multi-document parts are numbered after these.
    shared = np.flatnonzero(doc_counts > 1)
    signatures = np.add.reduceat(mix64(doc_ids)[doc_idx], starts)[shared]
    _, first_idx, inverse = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    first_idx = shared[first_idx]
    singletons = np.arange(len(doc_ids))
    member_idx = np.concatenate(
        [singletons, doc_idx[concat_ranges(starts[first_idx], doc_counts[first_idx])]]
    )
    members = records(
        _MEMBER_DTYPE,
        part=np.concatenate(
            [
                singletons,
                np.repeat(
                    len(singletons) + np.arange(len(first_idx)), doc_counts[first_idx]
                ),
            ]
        ),
        doc_id=doc_ids[member_idx],
        n_shingles=np.bincount(doc_idx, minlength=len(singletons))[member_idx],
    )[np.argsort(member_idx, kind="stable")]

    hashes, part_ids = hashes[starts], doc_idx[starts]
    part_ids[shared] = len(singletons) + inverse
    bucket_ids = (
        (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).view(np.int64)
    order = np.argsort(bucket_ids << 32 | part_ids)
    rows = _pack_by_key(
        "bucket",
        shingles=(bucket_ids, hashes[order]),
        holdings=(
            bucket_ids,
            records(_POSTING_DTYPE, part=part_ids[order], holders=doc_counts[order]),
        ),
        members=(np.full(len(members), int(mix64(doc_ids)[0]) % n_buckets), members),
    )
    return {**rows, "batch": np.full(len(rows["bucket"]), doc_ids[0])}


def _merge_postings(group: pa.RecordBatch) -> Columns:
    """Merge each shingle's partial posting lists and map every part to the posting lists it belongs to."""
    group = group.sort_by("batch")
    batch_ids = group["batch"].to_numpy()
    hashes, shingle_counts = binary_values(group["shingles"], "<u8")
    postings = binary_values(group["holdings"], _POSTING_DTYPE)[0]
    order = np.argsort(hashes)
    starts, sizes = runs(hashes[order])
    doc_freqs = np.add.reduceat(postings["holders"][order], starts, dtype=np.int64)

    shared = np.flatnonzero(doc_freqs > 1)
    positions = order[concat_ranges(starts[shared], sizes[shared])]
    sizes = sizes[shared]
    row_idx = np.repeat(np.arange(len(batch_ids), dtype=np.int32), shingle_counts)[
        positions
    ]
    part_ids = postings["part"][positions]
    list_ids = np.add.reduceat(
        mix64(mix64(batch_ids)[row_idx] + part_ids), sizes_to_offsets(sizes)[:-1]
    ).view(np.int64)
    elements = records(
        _ELEMENT_DTYPE,
        circle=list_ids.repeat(sizes),
        part=part_ids,
        weight=1,
        frequency=doc_freqs[shared].repeat(sizes),
    )
    members, member_counts = binary_values(group["members"], _MEMBER_DTYPE)
    return _pack_by_key(
        "batch",
        elements=_sum_weights(batch_ids[row_idx], elements),
        members=(batch_ids.repeat(member_counts), members),
    )


def _sum_weights(
    batch_ids: np.ndarray, elements: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the weights into one record per (batch, part, circle), sorted by that key."""
    order = np.lexsort((elements["circle"], elements["part"], batch_ids))
    batch_ids = batch_ids[order]
    elements = elements[order]
    starts = run_starts(batch_ids, elements["part"], elements["circle"])
    totals = elements[starts]
    totals["weight"] = np.add.reduceat(elements["weight"], starts)
    return batch_ids[starts], totals


def _assign_elements_to_documents(group: pa.RecordBatch) -> Columns:
    """Join a batch's documents to its elements on part id and collect the elements per document."""
    elements = binary_values(group["elements"], _ELEMENT_DTYPE)[0]
    _, elements = _sum_weights(np.zeros(len(elements), np.int8), elements)
    members = binary_values(group["members"], _MEMBER_DTYPE)[0]
    starts = np.searchsorted(elements["part"], members["part"])
    sizes = np.searchsorted(elements["part"], members["part"], side="right") - starts

    matched = elements[concat_ranges(starts, sizes)]
    fields = ["frequency", "circle", "weight"]
    order = np.lexsort(
        (matched["circle"], matched["frequency"], members["doc_id"].repeat(sizes))
    )
    element_structs = pa.StructArray.from_arrays(
        [matched[field][order] for field in fields], fields
    )
    doc_starts = run_starts(members["doc_id"])
    return {
        "doc_id": members["doc_id"][doc_starts],
        "n_shingles": members["n_shingles"][doc_starts],
        "elements": list_column(element_structs, np.add.reduceat(sizes, doc_starts)),
    }
