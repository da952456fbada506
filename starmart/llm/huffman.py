"""Length-limited canonical Huffman coding, vectorized over batches of token ids."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to `max_bits`, or 0 if its count is 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't have codes of {max_bits} bits (at most {MAX_CODE_BITS})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class EncodedBatch(NamedTuple):
    """The concatenated, byte-aligned bit streams of a batch of documents.

    `checkpoints` holds the bit offset of each block, relative to the start of its document's stream.
    """

    data: np.ndarray
    byte_counts: np.ndarray
    checkpoints: np.ndarray
    block_counts: np.ndarray


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code defined by `lengths`, with codes assigned in (length, id) order."""

    lengths: np.ndarray
    block_size: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each `_width`-bit value to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return np.repeat(
            used_ids.astype(np.uint32), 1 << self._width - self.lengths[used_ids]
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        code_starts = run_starts(self._table)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._table[code_starts]] = code_starts.astype(np.uint64) << np.uint64(
            64 - self._width
        )
        return codes

    def _block_starts(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's start index in the flat id array, and the block count per document."""
        block_counts = -(-counts // self.block_size)
        offsets_in_doc = (
            concat_ranges(np.zeros_like(block_counts), block_counts) * self.block_size
        )
        return (
            np.repeat(sizes_to_offsets(counts)[:-1], block_counts) + offsets_in_doc,
            block_counts,
        )

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> EncodedBatch:
        """Encode `ids`, most significant bit first. `counts` gives the number of ids per document."""
        unpadded_offsets = sizes_to_offsets(self.lengths[ids])
        doc_bounds = unpadded_offsets[sizes_to_offsets(counts)]
        byte_counts = (np.diff(doc_bounds) + 7) // 8
        byte_offsets = sizes_to_offsets(byte_counts)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_bounds[:-1], counts
        )

        # Codes that start in one 32-bit word extend no further than the next word.
        word_starts = run_starts(bit_offsets >> 5)
        packed = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[bit_offsets[word_starts] >> 5] = packed >> np.uint64(32)
        words[(bit_offsets[word_starts] >> 5) + 1] |= packed.astype(np.uint32)

        block_starts, n_blocks = self._block_starts(counts)
        checkpoints = unpadded_offsets[block_starts] - np.repeat(
            doc_bounds[:-1], n_blocks
        )
        return EncodedBatch(
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_counts,
            checkpoints,
            n_blocks,
        )

    def decode(self, encoded: EncodedBatch, counts: np.ndarray) -> np.ndarray:
        """Decode the output of `encode`. Vectorized across blocks, with one table lookup per id."""
        padded = np.concatenate([encoded.data, np.zeros(4, np.uint8)])
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.uint32)
        bit_pos = encoded.checkpoints + np.repeat(
            8 * sizes_to_offsets(encoded.byte_counts)[:-1], encoded.block_counts
        )
        block_sizes = np.diff(self._block_starts(counts)[0], append=counts.sum())

        ids = np.empty((block_sizes.max(initial=0), len(block_sizes)), np.uint32)
        for step_ids in ids:
            lookahead = words.take(bit_pos >> 3, mode="clip") << (bit_pos & 7).astype(
                np.uint32
            )
            step_ids[:] = self._table[lookahead >> np.uint32(32 - self._width)]
            bit_pos += self.lengths[step_ids]
        return ids.T[np.arange(len(ids)) < block_sizes[:, None]]
