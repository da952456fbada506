"""Tokenization of text batches into flat arrays, and rolling hashes over token spans."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import sizes_to_offsets, concat_ranges


class Words:
    """Dictionary-encoded words of `texts` in their original order, split on ASCII whitespace.

    Word i is `vocabulary[codes[i]]` and belongs to text `owners[i]`. Text t has `counts[t]` words,
    starting at `offsets[t]`.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()[non_empty]
        self.owners = np.repeat(
            np.arange(len(texts)), token_lists.value_lengths().to_numpy()
        )[non_empty]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.offsets = sizes_to_offsets(self.counts)

    def __len__(self) -> int:
        return len(self.codes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.counts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Computes the 64-bit polynomial fingerprint of any span of `hashes` in constant time.

    Fingerprints depend only on a span's content, so identical spans match across tasks.
    """

    # Two odd multipliers. Using both doubles the fingerprint width.
    BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)

    def __init__(self, hashes: np.ndarray, base: int = BASES[0]):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(base, len(hashes)), out=self._sums[1:])
        self._inverses = _powers(pow(base, -1, 1 << 64), len(hashes))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
