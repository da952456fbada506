"""Represent texts as bags of hashed word and character n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import sizes_to_offsets, concat_ranges, run_starts, runs, mix64
from starmart.llm.sparse import SparseRows
from starmart.llm.words import Words, hash_strings

BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS
# N-gram bags use about 25 times as much memory as the input text.
TEXT_BYTES_PER_BATCH = 1 << 20

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
# About 1 word in 400. The threshold is relative because very long texts contain nearly every n-gram.
_SALIENT_SHARE = 2e-4


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass(frozen=True)
class NgramConfig:
    """The n-grams to extract in addition to word unigrams.

    Character n-grams never cross word boundaries, which are marked with `<` and `>`. If `plain` is
    set, each word is first lowercased and stripped of surrounding punctuation.
    """

    character_sizes: tuple[int, ...]
    word_pairs: bool = False
    plain: bool = False


class NgramBags:
    """N-gram bags for a batch of texts. N-grams are computed once per distinct word."""

    def __init__(self, words: Words, config: NgramConfig):
        self._words = words
        vocabulary = words.vocabulary
        if config.plain:
            vocabulary = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
        self._gram_words, self._gram_buckets = _subwords(
            vocabulary, config.character_sizes
        )

        pair_starts = (
            words.window_starts(2) if config.word_pairs else np.empty(0, np.int64)
        )
        word_buckets = self._gram_buckets[words.codes].astype(np.int64)
        self._pair_texts = words.owners[pair_starts]
        self._pair_buckets = _hash_to_bucket(
            word_buckets[pair_starts] << BUCKET_BITS | word_buckets[pair_starts + 1]
        )

        self._texts = len(words.counts)
        ngrams_per_word = np.bincount(self._gram_words, minlength=len(vocabulary))
        sizes = words.sum_by_text(ngrams_per_word[words.codes]) + np.bincount(
            self._pair_texts, minlength=self._texts
        )
        self._sizes = np.maximum(sizes, 1)

    def mean(self, selected_buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each bag's mean, using `values` for `selected_buckets` and 0 elsewhere. Empty bags return 0."""
        bucket_values = np.zeros(BUCKETS, np.float32)
        bucket_values[selected_buckets] = values
        word_sums = np.bincount(self._gram_words, bucket_values[self._gram_buckets])
        pair_sums = np.bincount(
            self._pair_texts, bucket_values[self._pair_buckets], self._texts
        )
        return (
            self._words.sum_by_text(word_sums[self._words.codes]) + pair_sums
        ) / self._sizes

    def members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct (text, bucket) and whether the bucket is frequent enough to be salient in the text."""
        text_ids, buckets, counts = self._entries(np.ones(BUCKETS, bool))
        entries = np.sort(
            (text_ids << BUCKET_BITS | buckets) << 16 | np.minimum(counts, 0xFFFF)
        )
        key_starts = run_starts(entries >> 16)
        keys = entries[key_starts] >> 16
        counts = np.add.reduceat(entries & 0xFFFF, key_starts)
        text_ids = keys >> BUCKET_BITS
        return (
            text_ids,
            keys & BUCKETS - 1,
            counts > np.maximum(_SALIENT_SHARE * self._sizes, 1)[text_ids],
        )

    def shares(self, selected_buckets: np.ndarray) -> SparseRows:
        """Return a sparse matrix of relative frequencies, with a row per text and a column per selected bucket."""
        bucket_to_column = np.full(BUCKETS, -1, np.int32)
        bucket_to_column[selected_buckets] = np.arange(len(selected_buckets))
        text_ids, buckets, counts = self._entries(bucket_to_column >= 0)
        keys, inverse = np.unique(
            text_ids << BUCKET_BITS | bucket_to_column[buckets], return_inverse=True
        )
        text_ids = keys >> BUCKET_BITS
        freqs = (np.bincount(inverse, counts) / self._sizes[text_ids]).astype(
            np.float32
        )
        return SparseRows(
            keys & BUCKETS - 1,
            freqs,
            np.bincount(text_ids, minlength=self._texts),
            len(selected_buckets),
        )

    def _entries(
        self, bucket_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text, bucket, count) for the buckets in `bucket_mask`. A (text, bucket) pair may repeat."""
        words = self._words
        ngram_indices = np.flatnonzero(bucket_mask[self._gram_buckets])
        ngram_indices = ngram_indices[
            np.argsort(self._gram_words[ngram_indices], kind="stable")
        ]
        ngrams_per_word = np.bincount(
            self._gram_words[ngram_indices], minlength=len(words.vocabulary)
        )

        text_word_keys = np.sort(words.owners << 32 | words.codes)
        starts, counts = runs(text_word_keys)
        text_ids = text_word_keys[starts] >> 32
        word_ids = text_word_keys[starts] & 0xFFFFFFFF
        sizes = ngrams_per_word[word_ids]
        buckets = self._gram_buckets[ngram_indices][
            concat_ranges(sizes_to_offsets(ngrams_per_word)[word_ids], sizes)
        ]

        pair_mask = bucket_mask[self._pair_buckets]
        return (
            np.concatenate([np.repeat(text_ids, sizes), self._pair_texts[pair_mask]]),
            np.concatenate([buckets, self._pair_buckets[pair_mask]]),
            np.concatenate(
                [
                    np.repeat(counts.astype(np.int32), sizes),
                    np.ones(pair_mask.sum(), np.int32),
                ]
            ),
        )


def _subwords(
    vocabulary: pa.Array, ngram_sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word id, bucket) for each whole word in vocabulary order, followed by all character n-grams."""
    padded_words = pc.binary_join_element_wise(
        "<", vocabulary.cast(pa.string()), ">", ""
    )
    code_points = np.frombuffer(
        "".join(padded_words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    word_ids = np.arange(len(padded_words), dtype=np.int32)
    char_word_ids = np.repeat(word_ids, pc.utf8_length(padded_words).to_numpy())

    ngram_word_ids = [word_ids]
    buckets = [_hash_to_bucket(hash_strings(vocabulary))]
    hashes = code_points.astype(np.uint64)
    for size in range(2, max(ngram_sizes) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[size - 1 :]
        if size in ngram_sizes:
            within_word = char_word_ids[: len(hashes)] == char_word_ids[size - 1 :]
            ngram_word_ids.append(char_word_ids[: len(hashes)][within_word])
            buckets.append(_hash_to_bucket(hashes[within_word]))
    return np.concatenate(ngram_word_ids), np.concatenate(buckets)
