"""Tokenize text with a `tokenizers` vocabulary file, caching the token ids of each distinct fragment.

A BPE tokenizer never merges across pre-token boundaries. Texts are split at a subset of those
boundaries, and only fragments missing from the worker's cache are passed to the library. The
resulting ids are identical to those from encoding each text whole.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    binary_column,
    binary_values,
    sizes_to_offsets,
    concat_ranges,
)

# Normalizers and pre-tokenizers known to produce a boundary wherever `_pre_token_boundaries` does.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_KNOWN_PRE_TOKENIZERS = (
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
)
_KNOWN_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_MEMORY_BYTES = 48 << 20
_FRAGMENTS_PER_CALL = 512


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, which is serialized with each task, and the end-of-document token id.

    Special token strings in a text are encoded as their special ids unless `specials_as_text` is set.
    """

    definition: str
    end_id: int = 0
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, **options
    ) -> "Vocabulary":
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise ValueError(
                "pass the folder of the tokenizer files, or set TOKENIZER_DIR"
            )
        return cls(Path(directory, name).read_text(encoding="utf-8"), **options)

    def size(self) -> int:
        """Return the highest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts, with `end_id` appended to each text."""
        ids, counts = _get_encoder(self).encode(texts)
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1


def _supports_splitting(definition: str) -> bool:
    config = json.loads(definition)
    normalizer = config["normalizer"]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        config["pre_tokenizer"] in _KNOWN_PRE_TOKENIZERS
        and all(step in _KNOWN_NORMALIZERS for step in steps)
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes at which a pre-token is guaranteed to start.

    This holds for an ASCII non-letter after an ASCII letter, and for a space after a visible ASCII
    character or a character in U+00C0 to U+07FF, a range that contains no whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(0x21) < 0x5E
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    boundaries = np.zeros(len(data), bool)
    boundaries[1:] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | is_visible[
        :-1
    ] & (data[1:] == 0x20)
    return boundaries


class _CachingEncoder:
    """A tokenizer with a size-bounded cache of fragments and their token ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._cuts = _supports_splitting(vocabulary.definition)
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._sizes = np.empty(0, np.int32)
        self._uses = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        fragments, fragment_offsets = self._cut(texts)
        cache_idx = self._look_up(fragments.dictionary)
        codes = fragments.indices.to_numpy()
        sizes = self._sizes[cache_idx][codes]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_idx][codes], sizes)
        ]
        while (
            self._known.nbytes + self._ids.nbytes + 2 * self._sizes.nbytes
            > _MEMORY_BYTES
        ):
            self._forget_rarer_half()
        return ids, np.diff(sizes_to_offsets(sizes)[fragment_offsets])

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the fragments and each text's offset into them. Texts with an added token are not split."""
        data, lengths = binary_values(texts, "u1")
        skip_split = np.full(len(texts), not self._cuts)
        for token in self._added:
            skip_split |= pc.match_substring_regex(texts, rf"\Q{token}\E").to_numpy(
                zero_copy_only=False
            )
        boundaries = _pre_token_boundaries(data) & np.repeat(~skip_split, lengths)
        text_offsets = sizes_to_offsets(lengths)
        boundaries[text_offsets[:-1][lengths > 0]] = True
        starts = np.flatnonzero(boundaries)
        fragments = binary_column(data, np.diff(starts, append=len(data)))
        return fragments.dictionary_encode(), np.searchsorted(starts, text_offsets)

    def _look_up(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return each fragment's cache index, encoding and caching any misses."""
        positions = (
            pc.index_in(self._known, distinct_fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        self._uses[hits] += 1
        cache_idx = np.full(len(distinct_fragments), -1)
        cache_idx[positions[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct_fragments.take(misses))
        return cache_idx

    def _learn(self, fragments: pa.Array) -> None:
        ids, sizes = [self._ids], [self._sizes]
        strings = fragments.cast(pa.string()).to_numpy(zero_copy_only=False)
        for start in range(0, len(strings), _FRAGMENTS_PER_CALL):
            chunk = strings[start : start + _FRAGMENTS_PER_CALL].tolist()
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, np.int32), minlength=len(chunk))
            )
        self._known = pa.concat_arrays([self._known, fragments])
        self._ids, self._sizes = np.concatenate(ids), np.concatenate(
            sizes, dtype=np.int32
        )
        self._uses = np.concatenate([self._uses, np.ones(len(fragments), np.int32)])

    def _forget_rarer_half(self) -> None:
        keep_idx = np.sort(
            np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        )
        self._ids = self._ids[
            concat_ranges(
                sizes_to_offsets(self._sizes)[keep_idx], self._sizes[keep_idx]
            )
        ]
        self._known, self._sizes, self._uses = (
            self._known.take(keep_idx),
            self._sizes[keep_idx],
            self._uses[keep_idx] // 2,
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _CachingEncoder:
    return _CachingEncoder(vocabulary)
