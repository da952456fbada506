"""Recompression (Jeż, 2015) of word sequences, used to select an anchor symbol for each window.

Each round first replaces every run of equal symbols with one symbol. It then labels each symbol as
left or right using a hash shared by all tasks, and replaces every left-right pair with one symbol.
A symbol is identified by the fingerprint of its words, so no global dictionary is needed.

Identical passages produce identical symbols, except near their boundaries. To bound this effect,
every symbol tracks its *context*: the words that were inspected to form it. Any text containing
those words has the same symbol at the same relative position.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import run_start_mask, mix64
from starmart.llm.words import RollingHash

MAX_WIDTH = 1023

# Rank bit layout, most significant first: capped length, context slack, fingerprint bits, length, position.
_FIELD_BITS, _PLACE_BITS, _NAME_BITS = 10, 31, 8
# A symbol of this many words rarely recurs by chance, so a longer one is no better as an anchor.
_MIN_DISTINCTIVE_LENGTH = 4


class Symbols(NamedTuple):
    """Symbols as the word ranges [start, end), with their contexts [low, high)."""

    starts: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(values[indices] for values in self))


def _merge_symbols(symbols: Symbols, is_start: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge each symbol into its predecessor unless flagged in `is_start`. Return (all symbols, new symbols)."""
    firsts = np.flatnonzero(is_start)
    lasts = np.append(firsts[1:], len(is_start)) - 1
    merged = Symbols(
        symbols.starts[firsts],
        symbols.ends[lasts],
        symbols.lows[firsts],
        symbols.highs[lasts],
    )
    return merged, merged.take(np.flatnonzero(lasts > firsts))


def _extend_contexts(symbols: Symbols, lows: np.ndarray, highs: np.ndarray) -> Symbols:
    """Extend the contexts in place to cover the words inspected across each symbol boundary."""
    np.minimum(symbols.lows[1:], lows, out=symbols.lows[1:])
    np.maximum(symbols.highs[:-1], highs, out=symbols.highs[:-1])
    return symbols


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray, hasher: RollingHash
) -> tuple[Symbols, Symbols]:
    starts, ends, lows, highs = symbols
    # One word is enough to tell adjacent symbols apart, unless they start or end with the same word.
    first_words = word_hashes[starts]
    last_words = word_hashes[ends - 1]
    new_lows = np.where(last_words[:-1] == last_words[1:], lows[:-1], starts[1:] - 1)
    new_highs = np.where(first_words[:-1] == first_words[1:], highs[1:], ends[:-1] + 1)
    return _merge_symbols(
        _extend_contexts(symbols, new_lows, new_highs),
        run_start_mask(hasher.of(starts, ends)),
    )


def _compress_pairs(
    symbols: Symbols, hasher: RollingHash, level: int
) -> tuple[Symbols, Symbols]:
    starts, ends, lows, highs = symbols
    multiplier = mix64(np.array([level])) | np.uint64(1)
    is_right = (hasher.of(starts, ends) * multiplier).view(np.int64) < 0
    new_lows = np.where(is_right[1:], lows[:-1], lows[1:])
    new_highs = np.where(is_right[:-1], highs[:-1], highs[1:])
    return _merge_symbols(
        _extend_contexts(symbols, new_lows, new_highs),
        np.append(True, is_right[:-1] | ~is_right[1:]),
    )


def recompress(
    word_hashes: np.ndarray, hasher: RollingHash, width: int
) -> Iterator[Symbols]:
    """Yield the new symbols from each compression step whose contexts fit in `width` words.

    Stops once every context is longer than `width`.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(positions, positions + 1, positions.copy(), positions + 1)
    # Words beyond either end of the input are unknown, so make those contexts too long to qualify.
    symbols.lows[:1] -= width
    symbols.highs[-1:] += width
    for level in count():
        if not (symbols.highs - symbols.lows <= width).any():
            return
        symbols, new_runs = _compress_runs(symbols, word_hashes, hasher)
        symbols, new_pairs = _compress_pairs(symbols, hasher, level)
        for new_symbols in (new_runs, new_pairs):
            yield new_symbols.take(
                np.flatnonzero(new_symbols.highs - new_symbols.lows <= width)
            )


def find_anchors(
    word_hashes: np.ndarray, hasher: RollingHash, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's word range [start, end) for the window at each position.

    The anchor is the highest-ranked symbol whose context lies inside the window, or the whole window
    if there is none. Identical windows therefore have the same anchor at the same offset, and
    adjacent windows usually share an anchor.
    """
    # Sparse table: row k holds ranks that apply to 2**k consecutive windows, so two entries cover any range.
    max_ranks = np.zeros((width.bit_length(), len(word_hashes)), np.int64)
    for symbols in recompress(word_hashes, hasher, width):
        first_windows = np.maximum(symbols.highs - width, 0)
        last_windows = symbols.lows
        rows = np.log2(last_windows - first_windows + 1).astype(np.int64)
        ranks = _rank_symbols(symbols, hasher, width)
        np.maximum.at(
            max_ranks.reshape(-1), rows * len(word_hashes) + first_windows, ranks
        )
        np.maximum.at(
            max_ranks.reshape(-1),
            rows * len(word_hashes) + last_windows + 1 - (1 << rows),
            ranks,
        )
    for row in range(len(max_ranks) - 1, 0, -1):
        half = 1 << row - 1
        np.maximum(max_ranks[row - 1], max_ranks[row], out=max_ranks[row - 1])
        np.maximum(
            max_ranks[row - 1, half:],
            max_ranks[row, :-half],
            out=max_ranks[row - 1, half:],
        )

    has_symbol = max_ranks[0] > 0
    starts = np.where(
        has_symbol, max_ranks[0] & (1 << _PLACE_BITS) - 1, np.arange(len(word_hashes))
    )
    return starts, starts + np.where(
        has_symbol, max_ranks[0] >> _PLACE_BITS & MAX_WIDTH, width
    )


def _rank_symbols(symbols: Symbols, hasher: RollingHash, width: int) -> np.ndarray:
    """Rank symbols by capped length, then by how many windows they can anchor. Position is the last tie-breaker."""
    lengths = (symbols.ends - symbols.starts).astype(np.int64)
    hash_bits = (
        hasher.of(symbols.starts, symbols.ends) >> np.uint64(64 - _NAME_BITS)
    ).view(np.int64)
    ranks = np.minimum(lengths, _MIN_DISTINCTIVE_LENGTH) << _FIELD_BITS | width - (
        symbols.highs - symbols.lows
    )
    return (
        (ranks << _NAME_BITS | hash_bits) << _FIELD_BITS | lengths
    ) << _PLACE_BITS | symbols.starts
