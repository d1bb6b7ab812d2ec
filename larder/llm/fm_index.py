"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search.

See Ferragina and Manzini, "Indexing Compressed Text", 2005.
"""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8

# Left-pads shorter patterns to a common length.
PADDING = -1


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A level-wise wavelet tree, least significant bit first (Claude and Navarro, 2012).

    Each level stably sorts the symbols by one more bit. Tracing a position down to the leaves thus
    gives the count of smaller symbols plus the rank of its own symbol: the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[BitVector, int]] = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << bit) != 0
            low = symbols.compress(~is_one)
            high = symbols.compress(is_one)
            self._levels.append((BitVector(is_one), len(low)))
            symbols = np.concatenate([low, high])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping of each position and symbol, defaulting to the stored symbol."""
        for bit, (level, num_zeros) in enumerate(self._levels):
            is_one = level.get(positions) if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                is_one, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """An FM-index over positive integer symbols. A *row* is an index into the suffix array."""

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_step == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)
        self._rows = len(text)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching patterns, with their start and exclusive end rows.

        ``patterns`` is a matrix of symbols from the indexed text, left-padded with ``PADDING``.
        """
        matched = np.arange(len(patterns))
        rows = np.tile([[0], [self._rows]], len(patterns))
        for column in patterns.T[::-1]:
            symbols = column[matched]
            rows = np.where(
                symbols == PADDING, rows, self._preceding.sorted_place(rows, symbols)
            )
            has_match = rows[0] < rows[1]
            matched = matched[has_match]
            rows = rows[:, has_match]
        return matched, *rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each row's suffix by stepping back to a sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        starts = suffixes[tied_rows] = suffixes[tied_rows[order]]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[starts] = np.maximum.accumulate(tied_rows * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied_rows = tied_rows.compress(is_tied)
        starts = starts.compress(is_tied)
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes
