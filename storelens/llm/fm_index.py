"""A compressed full-text index over word codes: Burrows-Wheeler transform in a wavelet matrix, searched backwards.

The index computes matching statistics of streamed texts up to ``depth`` words: for every position, which
indexed positions go on with the same ``depth`` words. Suffixes need to be sorted by ``depth`` words only,
as no longer pattern is ever looked for. All texts of a batch are searched in step.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


class WaveletMatrix:
    """Rank queries over integers, one packed bit row per binary digit."""

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self.levels = max(1, int(values.max(initial=0)).bit_length())
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        for level in range(self.levels - 1, -1, -1):
            bits = (values >> level) & 1
            packed = np.zeros(self.size // WORD_BITS + 1, np.uint64)
            padded = np.zeros(len(packed) * WORD_BITS, np.uint8)
            padded[: self.size] = bits
            packed[:] = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])[:-1]
            self.rows.append((packed, before.astype(np.int32), self.size - int(bits.sum())))
            values = np.concatenate([values[bits == 0], values[bits == 1]])

    def rank(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each value occurs before its end position, plus where its occurrences start in the last row."""
        at = ends
        for level, (packed, before, zeros) in zip(range(self.levels - 1, -1, -1), self.rows):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where((values >> level) & 1 == 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Index of many word sequences. ``codes`` holds them one after the other, each followed by a 0; other codes are positive.

    ``order`` lists the positions by their next ``depth`` words. Positions that share them form a
    class: those from ``class_starts[c]`` up to the next start.
    """

    def __init__(self, codes: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.symbols, text = np.unique(codes, return_inverse=True)
        rank, width = text, 1
        while width < depth - 1:
            step = min(width, depth - 1 - width)
            rank, width = _pair(rank, rank, step), width + step
        full = _pair(rank, text, depth - 1) if depth > 1 else text
        self.order = np.argsort(full, kind="stable")
        self.class_starts, self.class_of = _classes(full[self.order])
        shorter, of = _classes(rank[self.order]) if depth > 1 else (np.zeros(1, np.int64), np.zeros(len(text), np.int64))
        self.wide_low, self.wide_high = shorter[of], np.append(shorter[1:], len(text))[of]
        self.bwt = WaveletMatrix(text[self.order - 1])
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts
        self.first -= self.bwt.rank(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def matches(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For every position of the sequences in ``codes`` the class of indexed positions with the same next ``depth`` words, or -1.

        A match is extended to the left word by word. One that has reached the depth gives up its last
        word first. Where no extension occurs in the index, every further match has to end before the
        last word of the failed one, and the search goes on from there.
        """
        symbol = np.minimum(np.searchsorted(self.symbols, codes), len(self.symbols) - 1)
        known, everything = self.symbols[symbol] == codes, len(self.order)
        found = np.full(len(codes), -1, np.int64)
        begin = starts[lengths >= self.depth]
        at = begin + lengths[lengths >= self.depth] - 1
        low, high, size = np.zeros(len(at), np.int64), np.full(len(at), everything), np.zeros(len(at), np.int64)
        while len(at):
            c = symbol[at]
            low, high = self.first[c] + self.bwt.rank(c, low), self.first[c] + self.bwt.rank(c, high)
            alive = (low < high) & known[at]
            size += 1
            whole = np.flatnonzero(alive & (size == self.depth))
            rows = low[whole]
            found[at[whole]] = self.class_of[rows]
            low[whole], high[whole], size[whole] = self.wide_low[rows], self.wide_high[rows], self.depth - 1
            at = at - 1
            lost = np.flatnonzero(~alive)
            at[lost] += np.maximum(size[lost] - 1, 0)
            low[lost], high[lost], size[lost] = 0, everything, 0
            going = at - begin + 1 + size >= self.depth
            begin, at, low, high, size = begin[going], at[going], low[going], high[going], size[going]
        return found


def _pair(rank: np.ndarray, later: np.ndarray, ahead: int) -> np.ndarray:
    """Rank positions by their own rank and then by the later rank that far ahead of them."""
    key = rank * (int(later.max(initial=0)) + 2)
    key[: len(key) - ahead] += later[ahead:] + 1
    return np.unique(key, return_inverse=True)[1]


def _classes(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of equal values, and the run of every place."""
    new = np.append(True, ranks[1:] != ranks[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1
