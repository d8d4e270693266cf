"""A full-text index of one shard of words: counts and finds phrases without scanning the text.

The Burrows-Wheeler transform of the words lies in a wavelet matrix of bit vectors with rank support.
Phrases are searched from their last word backwards, all at once; the places of their occurrences
come from sampled suffix positions.
"""

from __future__ import annotations

import numpy as np

#: Every so many words, the suffix position is kept.
SAMPLE = 16


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool))), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletMatrix:
    """The symbols of a sequence, highest bit first; each level puts zeros before ones."""

    def __init__(self, symbols: np.ndarray, width: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(width)):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start, at = np.zeros_like(at), at.copy()
        for shift, bits, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            start_ones, at_ones = bits.rank(start), bits.rank(at)
            start = np.where(one, zeros + start_ones, start - start_ones)
            at = np.where(one, zeros + at_ones, at - at_ones)
        return at - start

    def get(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        symbol, at = np.zeros_like(at), at.copy()
        for shift, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.rank(at)
            symbol |= one.astype(symbol.dtype) << shift
            at = np.where(one, zeros + ones, at - ones)
        return symbol


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the length they are sorted by."""
    n, length = len(values), 1
    rank = np.unique(values, return_inverse=True)[1].astype(np.int64)
    while True:
        then = np.zeros(n, np.int64)
        then[: max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + then
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))
        rank[order] = new
        length *= 2
        if new[-1] == n - 1:
            return order


class FMIndex:
    """Index of a sequence of words numbered from 1; a 0 parts two stretches, and no phrase holds it."""

    def __init__(self, words: np.ndarray, size: int):
        """size: the largest number a word may have."""
        words = np.concatenate((words, [0])).astype(np.int64)
        parts = words == 0
        # Each separator sorts as a value of its own, so that no comparison runs past one.
        order = suffix_array(np.where(parts, np.cumsum(parts), words + parts.sum()))
        last = words[order - 1]
        self.matrix = WaveletMatrix(last, max(1, int(size).bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(words, minlength=size + 1))))
        # Stretches begin at sampled positions too: no step leads over a separator.
        sampled = (order % SAMPLE == 0) | (last == 0)
        self.sampled, self.positions = Bits(sampled), order[sampled]

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For phrases of one length, a row each: the range of sorted suffixes that begin with it."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1])
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            word = phrases[live, column]
            low[live] = self.first[word] + self.matrix.rank(word, low[live])
            high[live] = self.first[word] + self.matrix.rank(word, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of sorted suffixes, walking back to the next sampled one."""
        found, at, steps = np.zeros(len(rows), np.int64), rows.copy(), 0
        live = np.arange(len(rows))
        while len(live):
            here = self.sampled.get(at)
            found[live[here]] = self.positions[self.sampled.rank(at[here])] + steps
            live, at, steps = live[~here], at[~here], steps + 1
            word = self.matrix.get(at)
            at = self.first[word] + self.matrix.rank(word, at)
        return found

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of phrases of one length: the number of the phrase and the position."""
        low, high = self.ranges(phrases)
        counts = high - low
        which = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        return which, self.locate(rows)
