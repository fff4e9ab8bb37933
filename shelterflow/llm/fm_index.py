"""An FM-index over a sequence of small integers, searched for many patterns at once.

The suffix array is built by prefix doubling, the Burrows-Wheeler transform is
kept in a wavelet matrix (one bit vector per symbol bit, with popcount ranks), and
every eighth text position is sampled so that occurrences can be located.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order. A suffix that is a prefix of another comes first."""
    size = len(symbols)
    bits = max(int(symbols.max(initial=0)) + 1, 1).bit_length()
    step = max(1, 62 // bits)
    key = np.zeros(size, np.uint64)
    padded = np.zeros(size + step, np.uint64)
    padded[:size] = symbols.astype(np.uint64) + np.uint64(1)
    for k in range(step):
        key = (key << np.uint64(bits)) | padded[k:k + size]
    order = np.argsort(key, kind="stable")
    new = np.ones(size, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    rank = np.empty(size, np.int64)
    rank[order] = np.repeat(first, np.diff(np.append(first, size)))
    while True:
        # Only suffixes whose rank is still shared are sorted again.
        ranked = rank[order]
        tied = np.zeros(size, bool)
        same = ranked[1:] == ranked[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        rows = order[at]
        after = np.full(len(rows), -1, np.int64)
        inside = rows + step < size
        after[inside] = rank[rows[inside] + step]
        again = np.lexsort((after, ranked[at]))
        order[at] = rows[again]
        group, after = ranked[at][again], after[again]
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
        first = np.flatnonzero(new)
        rank[order[at]] = np.repeat(at[first], np.diff(np.append(first, len(at))))
        step *= 2


class BitVector:
    """Bits with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        found = np.packbits(bits, bitorder="little")
        packed[:len(found)] = found
        self.blocks = packed.view("<u8")
        self.before = np.zeros(len(self.blocks) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.blocks), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        block, bit = at >> 6, (at & 63).astype(np.uint64)
        low = self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[block] + np.bitwise_count(low)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.blocks[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletMatrix:
    """A sequence that answers how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift) & 1 != 0
            self.levels.append((shift, BitVector(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one = (symbol >> shift) & 1 != 0
            ones_start, ones_at = bits.rank(start), bits.rank(at)
            start = np.where(one, zeros + ones_start, start - ones_start)
            at = np.where(one, zeros + ones_at, at - ones_at)
        return at - start

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits.get(at), bits.rank(at)
            symbol |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones, at - ones)
        return symbol


class FMIndex:
    """Counts and locates patterns of symbols 0..n_symbols-1 in ``symbols``."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        # The text ends in a symbol of its own, 0, so every suffix has a predecessor.
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_array(text)
        self.size = len(text)
        self.first = np.zeros(n_symbols + 2, np.int64)
        np.cumsum(np.bincount(text, minlength=n_symbols + 1), out=self.first[1:])
        self.last = WaveletMatrix(text[order - 1], (n_symbols + 1).bit_length())
        sampled = order % SAMPLE == 0
        self.sampled, self.samples = BitVector(sampled), order[sampled]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of the patterns, one per row, read from their last symbol."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size, np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            on = np.flatnonzero((lengths >= back) & (high > low))
            if not len(on):
                break
            symbol = patterns[on, lengths[on] - back].astype(np.int64) + 1
            low[on] = self.first[symbol] + self.last.rank(symbol, low[on])
            high[on] = self.first[symbol] + self.last.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until a sampled position is met."""
        found = np.empty(len(rows), np.int64)
        open_, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(open_):
            done = self.sampled.get(rows)
            found[open_[done]] = self.samples[self.sampled.rank(rows[done])] + steps
            open_, rows = open_[~done], rows[~done]
            symbol = self.last.get(rows)
            rows = self.first[symbol] + self.last.rank(symbol, rows)
            steps += 1
        return found
