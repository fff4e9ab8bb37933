"""Find rows of a block whose token bitmaps could belong to similar sets.

The rows of each block form the leaves of a tree. A node holds the OR of its
bitmaps, the range of its set sizes and the least overlap that any leaf needs. Two nodes are
compared from the roots down and dropped as soon as their sizes or their largest
possible overlap rule out a similar pair below them, or when everything below both
is connected already. All blocks of a batch are traversed together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
PAIRS = 1 << 19


@dataclass
class Level:
    """Nodes of one height; ``first`` and ``count`` name their children one level below."""

    first: np.ndarray
    count: np.ndarray
    bits: np.ndarray
    needed: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    low: np.ndarray
    high: np.ndarray


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the smallest row of each component) after connecting rows a and b."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            jumped = labels[labels]
            if (jumped == labels).all():
                break
            labels = jumped


def build(blocks: np.ndarray, bits: np.ndarray, sizes: np.ndarray, missing: np.ndarray,
          labels: np.ndarray) -> list[Level]:
    """Levels from the leaves up to one root for each block. Blocks are contiguous."""
    rows = np.arange(len(blocks))
    needed = np.bitwise_count(bits).sum(axis=1).astype(np.int64) - missing
    levels = [Level(rows, np.ones(len(rows), np.int64), bits, needed, sizes, sizes, labels, labels)]
    while True:
        below = levels[-1]
        new = np.ones(len(blocks), bool)
        new[1:] = blocks[1:] != blocks[:-1]
        if new.all():
            return levels
        start = np.flatnonzero(new)
        inside = np.arange(len(blocks)) - np.repeat(start, np.diff(np.append(start, len(blocks))))
        first = np.flatnonzero(inside % FANOUT == 0)
        levels.append(Level(
            first, np.diff(np.append(first, len(blocks))),
            np.bitwise_or.reduceat(below.bits, first, axis=0),
            np.minimum.reduceat(below.needed, first), np.minimum.reduceat(below.smallest, first),
            np.maximum.reduceat(below.largest, first), np.minimum.reduceat(below.low, first),
            np.maximum.reduceat(below.high, first)))
        blocks = blocks[first]


def could_match(level: Level, p: np.ndarray, q: np.ndarray, percent: int
                ) -> np.ndarray:
    """Whether a pair below nodes p and q could reach the similarity."""
    fits = ((100 * level.largest[p] >= percent * level.smallest[q])
            & (100 * level.largest[q] >= percent * level.smallest[p]))
    overlap = np.bitwise_count(level.bits[p] & level.bits[q]).sum(axis=1).astype(np.int64)
    joined = ((level.low[p] == level.high[p]) & (level.low[q] == level.high[q])
              & (level.low[p] == level.low[q]))
    return fits & (overlap >= np.maximum(level.needed[p], level.needed[q])) & ~joined


def connect(blocks: np.ndarray, bits: np.ndarray, sizes: np.ndarray, missing: np.ndarray,
            percent: int) -> np.ndarray:
    """For each row, the smallest row that possible matches within its block lead to.

    ``missing`` is how many bits of each row's bitmap a similar row may lack.
    """
    rows = np.arange(len(blocks))
    new = np.ones(len(blocks), bool)
    new[1:] = blocks[1:] != blocks[:-1]
    pivot = np.maximum.accumulate(np.where(new, rows, 0))
    leaves = build(rows, bits, sizes, missing, rows)[0]
    near = (pivot != rows) & could_match(leaves, pivot, rows, percent)
    labels = merge(rows.copy(), pivot[near], rows[near])

    levels = build(blocks, bits, sizes, missing, labels)
    roots = np.arange(len(levels[-1].first))
    open_ = [(len(levels) - 1, roots, roots)]
    while open_:
        height, p, q = open_.pop()
        if height == 0:
            apart = (p != q) & (labels[p] != labels[q])
            labels = merge(labels, p[apart], q[apart])
            continue
        upper, lower = levels[height], levels[height - 1]
        width = upper.count[q]
        pairs = upper.count[p] * width
        place = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        width = np.repeat(width, pairs)
        a = np.repeat(upper.first[p], pairs) + place // width
        b = np.repeat(upper.first[q], pairs) + place % width
        ordered = a <= b
        a, b = a[ordered], b[ordered]
        keep = could_match(lower, a, b, percent)
        if height > 1:
            keep |= (a == b) & (lower.low[a] != lower.high[a])
        a, b = a[keep], b[keep]
        step = PAIRS // FANOUT ** 2
        open_ += [(height - 1, a[k:k + step], b[k:k + step]) for k in range(0, len(a), step)]
    return labels
