"""Word boundaries, word hashes and window hashes of whole Arrow text columns.

Texts stay one UTF-8 byte buffer; every step is a numpy pass over that buffer or
over one array entry per word, so no Python object is made per word. Words are
runs of bytes of a class. Both classes used here treat every byte above 0x7F as
part of a word, so byte runs are exactly the runs of code points.

Hashes have 64 bits and depend only on the bytes, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SPACES)] = False

#: ASCII letters and digits, and everything outside ASCII. Upper-case letters
#: count because texts are lower-cased first.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
ALPHANUMERIC[128:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes (eight spare bytes follow) and each text's offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    size = int(bounds[-1] - bounds[0])
    out = np.zeros(size + 8, np.uint8)
    if size:
        out[:size] = np.frombuffer(data, np.uint8, size, int(bounds[0]))
    if lower:
        out = LOWER[out]
    return out, bounds - bounds[0]


@dataclass
class Words:
    """The words of some texts: byte spans, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of True that never cross a text's boundary."""
    first, last = member.copy(), member.copy()
    first[1:] &= ~member[:-1]
    last[:-1] &= ~member[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(member))]
    first[inner] = member[inner]
    last[inner - 1] = member[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1 - starts


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    starts, lengths = find_runs(kind[data[:offsets[-1]]], offsets)
    return Words(data, starts, lengths, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _PRIME
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, eight bytes at a time. ``data`` has eight spare bytes."""
    eights = np.ndarray(len(data) - 7, np.dtype("<u8"), data, 0, (1,))
    hashed = lengths.astype(np.uint64) * _PRIME
    if not len(starts):
        return hashed
    hashed = mix(hashed ^ (eights[starts] & _KEEP[np.minimum(lengths, 8)]))
    more, at = np.flatnonzero(lengths > 8), 8
    while len(more):
        left = lengths[more] - at
        piece = eights[starts[more] + at] & _KEEP[np.minimum(left, 8)]
        hashed[more] = mix(hashed[more] * _ODD ^ piece)
        more, at = more[left > 8], at + 8
    return hashed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive entries, text boundaries ignored."""
    count = max(len(hashes) - width + 1, 0)
    out = hashes[:count].copy()
    for k in range(1, width):
        out *= _ODD
        out += hashes[k:k + count]
    return mix(out)


def whole_windows(words: Words, width: int) -> np.ndarray:
    """The words at which a window of ``width`` words of one text starts."""
    ends = np.repeat(words.bounds[1:], words.counts)
    return np.flatnonzero(np.arange(len(ends)) + width <= ends)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several spans, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def text_batches(batches: Iterable[pa.RecordBatch], text: str, size: int = 4 << 20
                 ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, however long each text is."""
    held: list[pa.RecordBatch] = []
    held_size = 0

    def joined() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.concat_batches(held)

    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64) + 16)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = int(np.searchsorted(ends, before + size - held_size)) + 1
            stop = min(stop, batch.num_rows)
            held.append(batch.slice(start, stop - start))
            held_size += int(ends[stop - 1]) - before
            start = stop
            if held_size >= size:
                yield joined()
                held, held_size = [], 0
    if held:
        yield joined()
    # Workers outlive their task; what Arrow keeps for reuse would add up between stages.
    pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Whole groups of consecutive equal keys, about ``rows`` rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(key).to_numpy()
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
