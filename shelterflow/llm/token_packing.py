"""Pack token ids into rows of one length, as training jobs read them.

Documents longer than a row are cut into full rows and a rest; nothing is lost. The
pieces are then placed best-fit-decreasing: longest first, each into the fullest
row that still has room. A segment tree over the free capacities finds that row.
Every task packs its own documents, so nothing is shuffled and no task needs to
know another's rows.

A packed row has

* ``ids``: ``length`` little-endian ids of 2 or 4 bytes, padded at the end;
* ``n_tokens``: how many of them are not padding;
* ``segment_ends``: cumulative lengths of the segments in the row;
* ``position_resets``: where position ids start again from 0, padding included;
* ``segments``: the document of each segment and the segment's offset in it.

Documents without tokens are in no row. Repeated documents are packed each time, and
null ids stay null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterflow.llm.sentencepiece_text import backend, encode_texts
from shelterflow.llm.words import gather, text_batches

PACKED = ("ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
          "segments array<struct<doc_id: long, offset: int>>")


class Capacities:
    """Open rows by free capacity; finds the smallest capacity that is large enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = [0] * (2 * self.leaves)

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return a row with the least capacity of ``needed`` or more."""
        node = needed + self.leaves
        while not self.count[node]:
            while node & 1:  # climb until there is a subtree to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit(lengths: np.ndarray, length: int) -> np.ndarray:
    """The row for each piece, none longer than ``length``."""
    rows = np.empty(len(lengths), np.int64)
    free, opened = Capacities(length), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        found = free.take(size) if size < length else None
        if found is None:
            found, opened = (opened, length), opened + 1
        rows[piece] = found[0]
        if found[1] > size:
            free.put(found[0], found[1] - size)
    return rows


def pack_ids(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, length: int, pad: int,
             dtype: np.dtype) -> pa.RecordBatch:
    """Packed rows of the documents whose ids lie between consecutive bounds."""
    counts = np.diff(bounds)
    parts = -(-counts // length)
    owner = np.repeat(np.arange(len(counts)), parts)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
    size = np.minimum(counts[owner] - offset, length)
    row = best_fit(size, length)

    order = np.argsort(row, kind="stable")
    owner, offset, size, row = owner[order], offset[order], size[order], row[order]
    n_rows = int(row[-1]) + 1 if len(row) else 0
    ends = np.cumsum(size)
    first = np.searchsorted(row, np.arange(n_rows + 1))
    filled = np.diff(np.append(0, ends)[first])
    inside = ends - np.repeat(np.append(0, ends)[first[:-1]], np.diff(first))
    matrix = np.full((n_rows, length), pad, dtype)
    matrix.reshape(-1)[gather(row * length + inside - size, size)] = ids[
        gather(bounds[owner] + offset, size)]

    # Each segment starts at position 0, and so does the padding.
    padded = filled < length
    resets = np.insert(inside - size, first[1:][padded], filled[padded])
    reset_bounds = first + np.append(0, np.cumsum(padded))
    spans = pa.array(first, pa.int32())
    raw = pa.Array.from_buffers(pa.binary(length * matrix.itemsize), n_rows,
                                [None, pa.py_buffer(matrix)]).cast(pa.binary())
    return pa.RecordBatch.from_arrays(
        [raw, pa.array(filled, pa.int32()),
         pa.ListArray.from_arrays(spans, pa.array(inside, pa.int32())),
         pa.ListArray.from_arrays(pa.array(reset_bounds, pa.int32()), pa.array(resets, pa.int32())),
         pa.ListArray.from_arrays(spans, pa.StructArray.from_arrays(
             [doc_ids.take(pa.array(owner)), pa.array(offset, pa.int32())], ["doc_id", "offset"]))],
        ["ids", "n_tokens", "segment_ends", "position_resets", "segments"])


def pack(docs: DataFrame, model: bytes, length: int = 2048, pad: int = 0, end: int | None = 2,
         doc_id: str = "doc_id", text: str = "text", shard_bytes: int = 8 << 20) -> DataFrame:
    """Tokenize the texts with a SentencePiece model and pack them, ``end`` after each.

    ``shard_bytes`` is the amount of text that is packed together.
    """
    dtype = np.dtype("<u2" if len(backend(model).bounds) <= 1 << 16 else "<u4")

    def packing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", shard_bytes):
            ids, bounds = encode_texts(batch.column("text"), model, verify=False)
            if end is not None:
                filled = np.flatnonzero(np.diff(bounds))
                ids = np.insert(ids, bounds[1:][filled], end)
                bounds = bounds + np.append(0, np.cumsum(np.diff(bounds) > 0))
            packed = pack_ids(batch.column("doc_id"), ids, bounds, length, pad, dtype)
            for start in range(0, packed.num_rows, 4096):
                yield packed.slice(start, 4096)

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(packing, PACKED))
