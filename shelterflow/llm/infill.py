"""Reorder documents for fill-in-the-middle training, and put them back in order.

A document is a list of pieces: descriptors (buffer, start, length) over two buffers that
never change, the texts of a batch and the sentinels. Cutting splits a descriptor, an
arrangement is a permutation of pieces, and its inverse restores the text. Text is copied
once, into the output column; digests are streamed over the pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelterflow.llm.words import text_batches, text_bytes

#: Sentinels before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PREFIX, SUFFIX, MIDDLE = range(3)
#: The order in which each form writes the parts, each behind its sentinel.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
READING_ORDER = (PREFIX, MIDDLE, SUFFIX)


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    length: int

    def bytes(self) -> memoryview:
        return self.buffer[self.start:self.start + self.length]

    def cut(self, *at: int) -> list[Piece]:
        """The piece split behind each of the ascending numbers of bytes."""
        bounds = [0, *at, self.length]
        return [Piece(self.buffer, self.start + a, b - a) for a, b in zip(bounds, bounds[1:])]


def digest(pieces: Iterable[Piece]) -> str:
    hashed = hashlib.sha256()
    for piece in pieces:
        hashed.update(piece.bytes())
    return hashed.hexdigest()


def arrange(parts: dict[int, Piece], marks: list[Piece], form: str) -> list[Piece]:
    """The parts in the order of the form, each behind its sentinel."""
    return [piece for part in FORMS[form] for piece in (marks[part], parts[part])]


def restore(output: bytes, form: str, sentinels: tuple[str, ...] = SENTINELS) -> list[Piece]:
    """The pieces of an output in the order of the document it was made from."""
    whole = Piece(memoryview(output), 0, len(output))
    if form == "plain":
        return [whole]
    bounds, parts = [], {}
    for part in FORMS[form]:
        mark = sentinels[part].encode()
        start = output.index(mark, bounds[-1] if bounds else 0)
        bounds += [start, start + len(mark)]
    found = whole.cut(*bounds)[2::2]
    for part, piece in zip(FORMS[form], found):
        parts[part] = piece
    return [parts[part] for part in READING_ORDER]


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2**32 that depend only on the seed and the id (null: no digits)."""
    hashed = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(hashed[k:k + 4], "big") for k in range(0, 16, 4)]


def line_ends(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each text, the byte behind each of its lines. An unfinished last line counts."""
    after = np.flatnonzero(data[:offsets[-1]] == 10) + 1
    inside = np.split(after, np.searchsorted(after, offsets[1:-1], "right"))
    return [ends - start if stop == start or len(ends) and ends[-1] == stop
            else np.append(ends, stop) - start
            for ends, start, stop in zip(inside, offsets, offsets[1:])]


def characters(piece: Piece) -> int:
    """Code points, which are the bytes that don't continue one."""
    return int(np.count_nonzero(np.frombuffer(piece.bytes(), np.uint8) & 0xC0 != 0x80))


def transform(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text",
              seed: int = 7, percent: int = 100, spm_percent: int = 50,
              sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """One row per document: its columns ``keep`` as ``document``, and its infilling form.

    The text is cut between lines at two places drawn from ``seed`` and the id, so equal
    rows give equal results. ``n`` counts lines, ``form`` is plain, psm or spm, ``output``
    holds the text to train on, and ``restored_sha256`` is the digest of the text rebuilt
    from it. Texts that are empty, null or contain a sentinel stay plain, as do those
    outside the share ``percent``; prefix and middle lengths are null for them.
    """
    marks_buffer = "".join(sentinels).encode()
    lengths = [len(s.encode()) for s in sentinels]

    def transforming(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Piece(memoryview(marks_buffer), 0, len(marks_buffer)).cut(
            lengths[0], lengths[0] + lengths[1])
        for batch in text_batches(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            buffer = memoryview(data)
            marked = np.zeros(batch.num_rows, bool)
            for sentinel in sentinels:
                marked |= pc.fill_null(pc.match_substring(batch.column("text"), sentinel),
                                       False).to_numpy(zero_copy_only=False)
            rows = []
            for k, (ends, row_id) in enumerate(zip(line_ends(data, offsets),
                                                   batch.column("id").to_pylist())):
                whole = Piece(buffer, int(offsets[k]), int(offsets[k + 1] - offsets[k]))
                first, second, chance, kind = draws(seed, row_id)
                form, sizes, pieces = "plain", (None, None), [whole]
                if whole.length and not marked[k] and chance % 100 < percent:
                    form = "spm" if kind % 100 < spm_percent else "psm"
                    places = np.append(0, ends)
                    cuts = sorted((first % len(places), second % len(places)))
                    parts = dict(zip(READING_ORDER, whole.cut(*places[cuts].tolist())))
                    sizes = characters(parts[PREFIX]), characters(parts[MIDDLE])
                    pieces = arrange(parts, marks, form)
                output = b"".join(piece.bytes() for piece in pieces)
                rows.append((len(ends), form, *sizes, output, digest(pieces),
                             digest(restore(output, form, sentinels))))
            n, forms, before, between, outputs, written, restored = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(n, pa.int64()), pa.array(forms),
                 pa.array(before, pa.int64()), pa.array(between, pa.int64()),
                 pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(written),
                 pa.array(restored)],
                ["document", "n", "form", "prefix_chars", "middle_chars", "output",
                 "output_sha256", "restored_sha256"])

    rows = docs.select(F.struct(*keep).alias("document"), F.col(doc_id).cast("string").alias("id"),
                       F.col(text).alias("text"))
    schema = StructType([rows.schema["document"]]).add("n", "long").add("form", "string")
    schema = schema.add("prefix_chars", "long").add("middle_chars", "long")
    for name in ("output", "output_sha256", "restored_sha256"):
        schema.add(StructField(name, StringType()))
    return rows.mapInArrow(transforming, schema)
