"""Encode texts to SentencePiece ids and decode them, on the tokenizers library.

The model file's protobuf is read once, on the machine that plans the job, and
travels with the tasks. ``build`` makes the same tokenizer from it for the
tokenizers library: normaliser, white-space marker, unigram scores or merges, and
byte fallback.

If no piece reaches over the start of a word, a text's ids are those of its words
one after another. Then each distinct word is encoded once, in batches that the
library spreads over its threads, and the ids are put together by array lookups. A
worker remembers up to ``REMEMBERED`` short words from one batch to the next.

With ``verify``, the ids are compared with those of SentencePiece, and a difference stops
the job. Merges never reach over the start of a word, so for BPE models it is enough to
compare each distinct word when it is first met. Unigram models are compared text by text:
SentencePiece adds up scores in single precision from the start of a text, so that its
choice between equally good splits depends on what stands before them. Such ties take
SentencePiece's choice; without ``verify`` they take the first split.

Null and empty texts have no ids. Repeated rows each get theirs, and an empty table
gives an empty result. Decoding returns the text that was encoded, except where the
model's normaliser changed it; U+2581, which marks white space, comes back as a space.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from shelterflow.llm.words import gather, hash_spans, text_batches, text_bytes

MARK = "▁"
RAW_MARK = MARK.encode()
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
REMEMBERED = 200_000
AT_ONCE = 16_384
WORDS_A_TEXT = 256


@dataclass
class Backend:
    """One model, ready to use in a task."""

    encode: Callable[[list[str]], list[list[int]]]
    reference: sentencepiece.SentencePieceProcessor
    normalise: Callable[[str], str] | None  # None: texts are taken as they are
    by_word: bool
    scores: np.ndarray | None  # of the pieces of a unigram model
    prefix: bool
    pieces: np.ndarray  # the bytes of all pieces, one after another
    bounds: np.ndarray
    opens: np.ndarray  # whether a piece starts with the marker
    remembered: dict[int, bytes]


def merges(pieces: list[tuple[str, float]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    known = {piece for piece, _ in pieces}
    ranked = sorted(pieces, key=lambda p: -p[1])
    return [(piece[:k], piece[k:]) for piece, _ in ranked for k in range(1, len(piece))
            if piece[:k] in known and piece[k:] in known]


def build(proto) -> tuple[Tokenizer, normalizers.Normalizer | None]:
    """The tokenizer without its normaliser, and the normaliser of texts, if they need one."""
    trainer, spec = proto.trainer_spec, proto.normalizer_spec
    if trainer.model_type == UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in proto.pieces], trainer.unk_id,
                               trainer.byte_fallback)
    elif trainer.model_type == BPE:
        usable = [(p.piece, p.score) for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)]
        unknown = next(p.piece for p in proto.pieces if p.type == UNKNOWN)
        model = models.BPE({p.piece: k for k, p in enumerate(proto.pieces)}, merges(usable),
                           unk_token=unknown, fuse_unk=True, byte_fallback=trainer.byte_fallback,
                           cache_capacity=0)
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    return Tokenizer(model), normalizers.Sequence(steps) if steps else None


@functools.cache
def backend(model: bytes) -> Backend:
    """Built once in each Python worker."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    tokenizer, normaliser = build(proto)
    shown = []
    for p in proto.pieces:
        if p.type == BYTE:
            shown.append(bytes([int(p.piece[3:5], 16)]))
        elif p.type == CONTROL:
            shown.append(b"")
        elif p.type == UNKNOWN:
            shown.append(proto.trainer_spec.unk_surface.encode())
        else:
            shown.append(p.piece.replace(MARK, " ").encode())
    across = re.compile(f"[^{MARK}]{MARK}")
    by_word = not any(across.search(p.piece) for p in proto.pieces if p.type == NORMAL)
    if by_word:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    return Backend(
        encode=lambda texts: [e.ids for e in tokenizer.encode_batch_fast(
            [t.replace(" ", MARK) for t in texts], add_special_tokens=False)],
        reference=sentencepiece.SentencePieceProcessor(model_proto=model),
        normalise=normaliser.normalize_str if normaliser else None,
        by_word=by_word,
        scores=(np.array([p.score for p in proto.pieces])
                if proto.trainer_spec.model_type == UNIGRAM else None),
        prefix=proto.normalizer_spec.add_dummy_prefix,
        pieces=np.frombuffer(b"".join(shown), np.uint8),
        bounds=np.cumsum([0] + [len(s) for s in shown]),
        opens=np.array([p.piece.startswith(MARK) for p in proto.pieces]), remembered={})


def encode_texts(column: pa.Array, model: bytes, verify: bool) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and each text's bounds among them."""
    use = backend(model)
    given = column
    if use.normalise:
        column = pa.array([use.normalise(t or "") for t in column.to_pylist()], pa.string())
    data, offsets = text_bytes(column)
    size = int(offsets[-1])
    if use.by_word:
        # A word begins at a space that follows something else, or at the start of its text.
        space = data[:size] == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
    else:
        starts = offsets[:-1][np.diff(offsets) > 0]
    lengths = np.diff(np.append(starts, size))
    text_start = np.zeros(size + 1, bool)
    text_start[offsets] = True
    # The marker that SentencePiece puts before a text makes its first word like any other.
    added = text_start[starts] & use.prefix
    keys = hash_spans(data, starts, lengths) + added
    _, example, which = np.unique(keys, return_index=True, return_inverse=True)
    words = keys[example].tolist()
    new = [k for k, word in enumerate(words) if word not in use.remembered]
    at = example[new]
    found = encode_words(use, data.tobytes(), starts[at], lengths[at], added[at],
                         verify and use.scores is None)
    fresh = dict(zip((words[k] for k in new), found))
    ids = [fresh.get(word) or use.remembered.get(word, b"") for word in words]
    if len(use.remembered) + len(fresh) > REMEMBERED:
        use.remembered.clear()
    use.remembered.update((word, own) for word, own in fresh.items() if len(own) <= 64)
    counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.int32)
    own = counts[which]
    total = np.append(0, np.cumsum(own))
    found = flat[gather((np.cumsum(counts) - counts)[which], own)]
    bounds = total[np.searchsorted(starts, offsets)]
    return settle(use, given, found, bounds) if verify and use.scores is not None else (found, bounds)


def encode_words(use: Backend, raw: bytes, starts: np.ndarray, lengths: np.ndarray,
                 added: np.ndarray, verify: bool) -> Iterator[bytes]:
    """The ids of each word as 32-bit integers, some thousand words at a time.

    Words that start with their only marker share texts of ``WORDS_A_TEXT`` words: each
    piece that starts with the marker then begins the next word.
    """
    for part in range(0, len(starts), AT_ONCE):
        rows = slice(part, part + AT_ONCE)
        words = [b" " * extra + raw[a:a + n] for a, n, extra in
                 zip(starts[rows].tolist(), lengths[rows].tolist(), added[rows].tolist())]
        plain = [use.by_word and len(w) > 1 and w.rfind(b" ") == 0 and RAW_MARK not in w
                 for w in words]
        others = [w.decode() for w, one in zip(words, plain) if not one]
        simple = [w for w, one in zip(words, plain) if one]
        joined = [b"".join(simple[k:k + WORDS_A_TEXT]).decode()
                  for k in range(0, len(simple), WORDS_A_TEXT)]
        ids = [np.array(own, np.int32) for own in use.encode(joined + others)]
        if verify:
            check(use, joined + others, ids)
        flat = np.concatenate([np.zeros(0, np.int32), *ids[:len(joined)]])
        together = flat.tobytes()
        bounds = (4 * np.append(np.flatnonzero(use.opens[flat]), len(flat))).tolist()
        spans, rest = zip(bounds, bounds[1:]), iter(ids[len(joined):])
        for one in plain:
            if one:
                a, b = next(spans)
                yield together[a:b]
            else:
                yield next(rest).tobytes()


def check(use: Backend, texts: list[str], ids: list[np.ndarray]) -> None:
    """Compare with SentencePiece, which adds the first marker itself."""
    if use.prefix:
        pairs = [(t[1:], i) for t, i in zip(texts, ids) if len(t) > 1 and t[0] == " "]
        texts, ids = [t for t, _ in pairs], [i for _, i in pairs]
    for text, ours, theirs in zip(texts, ids, use.reference.encode(texts, num_threads=1)):
        if not np.array_equal(ours, theirs):
            raise ValueError(f"the ids of {text[:200]!r} differ from those of SentencePiece")


def settle(use: Backend, column: pa.Array, ids: np.ndarray, bounds: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """The ids that SentencePiece gives whole texts, if ours are equally good.

    Scores count as equal within what single precision loses on the pieces that differ.
    """
    texts = [t or "" for t in column.to_pylist()]
    settled = []
    for text, a, b, theirs in zip(texts, bounds, bounds[1:], use.reference.encode(texts)):
        ours, theirs = ids[a:b], np.array(theirs, np.int32)
        if not np.array_equal(ours, theirs):
            change = (np.bincount(theirs, minlength=len(use.scores))
                      - np.bincount(ours, minlength=len(use.scores)))
            lost = np.finfo(np.float32).eps * np.abs(use.scores[ours]).sum()
            if abs(change @ use.scores) > 2 * lost * np.abs(change).sum():
                raise ValueError(f"the ids of {text[:200]!r} differ from those of SentencePiece")
        settled.append(theirs)
    return (np.concatenate([np.zeros(0, np.int32), *settled]),
            np.cumsum([0] + [len(own) for own in settled]))


def decode_ids(ids: np.ndarray, bounds: np.ndarray, model: bytes) -> pa.Array:
    """The text of each run of ids."""
    use = backend(model)
    lengths = np.diff(use.bounds)[ids]
    data = use.pieces[gather(use.bounds[ids], lengths)]
    ends = np.append(0, np.cumsum(lengths))[bounds]
    if use.prefix:
        keep = np.ones(len(data), bool)
        first = ends[:-1][np.diff(ends) > 0]
        keep[first[data[first] == 32]] = False
        ends = np.append(0, np.cumsum(keep))[ends]
        data = data[keep]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, columns: list[str] | None = None, text: str = "text",
           verify: bool = False) -> DataFrame:
    """(document, ids, same): ``same`` is whether decoding the ids returns the text.

    ``document`` holds the named columns, or all.
    """
    columns = docs.columns if columns is None else columns
    carried = T.StructType([docs.schema[c] for c in columns])
    schema = T.StructType([T.StructField("document", carried),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("same", T.BooleanType())])

    def encoding(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            ids, bounds = encode_texts(batch.column("text"), model, verify)
            back = decode_ids(ids, bounds, model)
            texts = batch.column("text").fill_null("").cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                 pc.equal(back, texts)], schema.names)

    return (docs.select(F.struct(*columns).alias("document"), F.col(text).alias("text"))
            .mapInArrow(encoding, schema))


def decode(rows: DataFrame, model: bytes, ids: str = "ids", name: str = "text") -> DataFrame:
    """The rows with a column ``name`` that holds the text of their ids; null ids: empty text."""
    others = [c for c in rows.columns if c != name]
    schema = T.StructType([rows.schema[c] for c in others] + [T.StructField(name, T.StringType())])

    def decoding(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            counts = column.value_lengths().fill_null(0).to_numpy()
            texts = decode_ids(column.flatten().to_numpy(), np.append(0, np.cumsum(counts)), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others]
                + [pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()],
                            pa.string())], schema.names)

    return rows.select(*others).mapInArrow(decoding, schema)
