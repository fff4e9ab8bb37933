"""Remove passages that already occurred earlier in the corpus, exactly.

A window is ``width`` consecutive words of one document. A word goes if it lies in
a window whose words also start earlier: in a document with a smaller id, or
further up in the same one.

All windows must be compared with all others, yet neighbouring windows share most
of their words. So each window is sent to the bucket of its minimiser, the
smallest hash among its short word groups. Consecutive windows mostly share it,
and travel as one packed string (a super-k-mer). Equal windows have equal
minimisers and meet in one bucket, where sorting finds them; their bytes are
compared before anything is removed.

Passages that a large part of the corpus repeats would overload their buckets. A
sample finds word groups that are that frequent. They rank behind all others as
minimisers, and where a window holds nothing else, its windows are sent one by
one, each distinct window once per task. The sample decides only where a window
goes, never the result.

Null and empty texts have no words. Ids that aren't whole numbers are ordered by their
hash. Texts that share an id are ordered by text
hash; exact repeats of a row count as one document and each get its result. Rows
without an id come last. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelterflow.llm.words import (NOT_SPACE, Words, find_runs, hash_spans, mix, split_words,
                                   text_batches, text_bytes, window_hashes)

WIDTH = 20
GROUP = 3
LAST_ID = np.iinfo(np.int64).max
FREQUENT = np.uint64(1 << 63)

PACKED = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("first", pa.int32()),
                    ("windows", pa.int32()), ("minimiser", pa.uint64()), ("repeats", pa.bool_()),
                    ("words", pa.binary())])


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of white space turned into one space."""
    size = int(offsets[-1])
    word = NOT_SPACE[data[:size]]
    keep = word.copy()
    keep[1:] |= word[:-1]
    places = np.zeros(size + 1, np.int32 if size < 1 << 31 else np.int64)
    np.cumsum(keep, out=places[1:])
    out = np.zeros(int(places[-1]) + 8, np.uint8)
    out[:-8] = np.where(word, data[:size], 32)[keep]
    return out, places[offsets].astype(np.int64)


def minimisers(groups: np.ndarray, reach: int, frequent: np.ndarray) -> np.ndarray:
    """The smallest of each ``reach`` consecutive group hashes; frequent groups rank last."""
    order, span = groups.copy(), 1
    if len(frequent):
        at = np.searchsorted(frequent, order)
        at[at == len(frequent)] = 0
        order[frequent[at] == order] |= FREQUENT
    while 2 * span <= reach:
        order = np.minimum(order[:len(order) - span], order[span:])
        span *= 2
    rest = reach - span
    return np.minimum(order[:len(order) - rest], order[rest:])


def super_kmers(words: Words, width: int, group: int, frequent: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser.

    Returns each run's first window, number of windows, minimiser, and whether two
    of its windows could be equal because a group of words recurs in it.
    """
    if len(words.starts) < width:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(bool)
    hashes = hash_spans(words.data, words.starts, words.lengths)
    groups, reach = window_hashes(hashes, group) >> np.uint64(1), width - group + 1
    smallest = minimisers(groups, reach, frequent)
    ends = np.repeat(words.bounds[1:], words.counts)[:len(smallest)]
    whole = np.arange(len(smallest)) + width <= ends
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | ~whole[:-1] | (smallest[1:] >= FREQUENT)
    first = np.flatnonzero(new & whole)
    stops = np.append(np.flatnonzero(new | ~whole), len(smallest))
    windows = stops[np.searchsorted(stops, first, side="right")] - first

    recurs = np.zeros(len(groups), bool)
    for distance in range(1, reach):
        recurs[:-distance] |= groups[:-distance] == groups[distance:]
    before = np.zeros(len(groups) + 1, np.int64)
    np.cumsum(recurs, out=before[1:])
    inner = (windows > reach) | ((windows > 1) & (before[first + windows + reach - 1]
                                                  > before[first]))
    return first, windows, smallest[first], inner


def frequent_groups(docs: DataFrame, width: int, group: int, sample: float, share: float,
                    most: int) -> np.ndarray:
    """Minimisers found in over ``share`` of the sampled texts, at most ``most`` of them."""
    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = split_words(data, offsets, NOT_SPACE)
            first, _, smallest, _ = super_kmers(words, width, group, np.zeros(0, np.uint64))
            pairs = np.unique(np.stack([words.texts[first].astype(np.uint64), smallest]), axis=1)
            values, counts = np.unique(pairs[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)),
                                              pa.array(counts, pa.int64())], ["least", "texts"])

    drawn = docs.sample(sample, seed=7) if sample < 1 else docs
    counts = (drawn.select("text").mapInArrow(chosen, "least long, texts long")
              .groupBy("least").agg(F.sum("texts").alias("texts")))
    limit = max(share * drawn.count(), 8)
    rows = counts.where(F.col("texts") > limit).orderBy(F.desc("texts"), "least").limit(most)
    return np.sort(np.array([r.least for r in rows.collect()], np.int64).astype(np.uint64))


def pack(buckets: int, width: int, group: int, frequent: np.ndarray):
    """Rows (bucket, size, packed): the super-k-mers of a batch, one compressed message per bucket."""
    def packing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=6)
        for batch in text_batches(batches, "text", 4 << 20):
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            hashes = batch.column("text_hash").to_numpy()
            batch = batch.take(pa.array(np.lexsort((hashes, ids))))
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            hashes = batch.column("text_hash").to_numpy()
            again = np.zeros(len(ids), bool)
            again[1:] = (ids[1:] == ids[:-1]) & (hashes[1:] == hashes[:-1])
            batch = batch.filter(pa.array(~again))
            ids, hashes = ids[~again], hashes[~again]

            data, offsets = single_spaced(*text_bytes(batch.column("text")))
            words = split_words(data, offsets, NOT_SPACE)
            first, windows, smallest, repeats = super_kmers(words, width, group, frequent)
            last = first + windows + width - 2
            raw, seen = data.tobytes(), set()
            starts = words.starts[first].tolist()
            stops = (words.starts[last] + words.lengths[last]).tolist()
            packed = [raw[a:b] for a, b in zip(starts, stops)]
            # Documents are in order, so a string that is met again starts earlier elsewhere.
            # Only its place travels on, and to any bucket.
            repeated = np.zeros(len(packed), bool)
            for k, string in enumerate(packed):
                if string in seen:
                    packed[k], repeated[k] = b"", True
                else:
                    seen.add(string)
            texts = np.searchsorted(words.bounds, first, side="right") - 1
            target = np.where(repeated, mix(hashes[texts].astype(np.uint64)), mix(smallest))
            target = (target % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(target, kind="stable")
            rows = pa.RecordBatch.from_arrays(
                [pa.array(ids[texts]), pa.array(hashes[texts]),
                 pa.array((first - words.bounds[texts]).astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(smallest), pa.array(repeats),
                 pa.array(packed, pa.binary())], schema=PACKED).take(pa.array(order))
            used, at = np.unique(target[order], return_index=True)
            sizes, messages = [], []
            for start, stop in zip(at, np.append(at[1:], len(order))):
                message = rows.slice(start, stop - start).serialize()
                sizes.append(message.size)
                messages.append(codec.compress(message, asbytes=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(sizes, pa.int32()), pa.array(messages, pa.binary())],
                ["bucket", "size", "packed"])
    return packing


def repeated_windows(rows: pa.Table, width: int) -> np.ndarray:
    """For each window of the super-k-mers, in order, whether its words start earlier too."""
    data, offsets = text_bytes(rows.column("words").cast(pa.string()))
    words = split_words(data, offsets, NOT_SPACE)
    counts = rows.column("windows").to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = words.bounds[owner] + inside
    keys = window_hashes(hash_spans(data, words.starts, words.lengths), width)[at]
    last = at + width - 1
    begin = words.starts[at]
    size = words.starts[last] + words.lengths[last] - begin

    place = rows.column("first").to_numpy().astype(np.int64)[owner] + inside
    text = rows.column("text_hash").to_numpy()[owner]
    doc = rows.column("doc_id").to_numpy()[owner]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = np.zeros(len(order), bool)
    shared[1:] |= same
    shared[:-1] |= same
    order = order[shared]
    order = order[np.lexsort((place[order], text[order], doc[order], keys[order]))]
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]

    found = np.zeros(len(keys), bool)
    found[order] = ((doc[order] != doc[earliest]) | (text[order] != text[earliest])
                    | (place[order] != place[earliest]))
    # Equal hashes are checked byte for byte; windows that differ are compared as strings.
    raw, unlike = data.tobytes(), []
    for part in range(0, len(order), 50_000):
        own, other = order[part:part + 50_000], earliest[part:part + 50_000]
        spans = zip(begin[own].tolist(), size[own].tolist(),
                    begin[other].tolist(), size[other].tolist())
        unlike += [part + k for k, (a, n, b, m) in enumerate(spans) if raw[a:a + n] != raw[b:b + m]]
    for key in set(keys[order[unlike]].tolist() if unlike else []):
        first: dict[bytes, int] = {}
        for k in order[keys[order] == np.uint64(key)].tolist():
            start = first.setdefault(raw[begin[k]:begin[k] + size[k]], k)
            found[k] = (doc[k], text[k], place[k]) != (doc[start], text[start], place[start])
    return found


def find_repeats(width: int, group: int):
    """Rows (doc_id, text_hash, first, last): spans of words that occurred before."""
    def spans(rows: pa.Table) -> pa.RecordBatch:
        known = pc.equal(pc.binary_length(rows.column("words")), 0).to_numpy()
        smallest = rows.column("minimiser").to_numpy()
        repeats = rows.column("repeats").to_numpy()
        _, group_of, members = np.unique(smallest[~known], return_inverse=True, return_counts=True)
        # Where a minimiser occurs once, its windows can only be equal to each other.
        alone = np.zeros(len(known), bool)
        alone[~known] = (members[group_of] == 1) & ~repeats[~known]
        compared = rows.filter(pa.array(~known & ~alone))
        hit = repeated_windows(compared, width) if compared.num_rows else np.zeros(0, bool)
        bounds = np.concatenate([[0], np.cumsum(compared.column("windows").to_numpy())])
        starts, lengths = find_runs(hit, bounds.astype(np.int64))
        owner = np.searchsorted(bounds, starts, side="right") - 1
        done = rows.filter(pa.array(known))
        columns = []
        for name in ("doc_id", "text_hash"):
            columns.append(np.concatenate([compared.column(name).to_numpy()[owner],
                                           done.column(name).to_numpy()]))
        first = np.concatenate([compared.column("first").to_numpy()[owner] + starts - bounds[owner],
                                done.column("first").to_numpy()])
        length = np.concatenate([lengths, done.column("windows").to_numpy()])
        columns += [first.astype(np.int32), (first + length + width - 2).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          ["doc_id", "text_hash", "first", "last"])

    def finding(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None
        for batch in batches:
            for number, size, packed in zip(batch.column("bucket").to_pylist(),
                                            batch.column("size").to_pylist(),
                                            batch.column("packed")):
                if held and number != bucket:
                    yield spans(pa.Table.from_batches(held).combine_chunks())
                    held = []
                bucket = number
                message = pa.decompress(packed.as_buffer(), size, "zstd")
                held.append(pa.ipc.read_record_batch(message, PACKED))
        if held:
            yield spans(pa.Table.from_batches(held).combine_chunks())
    return finding


def repeated_spans(docs: DataFrame, width: int = WIDTH, group: int = GROUP,
                   bucket_bytes: int = 8 << 20, task_bytes: int = 64 << 20,
                   sample_bytes: int = 32 << 20,
                   frequent_share: float = 0.002, most_frequent: int = 20_000) -> DataFrame:
    """(doc_id, text_hash, first, last) of repeated words, for rows (doc_id, text_hash, text).

    Both buckets and tasks grow in number with the text, not in size.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // bucket_bytes)
    frequent = frequent_groups(docs, width, group, min(1.0, sample_bytes / max(size, 1)),
                               frequent_share, most_frequent)
    packed = docs.mapInArrow(pack(buckets, width, group, frequent), "bucket int, size int, packed binary")
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     size // task_bytes)
    return (packed.repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(find_repeats(width, group),
                        "doc_id long, text_hash long, first int, last int"))


def remove_spans(column: pa.Array, spans: list[np.ndarray | None]
                 ) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(words, removed words, what is left) of each text. Untouched texts stay as they are."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets, NOT_SPACE)
    removed, left = np.zeros(len(offsets) - 1, np.int64), []
    for k, found in enumerate(spans):
        text = data[offsets[k]:offsets[k + 1]]
        if found is not None and len(found):
            base, end = words.bounds[k], words.bounds[k + 1]
            change = np.zeros(end - base + 1, np.int64)
            np.add.at(change, found[:, 0], 1)
            np.add.at(change, found[:, 1] + 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            removed[k] = gone.sum()
            # A removed word takes along the white space behind it.
            edges = np.append(words.starts[base:end], offsets[k + 1]) - offsets[k]
            keep = np.ones(len(text), bool)
            keep[edges[0]:] = np.repeat(~gone, np.diff(edges))
            text = text[keep]
        left.append(text.tobytes().decode("utf-8", "replace"))
    return words.counts, removed, left


def deduplicate(docs: DataFrame, columns: list[str] | None = None, doc_id: str = "doc_id",
                text: str = "text", **options) -> DataFrame:
    """(document, n_words, n_removed, kept) with the text that is left; null stays null.

    ``document`` holds the named columns, or all. ``options`` are those of
    ``repeated_spans``.
    """
    columns = docs.columns if columns is None else columns
    whole = isinstance(docs.schema[doc_id].dataType, IntegralType)
    order = F.col(doc_id).cast("long") if whole else F.xxhash64(doc_id)
    rows = docs.select(F.struct(*columns).alias("document"),
                       F.when(F.col(doc_id).isNotNull(), order).alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    spans = (repeated_spans(rows.select("doc_id", "text_hash", "text"), **options)
             .groupBy("doc_id", "text_hash")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    spans = spans.withColumnsRenamed({"doc_id": "span_doc", "text_hash": "span_hash"})
    joined = rows.join(spans, (F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("span_doc"))
                       & (F.col("text_hash") == F.col("span_hash")), "left")
    schema = rows.select("document", F.lit(0).cast("long").alias("n_words"),
                         F.lit(0).cast("long").alias("n_removed"),
                         F.col("text").alias("kept")).schema

    def removing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            found = batch.column("spans")
            flat = found.flatten()
            pairs = np.stack([flat.field("first").to_numpy(), flat.field("last").to_numpy()],
                             axis=1) if len(flat) else np.zeros((0, 2), np.int32)
            ends = np.cumsum([x or 0 for x in found.value_lengths().to_pylist()])
            spans_of = [pairs[a:b] for a, b in zip(np.append(0, ends[:-1]), ends)]
            counts, removed, left = remove_spans(batch.column("text"), spans_of)
            kept = pa.array([None if null else x for null, x in
                             zip(batch.column("text").is_null().to_pylist(), left)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64()), pa.array(removed), kept],
                schema.names)

    return joined.select("document", "text", "spans").mapInArrow(removing, schema)


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts; emptied ones go."""
    found = deduplicate(docs, [c for c in docs.columns if c != text], text=text)
    columns = [F.col("kept").alias(c) if c == text else F.col(f"document.`{c}`").alias(c)
               for c in docs.columns]
    return found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
                       ).select(*columns)
