"""Find the words of training documents that repeat benchmark phrases.

A phrase window is ``width`` consecutive words of a benchmark item; an item with
fewer words is one window. Each task takes its documents in shards, builds an
FM-index over a shard's words and looks up every window by backward search, then
locates the occurrences and merges them into spans. Documents are never shuffled.

Words that no benchmark item contains cannot be part of an occurrence, so a shard's
index covers only runs of benchmark words that are long enough for the shortest
window. This leaves out nothing that could match.

The benchmark is the query set. Spark tasks cut its items into distinct windows, which are
written to the shared folder and dealt by hash into blocks of about ``block_words`` words.
One block at a time is loaded and shipped to the tasks. With more than one, the documents
are written after each block but the last, with what was found so far.

Null or empty texts, of documents or of items, have no words and match nothing.
Repeated rows each get their own result. An item without an id is named "null".
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterflow.llm.fm_index import FMIndex
from shelterflow.llm.words import (ALPHANUMERIC, find_runs, gather, hash_spans, per_text,
                                   split_words, text_batches, text_bytes)
from shelterflow.session import stored

WIDTH = 13
BLOCK_WORDS = 2_000_000
WINDOWS_AT_ONCE = 50_000

FOUND = ("n_words long, n_hit long, items array<string>, "
         "spans array<struct<first: int, last: int>>")


@dataclass
class Phrases:
    """Distinct windows as rows of word ids, and the items that each belongs to."""

    vocabulary: np.ndarray  # sorted word hashes; a word's id is its place
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      width: int = WIDTH) -> DataFrame:
    """(window, item): the distinct windows of each item, as hashes of their words."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            data, offsets = text_bytes(batch.column("text"), lower=True)
            words = split_words(data, offsets, ALPHANUMERIC)
            hashes = hash_spans(data, words.starts, words.lengths).view(np.int64)
            counts = np.where(words.counts > 0, np.maximum(words.counts - width, 0) + 1, 0)
            owner = np.repeat(np.arange(len(counts)), counts)
            starts = gather(words.bounds[:-1], counts)
            lengths = np.minimum(words.counts, width)[owner]
            for k in range(0, len(starts), WINDOWS_AT_ONCE):
                part = slice(k, k + WINDOWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(lengths[part])), pa.int32()),
                        pa.array(hashes[gather(starts[part], lengths[part])])),
                     batch.column("item").take(pa.array(owner[part]))], ["window", "item"])

    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"),
                             F.col(text).alias("text"))
    return items.mapInArrow(cut, "window array<long>, item string").distinct()


def compile_phrases(rows: pa.Table, width: int) -> Phrases:
    """One block of (window, item) rows, ready to be searched for."""
    column = rows.column("window").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    vocabulary, ids = np.unique(column.flatten().to_numpy().view(np.uint64), return_inverse=True)
    windows = np.full((len(lengths), width), -1, np.int64)
    windows[np.arange(width) < lengths[:, None]] = ids
    windows, which = np.unique(windows, axis=0, return_inverse=True)
    owners: list[list[str]] = [[] for _ in windows]
    for window, item in zip(which.tolist(), rows.column("item").to_pylist()):
        owners[window].append(item)
    return Phrases(vocabulary, windows, (windows >= 0).sum(axis=1), owners)


def phrase_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                  width: int = WIDTH, block_words: int = BLOCK_WORDS) -> Iterator[Phrases]:
    """The benchmark's windows, loaded one bounded block at a time; at least one, if empty."""
    rows = stored(benchmark_windows(benchmark, item_id, text, width), "benchmark-windows")
    words = rows.agg(F.sum(F.size("window"))).first()[0] or 0
    blocks = max(1, -(-words // block_words))
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block
        yield compile_phrases(rows.where(mine).toArrow(), width)


def search_shard(column: pa.Array, phrases: Phrases
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[dict[str, None]]]:
    """(word counts, word bounds, whether each word is hit, items found in each text)."""
    data, offsets = text_bytes(column, lower=True)
    words = split_words(data, offsets, ALPHANUMERIC)
    items: list[dict[str, None]] = [{} for _ in range(len(column))]
    hit = np.zeros(len(words.starts), bool)
    if not len(hit) or not len(phrases.lengths):
        return words.counts, words.bounds, hit, items

    hashes = hash_spans(data, words.starts, words.lengths)
    ids = np.searchsorted(phrases.vocabulary, hashes)
    ids[ids == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[ids] == hashes
    runs, run_lengths = find_runs(known, words.bounds)
    long_enough = run_lengths >= phrases.lengths.min()
    runs, run_lengths = runs[long_enough], run_lengths[long_enough]
    if not len(runs):
        return words.counts, words.bounds, hit, items

    # The indexed text: the runs one after another, each followed by a separator.
    ends = np.cumsum(run_lengths + 1)
    place = np.arange(ends[-1]) + np.repeat(runs - (ends - run_lengths - 1), run_lengths + 1)
    separator = np.zeros(len(place), bool)
    separator[ends - 1] = True
    place[separator] = 0
    symbols = np.where(separator, len(phrases.vocabulary), ids[place])

    index = FMIndex(symbols, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.windows, phrases.lengths)
    found = np.flatnonzero(high > low)
    counts = high[found] - low[found]
    which = np.repeat(found, counts)
    rows = np.arange(len(which)) + np.repeat(low[found] - (np.cumsum(counts) - counts), counts)
    at = place[index.locate(rows)]

    change = np.zeros(len(hit) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[which], -1)
    hit = np.cumsum(change)[:-1] > 0
    texts = np.searchsorted(words.bounds, at, side="right") - 1
    for pair in np.unique(texts * len(phrases.lengths) + which).tolist():
        items[pair // len(phrases.lengths)].update(
            dict.fromkeys(phrases.owners[pair % len(phrases.lengths)]))
    return words.counts, words.bounds, hit, items


def _spans(hit: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Per text, the merged spans of hit words, as first and last word within the text."""
    starts, lengths = find_runs(hit, bounds)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    first = starts - bounds[owner]
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, bounds), pa.int32()),
        pa.StructArray.from_arrays([pa.array(first, pa.int32()),
                                    pa.array(first + lengths - 1, pa.int32())], ["first", "last"]))


def find_phrases(docs: DataFrame, benchmark: DataFrame, columns: list[str] | None = None,
                 text: str = "text", item_id: str = "item_id", item_text: str = "text",
                 width: int = WIDTH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(document, n_words, n_hit, items, spans) for every document.

    ``document`` holds the named columns, or all; ``items`` the ids of the items
    with an occurring window, sorted; ``spans`` the merged hit words.
    """
    columns = docs.columns if columns is None else columns
    carried = T.StructType([docs.schema[c] for c in columns])
    found = T.StructType.fromDDL(FOUND)
    schema = T.StructType([T.StructField("document", carried), T.StructField("text", T.StringType()),
                           *found])

    def searching(phrases: Phrases, names: list[str]):
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches, "text", 8 << 20):
                counts, bounds, hit, items = search_shard(batch.column("text"), phrases)
                if "spans" in batch.schema.names:  # found in the blocks before
                    for k, (spans, earlier) in enumerate(zip(batch.column("spans").to_pylist(),
                                                             batch.column("items").to_pylist())):
                        items[k].update(dict.fromkeys(earlier))
                        for span in spans:
                            hit[bounds[k] + span["first"]:bounds[k] + span["last"] + 1] = True
                made = {"document": batch.column("document"), "text": batch.column("text"),
                        "n_words": pa.array(counts, pa.int64()),
                        "n_hit": pa.array(per_text(hit, bounds), pa.int64()),
                        "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                        "spans": _spans(hit, bounds)}
                yield pa.RecordBatch.from_arrays([made[name] for name in names], names)
        return search

    rows = docs.select(F.struct(*columns).alias("document"), F.col(text).alias("text"))
    last = [field.name for field in schema if field.name != "text"]
    blocks = phrase_blocks(benchmark, item_id, item_text, width, block_words)
    phrases = next(blocks)
    for following in blocks:
        rows = stored(rows.mapInArrow(searching(phrases, schema.names), schema), "searched")
        phrases = following
    return rows.mapInArrow(searching(phrases, last), T.StructType([schema[name] for name in last]))


def contaminated(percent: int = 5) -> F.Column:
    """Whether hit words are at least ``percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def clean(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged, with all their columns."""
    return find_phrases(docs, benchmark, text=text).where(~contaminated()).select("document.*")
