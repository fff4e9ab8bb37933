"""Link documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

1. Documents with equal sets form one class. Only one document of each goes on.
2. Each class is put into the block of each of its ``KEYS`` smallest n-gram hashes.
   Two sets that are similar enough share one, but for a chance below 1e-14. Within
   a block, a signature tree finds the classes that could be similar and connects
   them. This gives families; every link lies within one.
3. Within a family all pairs are compared exactly, by counting common n-grams.
4. Verified links are closed into components.

Blocks over ``BLOCK`` rows and families over ``CELL`` classes are dealt to slices, so that
no task holds a whole one. Each slice also gets the same few representatives. In a group of
near copies they connect nearly all rows, and only the rest is then compared with all slices.
The work thus grows with the size of such a group, not with its square.

N-grams that a large part of the corpus repeats give no block keys, unless they make
up much of a set. Documents that only share a common passage therefore don't meet.

No step emits all pairs of a group: blocks and slices report one edge for each
member at most, to the member of lowest rank, which is mostly the same in all of them. N-grams are compared by 64-bit hashes.

Null and empty texts have an empty set and link with nothing. A row without an id
takes part, and its component is null unless a document with an id is in it. Rows
that share an id count as one document whose links are those of all its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterflow.llm.components import components
from shelterflow.llm.signature_tree import connect, merge
from shelterflow.llm.words import (NOT_SPACE, hash_spans, mix, split_words, text_batches,
                                   text_bytes, whole_groups, whole_windows, window_hashes)
from shelterflow.session import stored

PERCENT = 85
WIDTH = 4
KEYS = 24
#: Each signature marks the 128 smallest hashes in 512 bits. A set of Jaccard
#: similarity 0.8 or more lacks over 62 of them with a chance below 1e-11; unrelated
#: sets lack over 75.
MARKED = 128
LONGS = 8
MISSING = 62
CELL = 1024
BLOCK = 5_000
#: About so many rows of a large group are compared with all others first.
REPRESENTATIVES = 64
#: Bytes of text in which shingles are counted at once.
COUNTED = 4 << 20
#: Rows without an id get one from here up, made from their text.
NO_ID = 1 << 62

BITS = [f"bits{k}" for k in range(LONGS)]
DEALT = ["cell", "large", "rank", "node"]
DESCRIBED = ("node long, text_hash long, n_shingles long, set_a long, set_b long, "
             + "".join(f"{b} long, " for b in BITS) + "keys array<long>")


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and each text's bounds."""
    data, offsets = text_bytes(column, lower=True)
    words = split_words(data, offsets, NOT_SPACE)
    hashes = hash_spans(data, words.starts, words.lengths)
    at = whole_windows(words, width)
    shingles, texts = [window_hashes(hashes, width)[at]], [words.texts[at]]
    for short in range(1, width):
        few = np.flatnonzero(words.counts == short)
        shingles.append(window_hashes(hashes, short)[words.bounds[few]] ^ np.uint64(short))
        texts.append(few)
    hashes, owner = np.concatenate(shingles), np.concatenate(texts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def describe(width: int, frequent: np.ndarray):
    """Per row: set size, a 128-bit digest of the set, its signature and its block keys."""
    def describing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            sets, bounds = shingle_sets(batch.column("text"), width)
            counts = np.diff(bounds)
            owner = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(sets)) - bounds[owner]

            marked = place < MARKED
            bits = np.zeros((len(counts), LONGS), np.uint64)
            bit = (sets[marked] & np.uint64(64 * LONGS - 1)).astype(np.int64)
            np.bitwise_or.at(bits, (owner[marked], bit >> 6),
                             np.uint64(1) << (bit & 63).astype(np.uint64))

            rare = np.ones(len(sets), bool)
            if len(frequent):
                found = np.searchsorted(frequent, sets)
                found[found == len(frequent)] = 0
                rare = frequent[found] != sets
            before = np.zeros(len(sets) + 1, np.int64)
            np.cumsum(rare, out=before[1:])
            n_rare = np.diff(before[bounds])
            # Similar sets differ by under 0.2 in their share of rare shingles, so one of
            # the two kinds of keys is given by both.
            by_rare = (10 * n_rare >= 5 * counts)[owner] & rare
            by_all = (10 * n_rare <= 7 * counts)[owner]
            key = ((by_rare & (before[:-1] - before[bounds[owner]] < KEYS))
                   | (by_all & (place < KEYS)))
            keys = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(np.flatnonzero(key), bounds), pa.int32()),
                pa.array(sets[key].view(np.int64)))
            digests = [_sums(mix(sets + np.uint64(k)), bounds).view(np.int64) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("text_hash"), pa.array(counts, pa.int64()),
                 *map(pa.array, digests),
                 *(pa.array(np.ascontiguousarray(bits[:, k]).view(np.int64)) for k in range(LONGS)),
                 keys],
                ["node", "text_hash", "n_shingles", "set_a", "set_b", *BITS, "keys"])
    return describing


def frequent_shingles(docs: DataFrame, width: int, block: int, most: int) -> np.ndarray:
    """Shingles in more than ``block`` texts or a fiftieth of them, counted over all texts.

    To keep the counts small, each batch leaves out what it finds in one text only, or in few for
    its size. That is less than three quarters of the limit in all, so every shingle above the
    limit is found, and none with under a quarter of it.
    """
    total = docs.agg(F.count(F.lit(1)).alias("texts"),
                     F.sum(F.octet_length("text")).alias("bytes")).first()
    limit = max(min(block, total.texts / 50), 2 * (total.bytes or 0) / COUNTED, 16)
    few = limit / 4 / max(total.texts, 1)

    def recurring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text", COUNTED):
            sets, _ = shingle_sets(batch.column("text"), width)
            values, counts = np.unique(sets, return_counts=True)
            often = counts > max(1, few * batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)),
                                              pa.array(counts[often], pa.int64())],
                                             ["shingle", "texts"])

    counts = (docs.select("text").mapInArrow(recurring, "shingle long, texts long")
              .groupBy("shingle").agg(F.sum("texts").alias("texts")))
    rows = counts.where(F.col("texts") > limit / 4).orderBy(F.desc("texts"), "shingle").limit(most)
    return np.sort(np.array([r.shingle for r in rows.collect()], np.int64).view(np.uint64))


EDGES = "large long, a long, b long"


def _edges(table: pa.Table, labels: np.ndarray) -> pa.RecordBatch:
    """An edge from the row of lowest rank to each other one with the same label."""
    rank, node = (table.column(c).to_numpy() for c in ("rank", "node"))
    order = np.lexsort((node, rank))[::-1]
    root = np.zeros(len(labels), np.int64)
    root[labels[order]] = order
    root = root[labels]
    linked = root != np.arange(len(labels))
    return pa.RecordBatch.from_arrays(
        [table.column("large").combine_chunks().filter(pa.array(linked)),
         pa.array(node[root[linked]]), pa.array(node[linked])], ["large", "a", "b"])


def search_blocks(percent: int):
    """Edges between classes of a block that could be similar, at most one for each class."""
    def searching(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 50_000):
            block = table.column("cell").to_numpy()
            shared = np.zeros(len(block), bool)
            same = block[1:] == block[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            if not shared.any():
                continue
            table = table.filter(pa.array(shared))
            bits = np.stack([table.column(b).to_numpy() for b in BITS], axis=1).view(np.uint64)
            sizes = table.column("n_shingles").to_numpy()
            block = table.column("cell").to_numpy()
            order = np.lexsort((bits[:, 0], sizes, block))
            sizes = sizes[order]
            # Where both sets are marked in full, what may be missing is known exactly.
            missing = np.where(100 * sizes <= percent * MARKED, (100 - percent) * sizes // 100,
                               MISSING)
            labels = connect(block[order], bits[order], sizes, missing, percent)
            yield _edges(table.select(["large", "rank", "node"]).take(pa.array(order)), labels)
    return searching


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many entries each two sets have in common."""
    _, entry, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts > 1
    column = np.cumsum(shared) - 1
    owner, entry = owner[shared[entry]], column[entry[shared[entry]]]
    order = np.argsort(entry, kind="stable")
    owner, entry = owner[order], entry[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(entry, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], entry[a:b] - start] = 1
        common += part @ part.T
    return common


def verify(width: int, percent: int):
    """Edges between the classes of a cell whose sets are similar, one for each class at most."""
    def verifying(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 1):
            cells = table.column("cell").to_numpy()
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            for start, stop in zip(starts, np.append(starts[1:], len(cells))):
                if stop - start < 2:
                    continue
                sets = [np.frombuffer(s.as_buffer(), np.uint64)
                        for s in table.column("shingles").slice(start, stop - start)]
                common = common_counts(sets)
                sizes = np.array([len(s) for s in sets])
                either = sizes[:, None] + sizes[None, :] - common
                a, b = np.nonzero(np.triu(100 * common.astype(np.int64) >= percent * either, 1))
                yield _edges(table.slice(start, stop - start), merge(np.arange(len(sets)), a, b))
    return verifying


def shingles_of(width: int):
    def making(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            sets, bounds = shingle_sets(batch.column("text"), width)
            packed = pa.Array.from_buffers(
                pa.large_binary(), batch.num_rows,
                [None, pa.py_buffer((bounds * 8).astype(np.int64)), pa.py_buffer(sets)])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, DEALT), packed.cast(pa.binary())], [*DEALT, "shingles"])
    return making


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row's node, the hash of its text, its text and all its columns."""
    text_hash = F.xxhash64(text)
    return docs.select(
        F.coalesce(F.col(doc_id).cast("long"),
                   F.lit(NO_ID) + F.shiftrightunsigned(text_hash, 2)).alias("node"),
        text_hash.alias("text_hash"), F.col(text).alias("text"), F.struct("*").alias("document"))


def _one_text_a_node(rows: DataFrame) -> DataFrame:
    """The rows with only one text for each id; its other texts get nodes as if they had no id."""
    shared = stored(rows.where(F.col("node") < NO_ID).groupBy("node")
                    .agg(F.min("text_hash").alias("first"), F.max("text_hash").alias("last"))
                    .where("first != last").select("node", "first"), "shared-ids")
    if shared.isEmpty():
        return rows
    other = F.lit(NO_ID) + F.shiftrightunsigned("text_hash", 2)
    return (rows.join(shared, "node", "left")
            .withColumn("node", F.when(F.col("text_hash") != F.col("first"), other)
                        .otherwise(F.col("node"))).drop("first"))


def _link(rows: DataFrame, width: int = WIDTH, percent: int = PERCENT, cell: int = CELL,
          block: int = BLOCK, most_frequent: int = 100_000) -> DataFrame:
    """(node, text_hash, n_shingles, component) for rows (node, text_hash, text)."""
    if percent < 80:
        raise ValueError("block keys and signatures are laid out for 80 percent or more")
    rows = rows.select("node", "text_hash", "text")
    frequent = frequent_shingles(rows, width, block, most_frequent)
    described = stored(rows.mapInArrow(describe(width, frequent), DESCRIBED), "described")

    kept = F.struct("node", "text_hash", *BITS, "keys")
    classes = stored(described.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min(kept).alias("kept"))
                     .select("set_a", "set_b", "n_shingles", "kept.*"), "classes")

    postings = classes.select(F.explode("keys").alias("group"), "node", "n_shingles", *BITS)
    families = components(_connected(postings, block, lambda cells: cells.mapInArrow(
        search_blocks(percent), EDGES)))
    # A node with several texts takes part with each of them.
    members = stored(families.select("node", F.col("component").alias("group"))
                     .join(classes.select("node", "text_hash"), "node"), "members")

    def compare(cells: DataFrame) -> DataFrame:
        return cells.mapInArrow(verify(width, percent), EDGES)

    def with_sets(dealt: DataFrame) -> DataFrame:
        texts = (rows.join(dealt.hint("merge"), ["node", "text_hash"])
                 .dropDuplicates(["node", "text_hash", "cell"]))
        return texts.select(*DEALT, "text").mapInArrow(
            shingles_of(width), "cell long, large long, rank int, node long, shingles binary")

    found = components(_connected(members, cell, compare, with_sets))

    labels = (classes.join(found, "node", "left")
              .select("set_a", "set_b", "n_shingles",
                      F.coalesce("component", "node").alias("component")))
    return (described.select("node", "text_hash", "n_shingles", "set_a", "set_b")
            .join(labels, ["set_a", "set_b", "n_shingles"], "left")
            .select("node", "text_hash", "n_shingles",
                    F.coalesce("component", "node").alias("component")))


def link(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``docs``.

    ``options`` are those of ``_link``: n-gram width, similarity in percent, and the
    sizes of cells and blocks.
    """
    def real(node: str) -> F.Column:
        return F.when(F.col(node) < NO_ID, F.col(node))

    linked = _link(_rows(docs, doc_id, text), **options)
    return linked.select(real("node").alias("doc_id"), "n_shingles",
                         real("component").alias("component_id"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
                ) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Different texts under one id are documents of their own; all but one count as without id.
    """
    rows = _one_text_a_node(_rows(docs, doc_id, text))
    first = (_link(rows, **options).where("node = component")
             .groupBy("node").agg(F.min("text_hash").alias("text_hash")))
    return (rows.select("node", "text_hash", "document")
            .join(first, ["node", "text_hash"], "left_semi")
            .dropDuplicates(["node", "text_hash"]).select("document.*"))


def _connected(rows: DataFrame, size: int, search: Callable[[DataFrame], DataFrame],
               load: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DataFrame:
    """Edges (a, b) that connect the matching rows of each group, for rows (group, node, ...).

    ``search`` finds the edges within cells of about ``size`` rows, and ``load`` gives dealt
    rows what it compares.
    """
    def searched(dealt: DataFrame) -> DataFrame:
        return search(load(dealt).repartition("cell").sortWithinPartitions("cell"))

    rows = rows.withColumn("rank", F.hash("node"))
    large = stored(rows.groupBy("group").agg(F.count(F.lit(1)).alias("rows"))
                   .where(F.col("rows") > size)
                   .select("group", F.ceil(F.col("rows") / size).cast("int").alias("slices")),
                   "large-groups")
    none = F.lit(None).cast("long")
    if large.isEmpty():
        return searched(rows.withColumns({"cell": F.col("group"), "large": none})).select("a", "b")

    def own(slices: str) -> F.Column:
        return F.pmod(F.xxhash64("node"), F.col(slices)).cast("int")

    def every(slices: str) -> F.Column:
        return F.sequence(F.lit(0), F.col(slices) - 1)

    low = F.col("rank") < -(1 << 31) + (REPRESENTATIVES << 32) / size / F.col("slices")
    dealt = (rows.join(large, "group", "left")
             .withColumn("slice", F.explode(F.when(F.col("slices").isNull(), F.array(F.lit(0)))
                                            .when(low, every("slices"))
                                            .otherwise(F.array(own("slices")))))
             .withColumns({"large": F.when(F.col("slices").isNotNull(), F.col("group")),
                           "cell": F.when(F.col("slices").isNull(), F.col("group"))
                           .otherwise(F.xxhash64("group", "slice"))}).drop("slices", "slice"))
    first = stored(searched(dealt).distinct(), "edges")

    # What hangs on the root that most rows of a large group share needs no more comparing.
    roots = first.where("large is not null").groupBy("large", "a").count()
    main = stored(roots.groupBy("large").agg(F.max_by("a", F.struct("count", "a")).alias("a")),
                  "main-roots")
    joined = (first.join(main, ["large", "a"]).select(F.col("large").alias("group"),
                                                      F.col("b").alias("node"))
              .union(main.select("large", "a")))
    members = rows.join(large, "group")
    # A node that is in a group more than once may match others with each of its sets.
    single = members.groupBy("group", "node").count().where("count = 1")
    joined = joined.join(single, ["group", "node"], "left_semi")
    rest = stored(members.join(joined, ["group", "node"], "left_anti"), "rest")
    parts = stored(rest.groupBy("group")
                   .agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts")), "rest-parts")
    if parts.isEmpty():
        return first.select("a", "b")
    pairs = (rest.join(parts, "group").withColumn("part", own("parts"))
             .withColumn("slice", F.explode(every("slices")))
             .unionByName(members.join(parts, "group").withColumn("slice", own("slices"))
                          .withColumn("part", F.explode(every("parts")))))
    second = searched(pairs.withColumns({"large": none, "cell": F.xxhash64("group", "part", "slice")})
                      .drop("slices", "parts", "slice", "part"))
    return first.union(second).select("a", "b")
