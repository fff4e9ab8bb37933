"""Link embeddings whose cosine similarity reaches a threshold, comparing all of them.

Vectors are scaled to length one and turned so that the leading dimensions carry most
of their squares (principal components of the whole table). Tiles of vectors are then
compared by a few leading dimensions first. What the others can add is at most the
product of the lengths left in them, so a comparison stops as soon as even that can't
reach the threshold. Pairs that get through are decided by their exact cosine.

Vectors are dealt to slices by their first coordinate, and each two slices that lie
close enough meet in one task. This work grows with the square of the number of distinct
vectors in reach of each other: no exact search of high-dimensional vectors avoids it.
Equal vectors are compared once, and no task reports more than one row per vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterflow.llm.components import components
from shelterflow.llm.signature_tree import merge
from shelterflow.llm.words import whole_groups
from shelterflow.session import stored

THRESHOLD = 0.95
#: Bytes of unit vectors in one slice; a task holds two slices.
SLICE_BYTES = 64 << 20
TILE = 1024
#: Dimensions compared in the first step; each later step doubles what has been compared.
LEADING = 16
#: Single-precision sums of unit vectors are off by far less.
SLACK = 1e-4
#: Vectors without an id get one from here up, made from the vector.
NO_ID = 1 << 62


def has_direction(vector: str) -> F.Column:
    """Whether all entries are finite numbers and one of them isn't zero."""
    return (F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c)
                     & (F.abs(c.cast("double")) < float("inf")))
            & F.exists(vector, lambda c: c != 0))


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """The vectors in double precision, filled up with zeros and scaled to length one."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    out /= abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes (columns) in falling order of the squares that the vectors have there."""
    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            unit = unit_vectors(batch.column("vector"), width)
            total += unit.T @ unit
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    totals = vectors.select("vector").mapInArrow(squares, "total binary").rdd
    total = totals.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add)
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class Turned:
    """Unit vectors, their coordinates on the axes, and the lengths left behind each step."""

    def __init__(self, unit: np.ndarray, axes: np.ndarray):
        self.unit = unit
        turned = unit @ axes
        self.steps = [min(LEADING << k, len(axes)) for k in range(len(axes).bit_length())]
        rest = np.cumsum((turned * turned)[:, ::-1], axis=1)[:, ::-1]
        rest = np.append(rest, np.zeros((len(unit), 1)), axis=1)
        self.rest = np.sqrt(rest[:, self.steps]).astype(np.float32)
        self.turned = turned.astype(np.float32)

    def take(self, rows: slice | np.ndarray) -> Turned:
        part = object.__new__(Turned)
        part.unit, part.turned, part.rest = self.unit[rows], self.turned[rows], self.rest[rows]
        part.steps = self.steps
        return part


def similar(x: Turned, y: Turned, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of two tiles whose cosine is at least the threshold."""
    start, least = x.steps[0], threshold - SLACK
    dots = x.turned[:, :start] @ y.turned[:, :start].T
    a, b = np.nonzero(dots + x.rest[:, :1] * y.rest[:, 0] >= least)
    if 8 * len(a) > dots.size:  # a dense tile is settled faster by one exact product
        return np.nonzero(x.unit @ y.unit.T >= threshold)
    dots = dots[a, b]
    for step, stop in enumerate(x.steps[1:], 1):
        dots += np.einsum("ij,ij->i", x.turned[a, start:stop], y.turned[b, start:stop])
        open_ = dots + x.rest[a, step] * y.rest[b, step] >= least
        a, b, dots, start = a[open_], b[open_], dots[open_], stop
    exact = np.einsum("ij,ij->i", x.unit[a], y.unit[b]) >= threshold
    return a[exact], b[exact]


def compare(axes: np.ndarray, threshold: float):
    """For each vector of a cell: how many others it links with, and the least node reached."""
    def pairs(sides: np.ndarray, turned: Turned) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        own, other = np.flatnonzero(sides == sides[0]), np.flatnonzero(sides != sides[0])
        second = other if len(other) else own
        for i in range(0, len(own), TILE):
            x = turned.take(own[i:i + TILE])
            for j in range(0 if len(other) else i, len(second), TILE):
                a, b = similar(x, turned.take(second[j:j + TILE]), threshold)
                a, b = own[i + a], second[j + b]
                yield (a, b) if len(other) else (a[a < b], b[a < b])

    def comparing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 1):
            cells = table.column("cell").to_numpy()
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            for start, stop in zip(starts, np.append(starts[1:], len(cells))):
                cell = table.slice(start, stop - start)
                sides = cell.column("slice").to_numpy()
                if cell.column("paired")[0].as_py() and (sides == sides[0]).all():
                    continue  # the other slice is empty
                node, members = (cell.column(c).to_numpy() for c in ("node", "members"))
                unit = unit_vectors(cell.column("vector").combine_chunks(), len(axes))
                labels, links = np.arange(len(node)), np.zeros(len(node))
                for a, b in pairs(sides, Turned(unit, axes)):
                    if len(a):
                        links += np.bincount(a, members[b], len(node))
                        links += np.bincount(b, members[a], len(node))
                        labels = merge(labels, a, b)
                found = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[found]), cell.column("mark").combine_chunks().filter(pa.array(found)),
                     pa.array(links[found].astype(np.int64)), pa.array(node[labels[found]])],
                    ["node", "mark", "links", "root"])
    return comparing


def deal(vectors: DataFrame, axes: np.ndarray, slices: int, threshold: float) -> DataFrame:
    """Each vector once for every slice near enough to hold similar ones, under a cell of the two."""
    first_axis, width = axes[:, 0], len(axes)

    def leading(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead = unit_vectors(batch.column("vector"), width) @ first_axis
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lead)],
                                             [*batch.schema.names, "lead"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    led = vectors.mapInArrow(leading, f"{fields}, lead double")
    bounds = led.select("lead").agg(F.percentile_approx(
        "lead", [k / slices for k in range(1, slices)] or [0.5], 20 * slices)).first()[0]
    bounds = np.array(bounds[:slices - 1])
    # Unit vectors of this cosine are at most so far apart, on the first axis too.
    reach = np.sqrt(2 - 2 * threshold) + SLACK
    low, high = np.append(-2, bounds), np.append(bounds, 2)
    nearest = [int(np.argmax(high >= a - reach)) for a in low]
    farthest = [int(np.flatnonzero(low <= b + reach)[-1]) for b in high]

    edges = F.array(*map(F.lit, bounds.tolist())) if slices > 1 else F.array().cast("array<double>")
    below = F.size(F.filter(edges, lambda e: e < F.col("lead")))
    up_to = F.size(F.filter(edges, lambda e: e <= F.col("lead")))
    # A value that fills several slices is spread over them.
    own = (below + F.pmod(F.col("mark"), up_to - below + 1)).cast("int")
    near = F.sequence(F.element_at(F.array(*map(F.lit, nearest)), F.col("slice") + 1),
                      F.element_at(F.array(*map(F.lit, farthest)), F.col("slice") + 1))
    return (led.withColumn("slice", own).withColumn("other", F.explode(near))
            .select((F.least("slice", "other").cast("long") * slices
                     + F.greatest("slice", "other")).alias("cell"),
                    (F.col("slice") != F.col("other")).alias("paired"), "slice", "node", "mark",
                    "members", "vector"))


def link(rows: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
         threshold: float = THRESHOLD, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row for each row of ``rows``.

    ``n_links`` counts the other rows whose cosine is at least ``threshold``, in double
    precision. ``component_id`` is the smallest id reachable by links, ``kept`` marks the row
    that has it.

    Vectors that are null, empty, zero or hold null or non-finite entries link with nothing.
    Shorter vectors count as filled up with zeros. Rows that share an id are vectors of their
    own, but form one component. A row without an id takes part; its component is null
    unless a row with an id is in it.
    """
    usable = rows.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    mark = F.xxhash64("vector")
    classes = stored(
        usable.where(has_direction("vector")).groupBy("vector")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("members"))
        .select(F.coalesce("node", F.lit(NO_ID) + F.shiftrightunsigned(mark, 2)).alias("node"),
                mark.alias("mark"), "members", "vector"), "vectors")
    count, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not count:
        return usable.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                             F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    slices = max(-(-count * width * 8 // slice_bytes),
                 min(-(-count // TILE), int(np.ceil(np.sqrt(6 * cores)))))
    axes = principal_axes(classes, width)
    partitions = min(slices * (slices + 1) // 2,
                     max(3 * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    found = stored(
        deal(classes, axes, slices, threshold).repartition(partitions, "cell")
        .sortWithinPartitions("cell", "node")
        .mapInArrow(compare(axes, threshold), "node long, mark long, links long, root long"),
        "links")

    counts = found.groupBy("node", "mark").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    labelled = (classes.join(counts, ["node", "mark"], "left").join(reached, "node", "left")
                .select("vector", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                        F.coalesce("component", "node").alias("component")))
    component = (F.when(F.col("component").isNull(), F.col("id"))
                 .when(F.col("component") < NO_ID, F.col("component")))
    return (usable.join(labelled, "vector", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
