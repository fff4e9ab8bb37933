"""Whiten embeddings: centred, uncorrelated components of unit variance.

Rows are packed into the blocks of distributed matrices. The product of the centred
matrix with itself gives the scatter, whose eigenvectors are found locally (its size is
the length of a vector), and a second product projects every row.

Entries are first rounded down to a fixed-point grid, so that sums over any number of
rows are exact and don't depend on how Spark deals them out. Means and covariances count
each distinct vector once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelterflow.session import stored

ROWS = 4096
#: Bytes of blocks that one task of the scatter holds.
TASK_BYTES = 64 << 20
COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
#: Larger scaled entries count as this one; grid entries stay exact as doubles.
LIMIT = float(1 << 50)
#: A smaller share of the largest variance is rounding.
NO_VARIANCE = 1e-12

PLACED = (StructType().add("at", StructType().add("row", "long").add("col", "long"))
          .add("block", MatrixUDT()))


def is_finite(vector: str) -> F.Column:
    """Whether a vector has entries and all are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c)
                                           & (F.abs(c.cast("double")) < float("inf")))


def on_grid(vector: str) -> F.Column:
    """The entries in units of 1 / ``SCALE``, rounded down and moved up by ``OFFSET``."""
    def entry(c: F.Column) -> F.Column:
        scaled = F.greatest(F.least(SCALE * c.cast("double"), F.lit(LIMIT)), F.lit(-LIMIT))
        return F.floor(scaled).cast("long") + OFFSET
    return F.transform(vector, entry)


@dataclass
class Centre:
    """The sums of ``n`` vectors."""

    n: int
    sums: list[int]

    def less_mean(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sums of (n * x - sums) squared, exactly; null beyond the range of a long."""
        fits = self.n ** 2 * (self.less_mean(x) ** 2).sum(axis=1) < 2.0 ** 63 - 2.0 ** 40
        wrapped = np.array([s & (1 << 64) - 1 for s in self.sums], np.uint64)
        apart = x.astype(np.uint64) * np.uint64(self.n) - wrapped
        return pa.array((apart * apart).sum(axis=1).view(np.int64), mask=~fits)


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pack(centre: Centre) -> Callable:
    """Rows (id, x) to blocks of up to ``ROWS``, numbered within each partition."""
    def block(table: pa.Table, number: int) -> pa.RecordBatch:
        ids, x = (table.column(name).combine_chunks() for name in ("id", "x"))
        entries = x.flatten()
        values = entries.to_numpy().reshape(len(ids), -1)
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
             *map(_list, (ids, centre.deviations(values), entries))],
            ["part", "number", "ids", "deviations", "entries"])

    def packing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, n_held = 0, [], 0
        for batch in batches:
            held.append(batch)
            n_held += batch.num_rows
            if n_held >= ROWS:
                table = pa.Table.from_batches(held)
                for start in range(0, n_held - ROWS + 1, ROWS):
                    yield block(table.slice(start, ROWS), number)
                    number += 1
                held, n_held = table.slice(n_held - n_held % ROWS).to_batches(), n_held % ROWS
        if n_held:
            yield block(pa.Table.from_batches(held), number)
    return packing


def as_block(row: int, col: int, values: np.ndarray) -> pa.RecordBatch:
    """A dense matrix and its place in the grid of blocks."""
    at = pa.StructArray.from_arrays([pa.array([row], pa.int64()), pa.array([col], pa.int64())],
                                    ["row", "col"])
    none = pa.array([None], pa.list_(pa.int32()))
    matrix = pa.StructArray.from_arrays(
        [pa.array([1], pa.int8()), pa.array([values.shape[0]], pa.int32()),
         pa.array([values.shape[1]], pa.int32()), none, none,
         _list(pa.array(values.ravel(), pa.float64())), pa.array([True])],
        ["type", "numRows", "numCols", "colPtrs", "rowIndices", "values", "isTransposed"])
    return pa.RecordBatch.from_arrays([at, matrix], ["at", "block"])


def dense(matrices: pa.Array) -> Iterator[np.ndarray]:
    """The matrices of a column of blocks."""
    shapes = zip(*(matrices.field(f).to_pylist() for f in ("numRows", "numCols", "isTransposed")))
    for (n_rows, n_cols, by_row), values in zip(shapes, matrices.field("values")):
        flat = values.values.to_numpy()
        yield flat.reshape(n_rows, n_cols) if by_row else flat.reshape(n_cols, n_rows).T


class Blocks:
    """A tall matrix of centred rows, written as packed blocks.

    Spark deals out a product by the rows and columns of its grid of blocks. For the
    projection the blocks are therefore laid out as a square, with the whitening matrix
    once for each of its columns: a single column of blocks would go to few tasks.
    """

    def __init__(self, rows: DataFrame, centre: Centre):
        id_type = rows.schema["id"].dataType.simpleString()
        self.centre, self.width = centre, len(centre.sums)
        self.packed = stored(rows.select("id", "x").mapInArrow(
            pack(centre), f"part int, number int, ids array<{id_type}>, deviations array<long>, "
            "entries array<long>"), "blocks")
        last = self.packed.agg(F.max("part"), F.max("number")).first()
        self.parts, self.count = last[0] + 1, (last[0] + 1) * (last[1] + 1)
        self.side = int(np.ceil(np.sqrt(self.count)))
        self.place = F.col("number") * self.parts + F.col("part")

    def centred(self, columns: int) -> DataFrame:
        """The blocks dealt out over a grid with so many columns."""
        less_mean, width = self.centre.less_mean, self.width

        def centring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for place, entries in zip(batch.column("place").to_pylist(),
                                          batch.column("entries")):
                    values = entries.values.to_numpy().reshape(-1, width)
                    yield as_block(place // columns, place % columns, less_mean(values))
        return self.packed.select(self.place.alias("place"), "entries").mapInArrow(centring, PLACED)

    def scatter(self, blocks: DataFrame, width: int) -> np.ndarray:
        """The product of one column of blocks with itself.

        The middle dimension is split, so that no task gets all blocks.
        """
        tall = callMLlibFunc("createBlockMatrix", blocks, ROWS, width, self.count * ROWS, width)
        splits = max(-(-self.count * ROWS * width * 8 // TASK_BYTES), min(self.count, 8))
        product = tall.transpose().multiply(tall, splits)
        return callMLlibFunc("getMatrixBlocks", product).first()[1].toArray()

    def times(self, right: np.ndarray) -> DataFrame:
        """(place, projected): each block of centred rows times a small matrix."""
        (width, n), side = right.shape, self.side

        def diagonal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in batch.column(0).to_pylist():
                    yield as_block(k, k, right)

        repeated = self.packed.sparkSession.range(side).mapInArrow(diagonal, PLACED)
        square = callMLlibFunc("createBlockMatrix", self.centred(side), ROWS, width, side * ROWS,
                               side * width)
        product = square.multiply(callMLlibFunc("createBlockMatrix", repeated, width, n,
                                                side * width, side * n))
        return (callMLlibFunc("getMatrixBlocks", product).toDF("at", "projected")
                .select((F.col("at._1") * side + F.col("at._2")).alias("place"), "projected"))


def whiten(rows: DataFrame, vector_id: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``whitened`` is the vector's value on it.

    Components are numbered from 1 by falling variance, and ``explained`` is their share of
    it. ``n`` counts distinct vectors; ``deviation`` is n squared times the squared distance
    from the mean, exact (null where a long can't hold it). ``identity_error`` is how far the
    covariance of all whitened components is from the identity.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those of another length than most have. Repeated rows and ids all get their rows. A
    component without variance has null as its whitened value.
    """
    id_type = rows.schema[vector_id].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    kept = stored(rows.where(is_finite(vector))
                  .select(F.col(vector_id).alias("id"), on_grid(vector).alias("x")), "vectors")
    most = kept.groupBy(F.size("x").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    if most is None:
        return rows.sparkSession.createDataFrame([], schema)
    kept = kept.where(F.size("x") == most.length)
    fit = stored(kept.select(F.lit(None).cast("long").alias("id"), "x").distinct(), "distinct")
    sums = (fit.select(F.posexplode("x")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).orderBy("pos").collect())
    centre = Centre(fit.count(), [int(s.total) for s in sums])

    fitted = Blocks(fit, centre)
    values, vectors = np.linalg.eigh(fitted.scatter(fitted.centred(1), most.length) / centre.n)
    values, vectors = values[::-1], vectors[:, ::-1]
    n = min(components, most.length)
    varied = values[:n] > max(NO_VARIANCE * values[0], 0)
    whitening = vectors[:, :n] * np.where(varied, 1 / np.sqrt(np.where(varied, values[:n], 1)), 0)
    explained = values[:n] / values.sum() if values[0] > 0 else np.zeros(n)
    tall = fitted.times(whitening).select(
        F.struct(F.col("place").cast("long").alias("row"), F.lit(0).cast("long").alias("col"))
        .alias("at"),
        F.col("projected").alias("block"))
    error = float(abs(fitted.scatter(tall, n) / centre.n - np.diag(varied)).max())

    names = [column.split()[0] for column in schema.split(", ")]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, projected in zip(batch.column("ids"), batch.column("deviations"),
                                                  dense(batch.column("projected"))):
                size = len(projected)
                each = pa.array(np.repeat(np.arange(size), n))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(each), pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), size)),
                     pa.array(np.full(size * n, centre.n)), deviations.values.take(each),
                     pa.array(projected.ravel(), mask=np.tile(~varied, size)),
                     pa.array(np.tile(explained, size)), pa.array(np.full(size * n, error))],
                    names)

    every = Blocks(kept, centre)
    return (every.packed.select(every.place.alias("place"), "ids", "deviations")
            .join(every.times(whitening), "place").drop("place").mapInArrow(unpack, schema))
