"""Score text quality with logistic regression on hashed word n-grams.

A text is read as tokens: runs of letters and digits, and runs of other signs. A
token that equals one of the two before it is replaced by a sign for "again". Single tokens
and pairs are hashed into a fixed number of weights; a score is a sparse dot product
of their counts, scaled by the root of their number.

The weights are fitted by follow-the-regularised-leader (FTRL-Proximal) updates on
at most ``sample`` labelled documents, drawn by a hash of their ids, in one task. All
documents are then scored where they lie.

Documents with contradicting labels, null labels or no id are not learned from. Null
and empty texts have no n-grams and get the score of the intercept. Without labels
of both kinds every score is the share of label 1, or 0.5 if there is none at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelterflow.llm.words import (ALPHANUMERIC, NOT_SPACE, find_runs, hash_spans, mix,
                                   text_batches, text_bytes)

SIZE = 1 << 18
SAMPLE = 8000

WORD = ALPHANUMERIC.copy()
WORD[65:91] = True


def features(column: pa.Array, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each n-gram of the texts belongs to, and each text's bounds."""
    data, offsets = text_bytes(column)
    own = data[:offsets[-1]]
    kinds = [find_runs(WORD[own], offsets), find_runs(NOT_SPACE[own] & ~WORD[own], offsets)]
    starts = np.concatenate([s for s, _ in kinds])
    lengths = np.concatenate([n for _, n in kinds])
    order = np.argsort(starts, kind="stable")
    starts, lengths = starts[order], lengths[order]
    hashes = hash_spans(data, starts, lengths)
    bounds = np.searchsorted(starts, offsets)
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    first = place == 0
    tokens = hashes.copy()
    for back in (2, 1):
        again = (hashes[back:] == hashes[:-back]) & (place[back:] >= back)
        tokens[back:][again] = np.uint64(back)
    before = np.zeros_like(tokens)
    before[1:] = tokens[:-1]
    before[first] = 0
    both = np.empty(2 * len(tokens), np.uint64)
    both[0::2], both[1::2] = mix(tokens), mix(mix(before) + tokens)
    return (both % np.uint64(size)).astype(np.int32), 2 * bounds


def fit(texts: list[np.ndarray], labels: np.ndarray, size: int = SIZE, epochs: int = 4,
        alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights, the intercept last."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    share = labels.mean() if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        out = np.zeros(size + 1, np.float32)
        out[-1] = np.log((share + 1e-6) / (1 - share + 1e-6))
        return out
    rows = []
    for found in texts:
        at, counts = np.unique(found, return_counts=True)
        rows.append((np.append(at, size), np.append(counts / max(len(found), 1) ** 0.5, 1.0)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, values = rows[k]
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - labels[k]
            slope = error * values
            square = slope * slope
            z[at] += slope - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / alpha * now
            n[at] += square
    return weights(slice(None)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality", sample: int = SAMPLE, size: int = SIZE) -> np.ndarray:
    """Weights learned from at most ``sample`` documents that have a label."""
    agreed = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .groupBy(doc_id).agg(F.min(label).alias("label"), F.max(label).alias("other"))
              .where("label = other").orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
              .select(F.col(doc_id).alias("labelled"), F.col("label").cast("int").alias("label")))

    def fitting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in text_batches(batches, "text"):
            found, bounds = features(batch.column("text"), size)
            texts += np.split(found, bounds[1:-1])
            marks += batch.column("label").to_pylist()
        weights = fit(texts, np.array(marks, np.float64), size)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    # At most ``sample`` rows of two numbers are broadcast, and as many texts meet in one task.
    drawn = (docs.join(F.broadcast(agreed), docs[doc_id] == agreed.labelled)
             .select("label", F.col(text).alias("text")))
    found = drawn.repartition(1).mapInArrow(fitting, "weights binary").collect()
    if not found:
        return fit([], np.zeros(0), size)
    return np.frombuffer(found[0].weights, np.float32)


def score(docs: DataFrame, weights: np.ndarray, columns: list[str] | None = None,
          text: str = "text") -> DataFrame:
    """(document, score): the probability of label 1. ``document`` holds the named columns."""
    columns = docs.columns if columns is None else columns
    schema = T.StructType([T.StructField("document", T.StructType([docs.schema[c]
                                                                   for c in columns])),
                           T.StructField("score", T.DoubleType())])

    def scoring(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            found, bounds = features(batch.column("text"), len(weights) - 1)
            total = np.append(0.0, np.cumsum(weights[found], dtype=np.float64))
            counts = np.maximum(np.diff(bounds), 1)
            logit = np.diff(total[bounds]) / np.sqrt(counts) + weights[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))],
                schema.names)

    return (docs.select(F.struct(*columns).alias("document"), F.col(text).alias("text"))
            .mapInArrow(scoring, schema))
