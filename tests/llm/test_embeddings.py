"""Embedding links and whitening against plain numpy versions, odd vectors included."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelterflow.llm import embedding_links, whitening

WIDTH = 20


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: groups of near copies, equal ones, and rows that have no direction."""
    draw = np.random.default_rng(3)
    rows = []
    for group in range(12):
        centre = draw.normal(size=WIDTH)
        for _ in range(1 + 5 * group % 17):
            noise = draw.normal(size=WIDTH) * draw.choice([0, 0.1, 0.3])
            rows.append((len(rows), [float(np.float32(x)) for x in centre + noise]))
    odd = [None, [], [0.0] * WIDTH, [None] + [1.0] * (WIDTH - 1), [float("nan")] * WIDTH,
           [float("inf")] + [1.0] * (WIDTH - 1), [1.0, 2.0]]
    rows += [(1000 + k, v) for k, v in enumerate(odd)]
    rows += [(2000, [10 * x for x in rows[0][1]]), (3, rows[3][1]), (None, rows[5][1]), (None, None)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    """The vectors with columns whose names clash with those used and returned."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in vectors],
                                 "vec_id long, embedding array<float>, vector string, n_links int"
                                 ).repartition(3)


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize("slice_bytes", [1 << 20, 1500])
def test_links_equal_all_cosines(table, vectors, slice_bytes):
    units = np.zeros((len(vectors), WIDTH))
    for k, (_, v) in enumerate(vectors):
        if usable(v) and any(v):
            units[k, :len(v)] = np.array(v) / np.linalg.norm(v)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    same_id = np.array([[a is not None and a == b for b, _ in vectors] for a, _ in vectors])
    reach = near | same_id | np.eye(len(vectors), dtype=bool)
    for _ in range(8):
        reach = reach @ reach
    want = []
    for k, (vec_id, _) in enumerate(vectors):
        ids = [vectors[j][0] for j in np.flatnonzero(reach[k]) if vectors[j][0] is not None]
        component = min(ids, default=None)
        want.append((vec_id, int(near[k].sum()), component,
                     vec_id is not None and vec_id == component))
    got = [tuple(r) for r in embedding_links.link(table, slice_bytes=slice_bytes).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_vectors(table):
    assert embedding_links.link(table.limit(0)).count() == 0
    alone = embedding_links.link(table.where("embedding is null and vec_id is not null"))
    assert [tuple(r) for r in alone.collect()] == [(1000, 0, 1000, True)]
    assert whitening.whiten(table.limit(0)).collect() == []


def test_whitening_equals_numpy(table, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 16)
    rows = [(i, v) for i, v in vectors if usable(v) and len(v) == WIDTH]
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    got = whitening.whiten(table).collect()
    assert len(got) == 16 * len(rows) and all(r.n == n for r in got)
    assert got[0].identity_error < 1e-9
    assert {(r.vec_id, r.deviation) for r in got} == {
        (i, int(d)) for (i, _), d in zip(rows, ((n * x - sums) ** 2).sum(axis=1))}
    for k in range(16):
        component = sorted((repr(r.vec_id), abs(r.whitened)) for r in got if r.component == k + 1)
        plain = sorted((repr(i), abs(w)) for (i, _), w in zip(rows, white[:, k]))
        assert [i for i, _ in component] == [i for i, _ in plain]
        assert np.allclose([w for _, w in component], [w for _, w in plain], atol=1e-7)
        assert any(abs(r.explained - values[k] / values.sum()) < 1e-9 for r in got
                   if r.component == k + 1)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)],
                                 "vec_id long, embedding array<double>")
    rows = whitening.whiten(same).collect()
    assert len(rows) == 10
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in rows} == {
        (1, 0, None, 0.0, 0.0)}


def test_deviation_beyond_a_long_is_null(spark):
    far = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0]), (3, [1e30, 0.0])],
                                "vec_id long, embedding array<double>")
    assert {r.deviation for r in whitening.whiten(far).collect()} == {None}
