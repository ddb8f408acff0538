"""Approximate search: true distances always, and nearly all true neighbours, against brute force."""

import math

import numpy as np
import pytest

from driftwatch.llm import vector_tree as vt


def brute_force(rows, every, k):
    """The k nearest rows of each query row, its own row left out, as (distance, id)."""
    x, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    for at in np.flatnonzero(ids % every == 0):
        distance = np.sqrt(((x - x[at]) ** 2).sum(axis=1))
        yield int(ids[at]), sorted((d, int(i)) for j, (d, i) in enumerate(zip(distance, ids, strict=True)) if j != at)[:k]


@pytest.fixture
def small_parts(monkeypatch):
    for name, value in {"SAMPLE": 500, "ROWS_IN_LEAF": 20, "VECTORS_IN_BUCKET": 30, "QUERIES_IN_PART": 7, "CALIBRATION": 60}.items():
        monkeypatch.setattr(vt, name, value)


def search(spark, rows, every, k):
    data = vt.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, key string, leaf int").repartition(3))
    return vt.tree_neighbors(data.filter(f"id % {every} = 0"), data, k).orderBy("query_id", "rank").collect()


def test_recall_and_distances(spark, small_parts):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 8)) * 3
    x = (centres[draw.integers(12, size=2000)] + draw.normal(size=(2000, 8))).astype(np.float32)
    x[500:900] = x[7]  # one vector holds a fifth of all rows
    rows = [(i, v.tolist(), "k", 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [1.0, None], [math.nan] * 8, [math.inf] * 8]
    got = search(spark, rows + [(10 * i, v, "k", 0) for i, v in enumerate(odd)], 10, 5)
    want = dict(brute_force([(i, v) for i, v, *_ in rows], 10, 5))
    found, hits = {}, 0
    for r in got:
        assert r.score == pytest.approx(np.sqrt(((x[r.query_id].astype(float) - x[r.vec_id]) ** 2).sum()), abs=0, rel=1e-14)
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    assert found.keys() == want.keys()
    for q, near in found.items():
        assert near == sorted(near) and len(near) == 5 and q not in [i for _, i in near]
        hits += len({i for _, i in near} & {i for _, i in want[q]})
    assert hits >= 0.9 * 5 * len(want)
    assert [i for _, i in found[510]] == [7, 500, 501, 502, 503]


def test_small_tables(spark, small_parts):
    """Repeated ids are vectors of their own; short tables give all there is."""
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (0, [3.0]), (5, [1.0, 2.5]), (None, [1.0, 1.0])]
    got = search(spark, [(i, v, "k", 0) for i, v in rows], 10, 10)
    want = [n for _, near in brute_force([(0, (1, 2)), (0, (1, 2)), (0, (3, 0)), (5, (1, 2.5))], 10, 10) for n in near]
    assert sorted((r.score, r.vec_id) for r in got) == sorted(want)
    assert search(spark, [(10, [1.0], "k", 0)], 10, 3) == search(spark, [(None, None, None, None)], 10, 3) == []
