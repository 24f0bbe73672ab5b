"""Exact search against a full comparison."""

import numpy as np
import pytest

from stillwater.llm import vector_search


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(vector_search, "ANNULUS", 40)
        monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (6, 8))
    rows = [(i, [float(v) for v in centres[i % 6] + rng.normal(0, 0.2, 8)], i) for i in range(600)]
    rows += [(1000 + i, [0.5] * 8, 0) for i in range(60)]  # ties
    rows += [(2000, None, 0), (2020, [None] * 8, 0), (2040, [float("nan")] * 8, 0), (2060, [float("inf")] * 8, 0)]
    rows += [(2080, [], 0), (2100, [3.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in vector_search.nearest_of_every(df).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    good = {}
    for i, x, _ in rows:
        if x is not None and all(v is not None and np.isfinite(v) for v in x):
            good[i] = np.pad(np.floor(np.float32(x).astype(float) * 64), (0, 8 - len(x))).astype(int)
    want = {}
    for q in good:
        if q % 20 == 0:
            scores = sorted((-int(good[q] @ x), i) for i, x in good.items() if i != q)[:20]
            want[q] = [(i, -s) for s, i in scores]
    assert got == want


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest_of_every(df).collect()] == [(0, 1, 1, 8192)]
    assert vector_search.nearest_of_every(df.limit(0)).count() == 0


@pytest.mark.parametrize("annulus", [vector_search.ANNULUS, 40])
def test_repeated_rows_push_no_neighbour_out(spark, monkeypatch, annulus):
    monkeypatch.setattr(vector_search, "ANNULUS", annulus)
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in rng.normal(0, 1, 4)]) for i in range(200)]
    result = lambda data: sorted(map(tuple, vector_search.nearest_of_every(spark.createDataFrame(data, schema)).collect()))
    schema = "vec_id long, embedding array<double>"
    want = result(rows)
    assert len(want) == 10 * 20
    assert result(rows + rows[::20] * 30 + rows[::3]) == want


def test_an_id_with_several_vectors_counts_by_its_best_pair(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 0.0]), (1, [0.0, 5.0]), (2, [4.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in vector_search.nearest_of_every(df, k=2).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 5 * 64**2), (0, 2, 2, 4 * 64**2)]
