"""Nearest neighbours against a comparison of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import nearest


def plain(ids, vectors, query, k):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosine = units @ units[np.flatnonzero(ids == query)[0]]
    ranked = sorted((-round(float(c), 12), int(i)) for c, i in zip(cosine, ids) if i != query)
    return ranked[:k]


def clusters(count, size, spread, seed=5):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(20, size))
    return centres[random.integers(0, 20, count)] + spread * random.normal(size=(count, size))


@pytest.mark.parametrize("spread", [0.1, 10.0])
def test_recall(spark, spread, monkeypatch):
    vectors, ids = clusters(6000, 32, spread), np.arange(6000)
    table = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)],
                                  "vec_id bigint, embedding array<double>, score string")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 100 == 0, sample_rows=500, block_bytes=5000).collect()
    assert len(found) == 300
    true = {(q, i) for q in range(0, 6000, 100) for _, i in plain(ids, vectors, q, 5)}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(true)
    for r in found[:50]:
        a, b = vectors[r.query_id], vectors[r.vec_id]
        assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)


@pytest.mark.parametrize("radius", [0, 3, 5, 8, 17, 40])
def test_index_finds_every_code_within_the_radius(radius):
    random = np.random.default_rng(1)
    code = random.integers(0, 1 << 16, 4, dtype=np.uint16)
    # Codes at all distances, many of them equal.
    flips = np.array([np.packbits(random.permutation(np.arange(64) < n)).view(np.uint16) for n in random.integers(0, 40, 5000)])
    codes = np.concatenate([code ^ flips, np.repeat(code[None], 3000, axis=0), random.integers(0, 1 << 16, (12000, 4), dtype=np.uint16)])
    apart = np.bitwise_count(codes ^ code).sum(axis=1)
    assert nearest.CodeIndex(codes).within(code, radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_odd_vectors_ties_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (9, [2.0, 0.0]), (4, [3.0, 0.0]), (4, [3.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0]), (1, [1e-200, 1e-200]),
            (5, None), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (10, [None, 1.0]), (11, [1.0]), (12, []), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 4), (0, 2, 9), (0, 3, 1), (0, 4, 2)]
    everything = nearest.nearest_neighbours(table, F.col("vec_id") == 0, k=50).collect()
    assert sorted(r.vec_id for r in everything) == [1, 2, 3, 4, 9]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest.nearest_neighbours(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<float>")
    assert nearest.nearest_neighbours(one, F.lit(True)).collect() == []
    assert nearest.nearest_neighbours(one, F.lit(False)).collect() == []
