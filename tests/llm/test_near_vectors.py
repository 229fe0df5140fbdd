"""Tiled cosine links against a comparison of all pairs in double precision."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from footfall.llm.near_vectors import Tile, close_pairs, cosine_components


def brute_force(rows, threshold):
    """Links and component of each id."""
    usable = [(i, np.array(v, float)) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, parent = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(usable):
        for j, b in usable[:k]:
            if i != j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i] += 1
                links[j] += 1
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return {i: (links[i], top(i), top(i) == i) for i, _ in rows}


def result(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("tile", [4096, 50])
def test_links_equal_all_pairs(spark, small_dir, monkeypatch, tile):
    monkeypatch.setattr("footfall.llm.near_vectors.TILE", tile)
    monkeypatch.setattr("footfall.llm.near_vectors.STRIP", 33)
    df = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet"))
    rng = np.random.default_rng(3)
    rows = [(r.vec_id, list(r.embedding)) for r in df.collect()]
    for k in range(150):
        near = np.array(rows[k % 20][1]) + rng.normal(0, 0.055, 64)
        rows.append((10_000 + k, [float(x) for x in np.float32(near)]))
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    want = brute_force(rows, 0.9)
    assert result(cosine_components(made, 0.9)) == want
    assert len({c for _, c, _ in want.values()}) < len(want)


def tile(vectors):
    return Tile(np.arange(len(vectors)).tobytes(), vectors.astype(np.float64).tobytes())


@pytest.mark.parametrize("threshold", [-0.5, 0.0, 0.3, 0.9])
def test_close_pairs_equal_double_precision(threshold):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(700, 24)) * rng.uniform(1e-6, 1e6, (700, 1))
    vectors[::3] = vectors[0] + vectors[0] * rng.normal(0, 0.3, vectors[::3].shape)  # a large group of near copies
    a, b = tile(vectors[:350]), tile(vectors[350:])
    left, right = close_pairs(a, b, slice(100, 350), threshold)
    want = np.nonzero(np.einsum("ik,jk->ij", a.unit[100:], b.unit) >= threshold)
    assert len(left) and (left == want[0]).all() and (right == want[1]).all()


def test_comparing_far_vectors_holds_little_more_than_their_products():
    rng = np.random.default_rng(9)
    a, b = tile(rng.normal(size=(512, 64))), tile(rng.normal(size=(4096, 64)))
    tracemalloc.start()
    close_pairs(a, b, slice(0, 512), 0.9)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 512 * 4096 * 4 <= most < 2 * 512 * 4096 * 4


def test_pairs_of_tiles_are_not_shuffled(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(np.float32(rng.normal(size=(200, 64))))]
    rows += [(500 + k, rows[k][1]) for k in range(0, 200, 20)]
    monkeypatch.setattr("footfall.llm.near_vectors.TILE", 50)
    monkeypatch.setattr("footfall.llm.near_vectors.BLOCK", 64 * 4 * 150)
    compared, run = [], DataFrame.mapInArrow
    monkeypatch.setattr(DataFrame, "mapInArrow", lambda df, *how: compared.append(df) or run(df, *how))
    made = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert result(cosine_components(made, 0.9)) == brute_force(rows, 0.9)
    assert len(compared) > 1
    for df in compared:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [1.0, nan]), (6, [inf, 1.0]), (7, [1.0, 0.0]),
            (8, [1e-200, 0.0]), (9, [1e200, 1e199]), (10, [1.0, 0.0, 0.0]), (11, [-1.0, 0.0]), (7, [1.0, 0.0]),
            (None, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {"tile": F.lit("x"), "n_links": F.lit(None)})
    got = result(cosine_components(df, 0.9))
    alone = {i: (0, i, True) for i in (1, 2, 3, 4, 5, 6, 10, 11)}
    assert got == alone | {7: (4, 7, True), 8: (3, 7, False), 9: (3, 7, False)}
    assert cosine_components(df.limit(0)).collect() == []
