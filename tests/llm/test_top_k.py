"""Exact search against sorting all integer scores."""

import math
import random

import pytest

from ledgerlake.llm import top_k


def brute_force(rows, queries, k, scale=1024):
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows if usable(v)}
    out = []
    for q in queries:
        if q in whole:
            scores = [
                (-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])
            ]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [10**9, 200])
def test_lists_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(top_k, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(top_k, "TILE_VECTORS", 64)
    monkeypatch.setattr(top_k, "TILE_QUERIES", 3)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(4)]) for i in range(600)]
    rows += [(i, [1e-9, -1e-9, 0.0, -0.3]) for i in range(600, 640)]  # many ties
    rows += [(700, None), (701, []), (702, [1.0, None, 0.0, 0.0]), (703, [math.nan] * 4), (704, [math.inf, 0.0, 0.0, 0.0]), (705, [0.5, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    queries = df.where("vec_id % 50 = 0 OR vec_id > 700")
    got = sorted(map(tuple, top_k.exact_top_k(df, queries, k=7).collect()))
    assert got == brute_force(rows, [r.vec_id for r in queries.collect()], 7)


def test_huge_components_and_few_rows(spark):
    rows = [(1, [1e5, 3e5]), (2, [2e5, 1.0]), (3, [1e7, 7.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k.exact_top_k(df, df).collect())) == brute_force(rows, [1, 2, 3], 10)
    assert top_k.exact_top_k(df.limit(0), df).count() == 0
    assert top_k.exact_top_k(df, df.limit(0)).count() == 0
