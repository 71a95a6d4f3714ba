"""Exact vector search against all inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopanel.llm import topk


def expected(rows: list[tuple], every: int, k: int) -> set[tuple]:
    usable = {i: np.floor(64 * np.array(v, dtype=float)) for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in usable if i % every == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items()
                        if i != q and len(v) == len(usable[q]))
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize(("n", "k"), [(300, 5), (300, 20), (6, 20), (0, 3)])
def test_every_query_gets_its_best(spark, n, k):
    rng = np.random.default_rng(n)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(n)]
    rows += [(1000 + i, rows[0][1]) for i in range(10) if n]
    rows += [(2000, None), (2001, [1.0] * 7 + [None]), (2002, [float("nan")] * 8), (2003, []),
             (2004, [float("inf")] * 8), (None, [1.0] * 8), (2005, [1.0, 2.0]), (2010, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>") \
        .withColumn("score", F.lit("clash"))
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    got = topk.top_k(df, F.col("vec_id") % 10 == 0, k).collect()
    assert {tuple(r) for r in got} == expected(rows, 10, k)


def test_bounds_carry_over_between_blocks(spark, monkeypatch):
    """Many small blocks, of which each task reads several in a row."""
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 20)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=8))]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(100)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {tuple(r) for r in topk.top_k(df, F.col("vec_id") % 10 == 0, 6).collect()} \
        == expected(rows, 10, 6)


def best_rows(scores, k):
    order = [sorted(range(len(s)), key=lambda i, s=s: (-s[i], i))[:k] for s in scores]
    return [(rows, [s[i] for i in rows]) for rows, s in zip(order, scores, strict=True)]


@pytest.mark.parametrize("size", [3, 1000, 1 << 40])
def test_bounds_lose_nothing(size):
    rng = np.random.default_rng(1)
    x = rng.integers(-size, size, (500, 6))
    x[:20] *= 5
    q = rng.integers(-size, size, (40, 6))
    scores = q.astype(object) @ x.T.astype(object)
    found, _ = topk.top_in_block(q, x, 7)
    assert [(r.tolist(), s.tolist()) for r, s in found] == best_rows(scores, 7)
    # A bar at the third best score keeps the three best, and what ties with them.
    bars = np.array([s[2] for _, s in best_rows(scores, 3)], dtype=float)
    for (rows, _), (best, _) in zip(topk.top_in_block(q, x, 7, bars)[0], best_rows(scores, 3),
                                    strict=True):
        assert rows.tolist()[:3] == best


def test_most_queries_stop_early():
    """Vectors with a few large components, and vectors without any."""
    rng = np.random.default_rng(2)
    x = np.floor(8 * rng.normal(size=(4000, 64))).astype(int)
    steep = x * np.where(np.arange(64) < 8, 10, 1)
    for vectors in (x, steep):
        found, early = topk.top_in_block(vectors[:100], vectors, 20)
        assert early.mean() > 0.9
        assert [(r.tolist(), s.tolist()) for r, s in found] \
            == best_rows(vectors[:100] @ vectors.T, 20)
