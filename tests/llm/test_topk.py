"""Top-k search against a full matrix product."""

import math
import random

import numpy as np

from harvestcast.llm import topk


def expected(rows, every, k):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, v in usable:
        if q % every == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_matches_full_search_with_ties_and_unusable_rows(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(700)]
    rows += [(i, [0.25] * 8) for i in range(700, 1100)]
    rows += [(1100, None), (1101, [None] + [0.1] * 7), (1120, [math.nan] * 8), (1121, [math.inf] * 8), (1140, [0.5] * 3)]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    monkeypatch.setattr(topk, "SHARD_ROWS", 200)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    found = {}
    for r in topk.top_k(docs).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert found == expected(rows, 20, 20)


def test_few_candidates_and_empty_table(spark):
    docs = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.score) for r in topk.top_k(docs).orderBy("rank").collect()] == [(1, 64 * 128), (2, -64 * 64)]
    assert topk.top_k(docs.limit(0)).count() == 0


def test_search_skips_far_balls():
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.normal(0, 1, (2000, 4)) + c for c in ((50, 0, 0, 0), (-50, 0, 0, 0))])
    tree = topk.BallTree(points, np.arange(4000))
    best = topk.Best(np.array([-1]), np.array([[1.0, 0, 0, 0]]), 5)
    taken = []
    take = best._take
    best._take = lambda active, own, ids: (taken.append(len(ids)), take(active, own, ids))
    best.search(tree)
    assert best.ids[0].tolist() == np.argsort(-points[:, 0])[:5].tolist()
    assert sum(taken) < 2000
