"""Fingerprints and groups against a plain comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from harvestcast.llm import simhash


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(marks, most):
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in marks:
        for j in marks:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= most:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in marks}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "ÄÖ ÄÖ x", 6: "word " * 5000}
    for base in range(12):
        words = rng.choices(vocabulary, k=300)
        for copy in range(6):
            own = [*words]
            for _ in range(copy):
                own[rng.randrange(300)] = "changed"
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fp string")
    marks = {i: plain_fingerprint(t, 4) for i, t in texts.items()}
    expected = smallest_reachable(marks, 4)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{m:016x}" for i, m in marks.items()}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(expected) - 20


def test_links_connect_a_dense_ball(spark, monkeypatch):
    """Thousands of fingerprints a few bits around one centre, in parts too large to hold at once."""
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    near = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(1500)}
    marks = {i: f for i, f in enumerate(sorted(near | {rng.getrandbits(64) for _ in range(300)}))}
    fps = np.array([*marks.values()], np.uint64)
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", 50_000)
    root = np.arange(len(fps))
    for a, b in simhash._collisions(fps, np.full(len(fps), 2), 64, {}):
        ok = np.bitwise_count(fps[a] ^ fps[b]) <= 4
        assert ok.all()
        root = simhash._roots(len(fps), np.concatenate([np.arange(len(fps)), a]), np.concatenate([root, b]))
    assert dict(enumerate(root.tolist())) == smallest_reachable(marks, 4)


def test_empty_table_and_odd_distance(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_bits=3)
