"""Removal of repeated strings against a plain search over all positions."""

import random
from collections import Counter

from harvestcast.llm.repeats import without_repeats


def plain(texts, length):
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if windows[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_matches_plain_search(spark):
    rng = random.Random(9)
    letters = "abcdé \n"

    def text(n):
        return "".join(rng.choices(letters, k=n))

    passages = [text(n) for n in (19, 20, 21, 40, 90)]
    texts = [None, "", "short", "x" * 19, "x" * 20, "y" * 21, "ab" * 60]
    for _ in range(150):
        parts = [text(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(12)
            parts += [passage[cut:], text(rng.randrange(50))]
        texts.append("".join(parts))
    for k in range(20):  # near copies: one letter changed
        copy = [*texts[10 + k]]
        if copy:
            copy[rng.randrange(len(copy))] = "Z"
        texts += ["".join(copy), texts[40 + k]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    rows = without_repeats(docs, length=20).orderBy("doc_id").collect()
    expected = plain([(t or "").encode() for t in texts], 20)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected
    assert sum(e[1] for e in expected) > 1000


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
