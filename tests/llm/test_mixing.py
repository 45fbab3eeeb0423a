"""Source targets and the words taken from each document."""

import pytest

from harvestcast.llm.mixing import mixed, shared_targets


def test_targets_reshare_what_full_sources_leave():
    # 150 % of 300 words by 5:2:1; the first source is full at 40, the rest is shared 2:1
    assert shared_targets([20, 140, 140], [5, 2, 1], 450, 2) == pytest.approx([40, 410 * 2 / 3, 410 / 3])
    assert shared_targets([0, 0], [5, 2], 0, 2) == [0, 0]


def test_budgets_are_met_to_the_word(spark):
    rows = [(i, " ".join(["w"] * (i % 17)), f"s{i % 3}" if i % 7 else None, "x") for i in range(400)]
    rows += [(1000, None, "s0", "x"), (1001, "a\u00a0b\x0bc", "s1", "x"), (1002, "w " * 20_000, "s2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    out = mixed(docs).collect()
    size = {i: len((t or "").encode().split()) for i, t, _, _ in rows}
    source = {i: s for i, _, s, _ in rows}
    assert {r.doc_id: r["size"] for r in out} == size
    names = ["s0", "s1", "s2", None]
    totals = [sum(n for i, n in size.items() if source[i] == s) for s in names]
    targets = shared_targets(totals, [5, 2, 1, 5], 1.5 * sum(totals), 2)
    for s, total, target in zip(names, totals, targets):
        own = [r for r in out if source[r.doc_id] == s]
        assert {(r.source_size, r.target) for r in own} == {(total, target)}
        assert sum(r.taken for r in own) == int(target)
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
    assert sorted(out) == sorted(mixed(docs.repartition(5)).collect())


def test_empty_table_and_wordless_source(spark):
    docs = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert mixed(docs.limit(0)).count() == 0
    assert {(r.doc_id, r["size"], r.taken) for r in mixed(docs).collect()} == {(1, 0, 0), (2, 0, 0)}
