"""Manifest trees, proofs and folded roots against a plain rebuild of every tree."""

from hashlib import sha256

from pyspark.sql import functions as F

from harvestcast.llm.manifest import proofs, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def climb(tree, i, current):
    """Siblings from node i up, and the top digest that `current` in its place leads to."""
    siblings = []
    for nodes in tree[:-1]:
        run = nodes[i // 2 * 2:i // 2 * 2 + 2]
        siblings += [x for k, x in enumerate(run) if k != i % 2]
        run[i % 2] = current
        current, i = digest(*run), i // 2
    return siblings, current


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, folded root, verified) of (doc_id, lang, leaf, found) rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [levels([r[2] for r in groups[g]]) for g in order]
    top = levels([t[-1][0] for t in trees])
    out = []
    for g, name in enumerate(order):
        for i, (doc_id, _, leaf, found) in enumerate(groups[name]):
            low, current = climb(trees[g], i, found)
            high, current = climb(top, g, current)
            out.append((doc_id, leaf, trees[g][-1][0], top[-1][0], digest(*low, *high), current, current == top[-1][0]))
    return sorted(out, key=repr)


def checked(df):
    return sorted((tuple(r)[:7] for r in proofs(df).collect()), key=repr)


SCHEMA = "doc_id long, lang string, leaf string, found string, root int"


def test_trees_over_several_slices_groups_and_odd_rows(spark):
    rows = [(i * 37 % 10_007, "en", digest(str(i)), digest(str(i), "x" * (i % 5 == 0))) for i in range(9_001)]
    rows += [(i, lang, digest(lang or "", str(i)), digest(lang or "", str(i)))
             for lang in (None, "", "ä", "z", "=") for i in range(len(lang or "abc") * 3)]
    rows += [(7, "de", "ab" * 32, "ab" * 32)] * 3 + [(None, "de", "cd" * 32, "00" * 32), (None, "en", "ef" * 32, "ef" * 32)]
    rows += [(1, "lone", "12" * 32, "12" * 32)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = checked(df.repartition(7))
    assert got == expected(rows)
    assert 0 < sum(not r[-1] for r in got) < len(got)


def test_one_row_and_empty_table(spark):
    rows = [(5, None, "12" * 32, "34" * 32)]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    assert checked(df) == expected(rows) == [(5, "12" * 32, "12" * 32, "12" * 32, digest(), "34" * 32, False)]
    assert checked(df.limit(0)) == []


def test_row_digest_frames_each_value(spark):
    text = "ä\n" * 100_000
    df = spark.createDataFrame([(12, None, text), (1, "2", "")], "a long, b string, c string")
    got = [r[0] for r in df.select(row_digest(*map(F.col, "abc"))).collect()]
    assert got == [digest("2:12", "-", f"{3 * 100_000}:", text), digest("1:1", "1:2", "0:")]
