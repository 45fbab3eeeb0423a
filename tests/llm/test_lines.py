"""Line removal against a comparison of every pair of lines."""

import random

from pyspark.sql import functions as F

from harvestcast.llm import lines


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts, least):
    seen, out = [], {}
    for doc, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            own = line.strip(" \t\r")
            if len(own) < least or not any(one_edit(own, x) for x in seen):
                kept.append(line)
            if len(own) >= least:
                seen.append(own)
        out[doc] = None if text is None else "\n".join(kept)
    return out


def variants(rng, line, letters):
    i = rng.randrange(len(line))
    return rng.choice([line, line[:i] + rng.choice(letters) + line[i:], line[:i] + line[i + 1:],
                       line[:i] + rng.choice(letters) + line[i + 1:]])


def test_matches_all_pairs(spark, monkeypatch):
    rng = random.Random(11)
    letters = "abcdeé😀 "
    base = ["".join(rng.choices(letters, k=rng.randrange(18, 60))) for _ in range(40)]
    texts = {0: None, 1: "", 2: "short\nshort\n\n", 3: " \t".join(["x" * 30]) + "\r\n" + "x" * 30}
    for i in range(4, 160):
        chosen = rng.choices(base, k=3)
        texts[i] = "\n".join(variants(rng, variants(rng, x, letters), letters) for x in chosen)
    for i in range(160, 220):  # one group of lines that differ in a number
        texts[i] = f"All rights reserved, page {rng.randrange(3000)} of the yearly report"
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()],
                                 "doc_id long, text string, n_lines string, gone_by string")
    truth = expected(texts, 20)
    for paired in (32, 4):  # small groups by pairs, then nearly all groups by variants
        monkeypatch.setattr(lines, "PAIRED", paired)
        out = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
        assert {i: r.text for i, r in out.items()} == truth
        assert out[0].n_lines == 0 and out[2].n_lines == 4 and out[3].n_removed == 1 and out[3].gone_by == "y"
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_band_agrees_with_edit_distance(spark):
    rng = random.Random(6)
    pairs = []
    for _ in range(3000):
        x = "".join(rng.choices("ab", k=rng.randrange(7)))
        y = "".join(rng.choices("ab", k=len(x) + rng.randrange(2)))
        pairs.append((x, y))
    rows = spark.createDataFrame(pairs, "x string, y string").select(
        "x", "y", lines.within_one_edit(F.col("x"), F.col("y")).alias("near"))
    assert [(r.x, r.y) for r in rows.collect() if r.near != one_edit(r.x, r.y)] == []


def test_one_text_of_very_many_repeated_lines(spark):
    """Removal takes time in proportion to the lines; new lines between the repeated ones stay in order."""
    own = [f"{chr(97 + i) * 30} stands here only once" for i in range(20)]
    repeated = ["This line is found again and again", "Another sentence that keeps coming back"]
    text = "\n".join(repeated[i % 2] if i % 20_000 else own[i // 20_000] for i in range(400_000))
    docs = spark.createDataFrame([(1, text), (2, "short\n" + repeated[0])], "doc_id long, text string")
    out = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    assert out[1].text == "\n".join([own[0], repeated[1], repeated[0], *own[1:]]) and out[1].n_removed == 399_978
    assert out[2].text == "short"
