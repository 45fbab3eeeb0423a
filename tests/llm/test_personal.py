"""Personal data: fixed patterns against plain regular expressions, and what the votes add."""

import random
import re
from hashlib import sha256

import numpy as np

from harvestcast.llm.personal import KINDS, base_spans, estimated, luhn, personal_spans, with_new

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    """The fixed patterns as written, each over the whole text."""
    def count(s):
        return len(re.sub("[^0-9]", "", s))

    rules = [(EMAIL, lambda s: True), (IP, lambda s: all(int(x) <= 255 for x in s.split("."))),
             (CARD, lambda s: 12 <= count(s) <= 19 and luhn(re.sub("[^0-9]", "", s))), (PHONE, lambda s: 9 <= count(s) <= 15)]
    found = [(m.start(), k, m.end()) for k, (p, good) in enumerate(rules) for m in re.finditer(p, text) if good(m.group())]
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def number(draw, valid=True):
    """A made-up 16-digit card number with a right or wrong last digit."""
    head = "4" + "".join(draw.choice("0123456789") for _ in range(14))
    last = next(d for d in "0123456789" if luhn(head + d))
    return head + (last if valid else str((int(last) + 3) % 10))


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_fixed_patterns_equal_plain_ones():
    draw = random.Random(5)
    pieces = ["a", "Zé", "@", ".", "..", "-", "+", " ", "  ", "(", ")", "7", "31", "255", "256", "0001", "b.c", "x@y.z", "@@",
              "10.0.0.1", "+49 30 1234567", "4111111111111111", "4111 1111-1111 1111", "\n", "²", "٣", "%"]
    for _ in range(6000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 14)))
        assert base_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 2_000_000, "a" * 2_000_000, "@" * 500_000, "1." * 500_000, "a@" * 500_000):
        assert all(k == "card" or k == "ip" for _, k, _ in base_spans(text))


def test_estimation_trusts_labelers_that_agree():
    draw = np.random.default_rng(0)
    truth = draw.random(20_000) < 0.3
    right = [0.95, 0.9, 0.9, 0.85, 0.6]
    votes = np.array([np.where(draw.random(len(truth)) < r, truth, ~truth) for r in right]).T * 2 - 1
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    p = estimated(patterns, counts.astype(float))
    assert ((p[which.ravel()] > 0.5) == truth).mean() > 0.96


def test_new_spans_touch_no_taken_one():
    assert with_new([(5, 0, 9), (20, 1, 22)], [(0, 2, 5), (3, 2, 6), (8, 3, 12), (9, 3, 12), (11, 2, 14), (15, 2, 30)]) == [
        (5, 0, 9), (20, 1, 22), (0, 2, 5), (9, 3, 12)]


def test_numbers_that_touch_are_found_and_wrong_ones_left(spark):
    draw = random.Random(1)  # all addresses and numbers are made up
    rows, touching, wrong = [], {}, {}
    for i in range(400):
        good, bad = number(draw), number(draw, valid=False)
        phone = f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
        if i % 4 == 0:
            rows.append((i, f"ünder {phone} {good} wort"))
            touching[i] = f"phone:6:{6 + len(phone)},card:{7 + len(phone)}:{23 + len(phone)}"
        elif i % 4 == 1:
            rows.append((i, f"number {bad} and"))
            wrong[i] = ""
        else:
            rows.append((i, f"a {good} b{i}@mail.example.com {phone}, 10.2.3.{i % 250}"))
    rows += [(1000, None), (1001, ""), (1002, "x" * 3_000_000 + " 10.0.0.1"), (2, rows[2][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    out = personal_spans(df.repartition(4)).collect()
    assert len(out) == len(rows)

    def told(spans):
        return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)

    texts = dict(rows)
    for r in out:
        if r.doc_id == 1002:  # the plain patterns take quadratic time on a long word
            continue
        base = plain(texts[r.doc_id] or "")
        assert [(s.start, s.kind, s.end) for s in r.base] == base
        assert set(r.base) <= set(r.spans)
    found = {r.doc_id: told(r.spans) for r in out}
    assert {i: found[i] for i in touching} == touching
    assert {i: found[i] for i in wrong} == wrong
    assert found[1000] == found[1001] == "" and found[1002] == "ip:3000001:3000009"
    assert personal_spans(df.limit(0)).collect() == []


def test_query_digest(spark, tmp_out):
    from harvestcast.llm.personal import document_personal_data
    text = "é a@b.de, a@b.de 10.1.2.3"  # made up
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    first, second = document_personal_data(spark, tmp_out).orderBy("doc_id").collect()
    spans = "email:2:8,email:10:16,ip:17:25"
    assert first[1:] == (2, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans)
    assert second[1:] == (0, 0, 0, 0, sha256(b"").hexdigest(), "")
