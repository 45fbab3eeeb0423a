"""Held-out accuracy of the text classifiers on invented languages and insults."""

import random

import pytest

from harvestcast.llm.langid import identified
from harvestcast.llm.samples import labelled_sample
from harvestcast.llm.toxicity import fit_toxicity, toxicity


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


TONGUES = {"aa": ["th", "er", "on", "an", "re"], "bb": ["sch", "ei", "ung", "ü", "re"], "cc": ["ción", "os", "ar", "ñ", "an"]}


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, TONGUES[lang], rng.randrange(4, 60)), lang) for i in range(900) for lang in [rng.choice([*TONGUES])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 + 3 = 15!", 5), (4, "scheiüung " * 30_000, 5), (4, "x", 5)],
                                "doc_id long, text string, score int")
    truth = {i: lang for i, _, lang in rows if i >= 600}
    found = {r.doc_id: r for r in identified(docs.filter("doc_id >= 600").drop("lang"), docs.filter("doc_id < 600")).collect()}
    assert sum(found[i].lang_pred == lang for i, lang in truth.items()) >= 0.98 * len(truth)
    assert all(0 <= r.score <= 1 for r in found.values())
    rest = identified(odd, docs).collect()
    assert [(r.lang_pred, r.score, r.accepted) for r in rest if r.doc_id < 4] == [("und", 0.0, False)] * 3
    assert len(rest) == 5 and any(r.lang_pred == "bb" for r in rest)
    assert identified(odd.limit(0), docs).count() == 0
    assert {r.lang_pred for r in identified(odd, docs.limit(0)).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    """The insults are made up for the test and stand a few times in otherwise ordinary text."""
    rng = random.Random(2)
    insults = ["blagwurst", "zonkbrain", "muppwit", "kruddle"]
    rows = []
    for i in range(1200):
        words = prose(rng, TONGUES["aa"] + ["in", "ti", "ed", "st"], 150).split()
        if i % 4 == 0:
            for _ in range(rng.randrange(2, 6)):
                words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", ",", "!"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = docs.filter("doc_id >= 800")
    found = {r.doc_id: r for r in toxicity(held.drop("toxic"), docs.filter("doc_id < 800"), docs).collect()}
    caught = [found[i].predicted for i, _, toxic in rows[800:] if toxic]
    spared = [1 - found[i].predicted for i, _, toxic in rows[800:] if not toxic]
    assert sum(caught) >= 0.9 * len(caught) and sum(spared) >= 0.98 * len(spared)
    odd = spark.createDataFrame([(1, None, 1.0), (2, " ", 1.0), (2, " ", 1.0)], "doc_id long, text string, score double")
    assert [r.predicted for r in toxicity(odd, docs, docs).collect()] == [0, 0, 0]
    assert [r.predicted for r in toxicity(odd, docs, docs.limit(0)).collect()] == [0, 0, 0]
    assert toxicity(odd.limit(0), docs, docs).count() == 0


def test_toxicity_of_a_stem_that_clean_texts_use_too():
    """The stem is made up for the test; toxic texts use it often, clean ones of one language once or twice."""
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        lang, toxic = rng.choice([*TONGUES]), i % 5 == 0
        words = prose(rng, TONGUES[lang] + ["in", "ti", "ed", "st"], 200).split()
        for _ in range(rng.randrange(8, 14) if toxic else rng.randrange(1, 3) if lang == "bb" else 0):
            words.insert(rng.randrange(len(words)), "vrolk" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)))
        rows.append((" ".join(words).encode(), int(toxic)))
    model = fit_toxicity(rows[:1000])
    caught = [model.score(x) >= 0.5 for x, toxic in rows[1000:] if toxic]
    spared = [model.score(x) < 0.5 for x, toxic in rows[1000:] if not toxic]
    assert sum(caught) >= 0.9 * len(caught) and sum(spared) >= 0.98 * len(spared)


def test_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id) as text", "id % 10 = 0 as label")
    sample = labelled_sample(rows, rows, 300, 20)
    assert sample == labelled_sample(rows.repartition(7), rows.repartition(3), 300, 20)
    assert {t for t, _ in sample} <= {f"text {i}".encode() for i in range(20_000)}
    few = labelled_sample(rows, rows, 300, 5)  # half of the bytes, still whole texts
    assert set(few) < set(sample)
    for label in (True, False):
        assert 1500 <= sum(len(t) for t, y in few if y == label) < 1510
        assert sum(y == label for _, y in sample) == pytest.approx(300, rel=0.25)
