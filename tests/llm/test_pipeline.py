"""Stages of the corpus pipeline on small tables with planted cases."""

import random

import corpus_pipeline as p


def prose(rng, n):
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randrange(2, 9))) for _ in range(n))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(8)
    clean = {i: "\n".join(prose(rng, 40) for _ in range(4)) for i in range(300)}
    near = {1000 + i: clean[i].replace(" ", "  ", 3) for i in range(30)}
    bad = {2000: None, 2001: "", 2002: "$$$ *** " * 100, 2003: "too short"}
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "x") for i, t in (clean | near | bad).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    good = p.keep_good_texts(spark, docs, "").cache()
    assert good.columns == p.COLUMNS
    assert {r.doc_id for r in good.collect()} == {*clean, *near}
    lines = p.drop_repeated_lines(spark, good, "")
    assert {r.doc_id: r.text for r in lines.collect() if r.doc_id < 1000} == clean
    single = p.keep_one_of_each_group(spark, good, "").cache()
    assert {r.doc_id for r in single.collect()} == {*clean}
    mix = p.mix_sources(spark, single, "").collect()
    words = sum(len(t.split()) for t in clean.values())
    assert abs(sum(len(r.text.split()) for r in mix) - 1.5 * words) <= 2
    assert all(r.n_chars == len(r.text) and clean[r.doc_id].startswith(r.text) for r in mix)
    out = p.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} <= {*clean, *near} and out.count() > 300


def test_empty_table_passes_every_stage(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in p.STAGES:
        assert stage(spark, docs, "").count() == 0
