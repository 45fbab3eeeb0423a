"""Refreshed panels against full rebuilds, and exact quantiles of a large group."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestcast.operators.quantiles import exact_quantiles, value_counts
from harvestcast.plans import refresh
from harvestcast.plans.ingest import survey_quote_ingest
from harvestcast.plans.panel import PANEL_COLUMNS, fill_panel, unfilled_grid

COLUMNS = [*refresh.GROUP, *PANEL_COLUMNS]


def rebuilt(clean):
    """The whole panel from these quotes: (keys) -> price, std, source."""
    rows = fill_panel(unfilled_grid(clean.filter("classification is not null"), refresh.GROUP), refresh.GROUP)
    return {tuple(r)[:4]: tuple(r)[4:] for r in rows.select(COLUMNS).collect()}


def near(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, rel=1e-9))


def same(a, b):
    return a.keys() == b.keys() and all(near(a[k][0], b[k][0]) and near(a[k][1], b[k][1]) and a[k][2] == b[k][2] for k in a)


def test_runs_end_in_the_full_panel_and_list_its_changes(spark, sf0001, tmp_out, monkeypatch):
    clean = survey_quote_ingest(spark, sf0001).filter("commodity < 'D'").cache()
    monkeypatch.setattr(refresh, "survey_quote_ingest", lambda *_: clean)
    days = sorted(r[0] for r in clean.select(F.to_date("fetched_at")).distinct().collect())
    first, second = str(days[len(days) // 2]), str(days[-3])
    refresh.run_panel_refresh(spark, sf0001, tmp_out, "2000-01-01", until=first)
    refresh.run_panel_refresh(spark, sf0001, tmp_out, first, until=second)
    before = {tuple(r)[:4]: tuple(r)[4:] for r in refresh.stored_panel(spark, tmp_out).select(COLUMNS).collect()}
    assert same(before, rebuilt(clean.filter(f"fetched_at < '{second}'")))

    # a run that stops before it ends leaves the old panel in place
    spark.createDataFrame([("junk",)], "commodity string").write.parquet(f"{tmp_out}/half")
    stopped = f"{tmp_out}/run={second.replace('-', '')}000000"
    half = spark._jvm.org.apache.hadoop.fs.Path(f"{tmp_out}/half")
    files = half.getFileSystem(spark._jsc.hadoopConfiguration())
    files.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{tmp_out}/half/_SUCCESS"), False)
    files.rename(half, spark._jvm.org.apache.hadoop.fs.Path(stopped))
    assert refresh.stored_panel(spark, tmp_out).count() == len(before)

    for _ in range(2):
        refresh.run_panel_refresh(spark, sf0001, tmp_out, second)
        after = {tuple(r)[:4]: tuple(r)[4:] for r in refresh.stored_panel(spark, tmp_out).select(COLUMNS).collect()}
        assert same(after, rebuilt(clean))

    told = {tuple(r)[:4]: r for r in refresh.panel_refresh(spark, sf0001, second).collect()}
    expected = {k: "changed" if k in before else "added" for k, new in after.items()
                if k not in before or not (before[k][2] == new[2] and all(
                    x == y or (None not in (x, y) and abs(x - y) <= 1e-6 * max(1, abs(x))) for x, y in zip(before[k][:2], new[:2])))}
    assert {k: r.change for k, r in told.items()} == expected and expected
    assert before.keys() <= after.keys()
    clean.unpersist()


def test_quantiles_of_a_large_group(spark):
    draw = random.Random(2)
    groups = {"hot": [round(draw.gauss(50, 9), 2) for _ in range(30_000)], "two": [1.0, 4.0], "one": [3.5], "ties": [2.0] * 9 + [8.0]}
    rows = [(k, v) for k, own in groups.items() for v in own] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, x double").repartition(6)
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = {r.k: r.quantiles for r in exact_quantiles(value_counts(df, "k", "x"), "k", shares).collect()}
    assert got.keys() == groups.keys()
    for k, own in groups.items():
        assert got[k] == pytest.approx(list(np.quantile(own, shares)), rel=1e-12)


def test_quotes_are_read_once_to_pick_and_summarise_series(spark):
    """Quotes are not matched with the touched series one by one; the weekly values are."""
    seen = spark.sparkContext.accumulator(0)

    def counted(day):
        seen.add(1)
        return day

    rows = [("Maize", "White", "A", "2024-01-01", float(k), f"2024-01-{k:02d}") for k in range(1, 9)]
    rows += [("Maize", "Yellow", "A", "2024-01-01", 5.0, "2024-01-02"), ("Maize", None, "A", "2024-01-01", 5.0, "2024-01-09")]
    clean = spark.createDataFrame(rows, "commodity string, classification string, county string, week string, price_kg double, day string")
    clean = clean.withColumn("fetched_at", F.udf(counted).asNondeterministic()("day").cast("timestamp"))
    stats = refresh.touched_stats(clean, "2024-01-08").collect()
    assert [(r.classification, r.price_mean, r.old_mean) for r in stats] == [("White", 4.5, 4.0)]
    assert seen.value <= len(rows)
