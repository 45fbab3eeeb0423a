"""Hand-worked cases for the window, fill and forecast operators."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from harvestcast.functions.calendar import iso_week_monday, week_label, week_start
from harvestcast.functions.geo import haversine_km
from harvestcast.functions.text import parse_number
from harvestcast.operators import fill, windows as W
from harvestcast.plans.forecast import clip_col, recurse_until, series_state


def series(spark, values):
    rows = [("a", i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, t int, x double")


def col_values(df, c):
    return [r[c] for r in df.orderBy("t").collect()]


def test_fill_trailing(spark):
    df = series(spark, [10, None, 20, None, None, None, None, None])
    out = df.withColumn("y", fill.fill_trailing("x", ["k"], "t"))
    assert col_values(out, "y") == [10, 10, 20, 15, 15, 20, 20, None]


def test_fill_centered(spark):
    df = series(spark, [10, None, None, None, None, None, 40])
    out = df.withColumn("y", fill.fill_centered("x", ["k"], "t"))
    assert col_values(out, "y") == [10, 10, 10, 25, 40, 40, 40]


def test_fill_forward_backward(spark):
    df = series(spark, [None, 3, None, 9, None])
    out = df.withColumn("y", fill.fill_forward_backward("x", ["k"], "t"))
    assert col_values(out, "y") == [3, 3, 3, 9, 9]


def test_fill_keeps_observed_values(spark):
    df = series(spark, [1.5, None, 2.5, None, 7.0])
    out = fill.fill_cascade(df.withColumn("s", F.col("t") % 2), "x", ["k"], "t", F.col("s"),
                            "y", source="src")
    rows = out.orderBy("t").collect()
    assert [r["y"] for r in rows if r["x"] is not None] == [1.5, 2.5, 7.0]
    assert [r["src"] for r in rows] == ["observed", "trailing", "observed", "trailing", "observed"]


def test_rolling_mean(spark):
    df = series(spark, [3, 3, 3, 9, 9])
    out = df.withColumn("y", W.rolling_mean("x", ["k"], "t", 3))
    assert col_values(out, "y") == [3, 3, 3, 5, 7]


def test_surge_and_weeks_since(spark):
    df = series(spark, [10, 11, 10, 11, 10, 30])
    j = df.withColumn("j", W.jump("x", ["k"], "t"))
    s = j.withColumn("sd", W.rolling_std("j", ["k"], "t", 12, 4))
    flag = F.when(F.abs("j") > 2 * F.col("sd"), 1).otherwise(0)
    out = s.withColumn("f", flag)
    assert col_values(out, "f") == [0, 0, 0, 0, 0, 1]
    flags = spark.createDataFrame([("a", i, v) for i, v in enumerate([0, 0, 1, 0, 0, 1])],
                                  "k string, t int, f int")
    out = flags.withColumn("w", W.rows_since_flag("f", ["k"], "t"))
    assert col_values(out, "w") == [999, 999, 0, 1, 2, 0]


def test_latest_state_repeats_oldest(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, 1), 5.0), ("b", dt.date(2024, 1, 1), 5.0),
                                ("b", dt.date(2024, 1, 8), 7.0)],
                               "county string, week date, price_mean double")
    got = {r["county"]: (r["v1"], r["v2"], r["v3"]) for r in series_state(df).collect()}
    assert got == {"a": (5, 5, 5), "b": (7, 5, 5)}


def test_recursion_until(spark):
    df = spark.createDataFrame([("a", dt.date(2024, 1, d), float(v)) for d, v in
                                ((1, 10), (8, 20), (15, 30))],
                               "county string, week date, price_mean double")
    out = recurse_until(series_state(df), end=dt.date(2024, 1, 29))
    assert [r["prediction"] for r in out.orderBy("horizon").collect()] == [24, 26]
    none = recurse_until(series_state(df), end=dt.date(2024, 1, 15))
    assert none.count() == 0


def test_weeks_and_labels(spark):
    row = spark.range(1).select(
        week_start(F.lit(dt.date(2025, 12, 7))).alias("w"),
        week_label(F.lit(dt.date(2024, 12, 30))).alias("l"),
        iso_week_monday(F.lit(2026), F.lit(1)).alias("m")).first()
    assert row["w"] == dt.date(2025, 12, 1)
    assert row["l"] == "2025-01"
    assert row["m"] == dt.date(2025, 12, 29)


def test_haversine(spark):
    km = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert math.isclose(km, 111.1949, abs_tol=1e-4)


def test_clip(spark):
    df = spark.createDataFrame([(45.0,), (-5.0,), (None,)], "x double").withColumns(
        {"lo": F.lit(0.0), "hi": F.lit(40.0)})
    assert [r[0] for r in df.select(clip_col("x", "lo", "hi")).collect()] == [40, 0, None]


def test_median_and_std(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("y", 1.0)], "k string, v double")
    got = {r["k"]: (r["m"], r["s"]) for r in
           df.groupBy("k").agg(F.median("v").alias("m"), F.stddev_samp("v").alias("s")).collect()}
    assert got["x"][0] == 1.5 and math.isclose(got["x"][1], 0.70710678, abs_tol=1e-6)
    assert got["y"] == (1.0, None)


def test_numbers_in_price_text(spark):
    texts = ["1,234.50 ", "45d", "45f", "0x10", "-3", "+.5", "2.", "1e2", "NaN", "Infinity", "-", "", "4 5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [
        1234.5, None, None, None, -3.0, 0.5, 2.0, 100.0, None, None, None, None, None, None]
