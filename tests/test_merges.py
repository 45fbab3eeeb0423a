"""Batch merges and streams against full recomputation, with reruns and restarts.

All quotes and submissions here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from harvestcast.plans.ingest import clean_survey_quotes
from harvestcast.sources.tables import SCHEMAS
from harvestcast.streaming import batches
from harvestcast.streaming import quotes as quote_stream
from harvestcast.streaming import trades as trade_stream
from harvestcast.streaming.quotes import identified_quotes, run_quote_stream, weekly_quote_table
from harvestcast.streaming.trades import run_trade_stream, weekly_trade_table, weekly_trade_groups
from harvestcast.streaming.upsert import current_rows, refresh_groups, touched_groups, upsert
from oracle import assert_matches

UTC = dt.timezone.utc


def ts(d, h=8):
    return dt.datetime(2024, 1, d, h, tzinfo=UTC)


QUOTES = [
    # product, commodity, class, market, county, obs_date, wholesale, retail, unit, volume, fetched
    (2, "Dry Maize", "White Maize", "Alpha Market", "Ruvani", dt.date(2024, 1, 1), "46.50", "50", "Kg", 1.0, ts(2)),
    (2, "Dry Maize", "White Maize", "Alpha Market", "Ruvani", dt.date(2024, 1, 1), "46.50", "50", "Kg", 1.0, ts(2)),
    (2, "Dry Maize", "White Maize", " alpha market", "RUVANI\t", dt.date(2024, 1, 2), "4,185.00", "-", "90Kg Bag", None, ts(3)),
    (2, "Dry Maize", "White Maize", "Alpha Market", "Ruvani", dt.date(2024, 1, 3), "-", None, "Kg", None, ts(3)),
    (2, "Dry Maize", None, "Beta Market", "Kalemba", dt.date(2024, 1, 3), "30", None, "Kg", None, ts(4)),
    (3, "Beans", "Mixed Beans", "Beta Market", "Kalemba", dt.date(2024, 1, 8), "NaN", None, "Kg", None, ts(9)),
    (3, "Beans", "Mixed Beans", "Beta Market", "Kalemba", dt.date(2024, 1, 8), "120", "130", "50Kg Bag", None, ts(9)),
    # arrives late: same week as the first quotes, fetched weeks later
    (2, "Dry Maize", "White Maize", "Alpha Market", "Ruvani", dt.date(2024, 1, 4), "50.00", None, "Kg", None, ts(25)),
    (2, "Dry Maize", "White Maize", "Gamma Market", "Nowhere", dt.date(2024, 1, 4), "50.00", None, "Kg", None, ts(25)),
]


def write_inputs(spark, folder):
    spark.createDataFrame(QUOTES, SCHEMAS["price_quotes"]).write.mode("overwrite").parquet(
        f"{folder}/price_quotes.parquet")
    spark.createDataFrame([("Ruvani", -4.5, 34.0), ("Kalemba", -0.8, 39.3)],
                          SCHEMAS["county_points"]).write.mode("overwrite").parquet(
        f"{folder}/county_points.parquet")
    spark.createDataFrame([(1, "Alpha Market", "Ruvani", None, None, dt.date(2010, 1, 1)),
                           (2, "Beta Market", "Kalemba", 0.0, 1.0, dt.date(2010, 1, 1))],
                          SCHEMAS["market_sites"]).write.mode("overwrite").parquet(
        f"{folder}/market_sites.parquet")


def full_stats(spark, folder):
    q = spark.read.parquet(f"{folder}/price_quotes.parquet")
    cp = spark.read.parquet(f"{folder}/county_points.parquet")
    ms = spark.read.parquet(f"{folder}/market_sites.parquet")
    clean = clean_survey_quotes(q, cp, ms).withColumn("row_key", F.monotonically_increasing_id())
    return sorted(map(tuple, batches.weekly_stats(clean).collect()), key=str)


def table(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merges_equal_full_recomputation(spark, tmp_out):
    write_inputs(spark, tmp_out)
    store = f"{tmp_out}/store"
    assert batches.run_batches(spark, tmp_out, store) == 5
    expected = full_stats(spark, tmp_out)
    assert table(batches.stats_table(spark, store)) == expected
    # redoing a merged batch changes nothing
    q = spark.read.parquet(f"{tmp_out}/price_quotes.parquet").filter(
        F.to_date("fetched_at") == dt.date(2024, 1, 3))
    batches.merge_batch(spark, q, spark.read.parquet(f"{tmp_out}/county_points.parquet"),
                        spark.read.parquet(f"{tmp_out}/market_sites.parquet"), store, [0])
    assert table(batches.stats_table(spark, store)) == expected
    # nothing is pending afterwards
    assert batches.run_batches(spark, tmp_out, store) == 0


def test_restart_resumes_after_last_merged_batch(spark, tmp_out):
    write_inputs(spark, tmp_out)
    store = f"{tmp_out}/store2"
    assert batches.run_batches(spark, tmp_out, store, max_merges=2) == 2
    assert batches.run_batches(spark, tmp_out, store) == 3
    assert table(batches.stats_table(spark, store)) == full_stats(spark, tmp_out)


@pytest.mark.parametrize("older_first", [True, False])
def test_quote_stream_resumes_without_double_counting(spark, tmp_out, older_first):
    """Whichever half arrives first, with a restart between, every quote counts once."""
    write_inputs(spark, tmp_out)
    quotes = spark.read.parquet(f"{tmp_out}/price_quotes.parquet")
    cp = spark.read.parquet(f"{tmp_out}/county_points.parquet")
    ms = spark.read.parquet(f"{tmp_out}/market_sites.parquet")
    landing, store = f"{tmp_out}/landing", f"{tmp_out}/store"
    older = F.col("fetched_at") < ts(10)
    quotes.filter(older if older_first else ~older).write.mode("append").parquet(f"{landing}/arrival=a")
    run_quote_stream(spark, landing, cp, ms, store)
    quotes.filter(~older if older_first else older).write.mode("append").parquet(f"{landing}/arrival=b")
    run_quote_stream(spark, landing, cp, ms, store)
    run_quote_stream(spark, landing, cp, ms, store)
    got = {(r["county"], r["commodity"], r["week"]): (r["n"], r["price_mean"])
           for r in weekly_quote_table(spark, store).collect()}
    assert got == {("Ruvani", "Dry Maize", dt.date(2024, 1, 1)): (3, (46.5 + 46.5 + 50.0) / 3),
                   ("Kalemba", "Dry Maize", dt.date(2024, 1, 1)): (1, 30.0),
                   ("Kalemba", "Beans", dt.date(2024, 1, 8)): (1, 2.4)}


TRADES = [
    # submission, trader, county, obs_date, wholesale, class, label, week no, bag, size, received
    (1, 10, "Ruvani", dt.date(2024, 1, 1), 40.0, "Dry_White_Maize", "2024-01", 1, 3600, 90, ts(1)),
    (2, 11, "Ruvani", dt.date(2024, 1, 1), 44.0, "Dry_White_Maize", "2024-01", 1, 3960, 90, ts(2)),
    (3, 11, "Ruvani", dt.date(2024, 1, 1), float("nan"), None, None, None, 0, None, ts(2)),
    (4, 12, "Kalemba", dt.date(2024, 1, 8), 30.0, None, "2024-02", 2, 2700, 90, ts(9)),
]


def test_trade_stream_counts_a_late_replay_once(spark, tmp_out):
    landing, store = f"{tmp_out}/landing", f"{tmp_out}/store"
    df = spark.createDataFrame(TRADES, SCHEMAS["trade_quotes"])
    df.filter("submission_id <= 2").write.mode("append").parquet(f"{landing}/arrival=a")
    run_trade_stream(spark, landing, store)
    replay = df.filter("submission_id = 1").withColumn("received_at", F.lit(ts(28)))
    df.filter("submission_id > 2").unionByName(replay).write.mode("append").parquet(f"{landing}/arrival=b")
    run_trade_stream(spark, landing, store)
    got = {(r["county"], r["commodity_classification"], r["week"]): (r["n"], r["price_mean"], r["n_traders"])
           for r in weekly_trade_table(spark, store).collect()}
    assert got == {("Ruvani", "Dry_White_Maize", dt.date(2024, 1, 1)): (2, 42.0, 2),
                   ("Kalemba", None, dt.date(2024, 1, 8)): (1, 30.0, 1)}
    assert weekly_trade_groups(spark.read.parquet(f"{store}/log")).count() == 2


def test_stored_tables_stream_to_the_same_weeks(spark, sf0001):
    """A stored table, here a single file, streams to what SQL finds over it."""
    assert_matches(quote_stream.quote_stream_weekly(spark, sf0001), sf0001, quote_stream.WEEKLY_QUOTES_SQL)
    assert_matches(trade_stream.trade_stream_dedup(spark, sf0001), sf0001, trade_stream.WEEKLY_TRADES_SQL)


def test_a_stopped_update_loses_no_row(spark, tmp_out, monkeypatch):
    """A merge that stops after logging, or halfway through its write, leaves every
    earlier row in place, and its repetition completes the table."""
    write_inputs(spark, tmp_out)
    store = f"{tmp_out}/store"
    assert batches.run_batches(spark, tmp_out, store, max_merges=4) == 4
    before = table(batches.stats_table(spark, store))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr("harvestcast.streaming.upsert.upsert", stop)
        with pytest.raises(RuntimeError):
            batches.run_batches(spark, tmp_out, store)
    assert table(batches.stats_table(spark, store)) == before
    assert batches.run_batches(spark, tmp_out, store) == 1
    assert table(batches.stats_table(spark, store)) == full_stats(spark, tmp_out)


def test_upsert_replaces_only_the_keys_given(spark, tmp_out):
    path, schema = f"{tmp_out}/t", "k string, week int, v int"
    assert current_rows(spark, path, ["k", "week"], schema).collect() == []
    for rows in ([("a", 1, 1), (None, 1, 2), ("b", 2, 3)], [(None, 1, None)], [("a", 1, 5), ("c", 2, 6)]):
        upsert(spark, spark.createDataFrame(rows, schema), path, "week")
    assert table(current_rows(spark, path, ["k", "week"], schema)) == sorted(
        [("a", 1, 5), (None, 1, None), ("b", 2, 3), ("c", 2, 6)], key=str)


WEEK = dt.date(2024, 1, 1)
LOGGED = [  # commodity, class, market, week, price, retail, row key, merge
    ("Beans", None, 1, WEEK, 10.0, None, b"a", None), ("Beans", None, 1, WEEK, 20.0, 5.0, b"b", 2),
    ("Beans", None, 1, WEEK, 20.0, 5.0, b"b", 1), ("Beans", "Mixed", 1, WEEK, 30.0, None, b"c", 1)]


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning")


def test_many_new_rows_reach_their_groups_in_one_shuffle(spark):
    """Few or many, new rows bring in their groups' older rows, and no other group."""
    logged = spark.createDataFrame(LOGGED, "commodity string, classification string, market_id long, week date, "
                                           "price_kg double, retail_kg double, row_key binary, merge long")
    few, many = [batches.weekly_stats(touched_groups(logged, F.col("merge") == 2, batches.KEYS, few=n)) for n in (9, 0)]
    assert table(few) == table(many) == [("Beans", None, 1, WEEK, 2, 15.0, 15.0, pytest.approx(50 ** 0.5), 5.0)]
    assert shuffles(many) == 1


def test_row_keys_are_short_and_shared_by_repeats_only(spark, tmp_out):
    write_inputs(spark, tmp_out)
    rows = identified_quotes(*[spark.read.parquet(f"{tmp_out}/{t}.parquet")
                               for t in ("price_quotes", "county_points", "market_sites")]).collect()
    assert len(rows) == 6 and len({bytes(r.row_key) for r in rows}) == 5
    assert {len(r.row_key) for r in rows} == {16}


def test_an_empty_batch_changes_nothing(spark, tmp_out):
    rows = spark.createDataFrame([("a", WEEK, 1)], "k string, week date, v int")
    count = lambda logged: logged.groupBy("k", "week").agg(F.count("v").alias("n"))
    for batch in (rows.limit(0), rows, rows.limit(0)):
        refresh_groups(batch, f"{tmp_out}/log", f"{tmp_out}/table", ["k", "week"], count)
    assert table(current_rows(spark, f"{tmp_out}/table", ["k", "week"], "k string, week date, n long")) == [("a", WEEK, 1)]
    assert spark.read.parquet(f"{tmp_out}/table").count() == 1


def test_streamed_quotes_reach_their_week_in_one_shuffle(spark):
    logged = spark.createDataFrame(
        [("Ruvani", "Beans", WEEK, 10.0, ts(2), b"a", 1), ("Ruvani", "Beans", WEEK, 10.0, ts(2), b"a", 2),
         ("Ruvani", "Beans", WEEK, 20.0, ts(3), b"b", 1), ("Kalemba", "Beans", WEEK, 9.0, ts(3), b"c", 1)],
        "county string, commodity string, week date, price_kg double, fetched_at timestamp, row_key binary, merge long")
    weekly = quote_stream.weekly_quotes(touched_groups(logged, F.col("merge") == 2, quote_stream.KEYS, few=0))
    assert [tuple(r)[:5] for r in weekly.collect()] == [("Ruvani", "Beans", WEEK, 2, 15.0)]
    assert shuffles(weekly) == 1
