"""What each modelling and export job promises, checked on its results with plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import mean, median, pstdev

import numpy as np
import pytest

from harvestcast.plans import forecast, grain, iterative, models, panel, quality, trend
from harvestcast.plans.ingest import survey_quote_ingest
from harvestcast.sources.tables import read_table


@pytest.fixture(scope="module")
def county_panel(spark, sf0001):
    return panel.weekly_panel_build(spark, sf0001).collect()


def test_county_encodings_leave_out_the_test_weeks(spark, sf0001, county_panel):
    held = sorted({r["week"] for r in county_panel})[-2:]
    prices = defaultdict(list)
    for r in county_panel:
        if r["week"] not in held:
            prices[r["county"]].append(r["price_mean"])
    total = sum(map(len, prices.values()))
    got = {r["county"]: r for r in models.target_encoding(spark, sf0001).collect()}
    assert got.keys() == prices.keys()
    for county, values in prices.items():
        assert got[county]["county_mean"] == pytest.approx(mean(v for v in values if v is not None))
        assert got[county]["county_share"] == pytest.approx(len(values) / total)


def test_approximate_median_stays_near_the_middle_rank(spark, sf001):
    groups = defaultdict(list)
    for r in survey_quote_ingest(spark, sf001).select("market_id", "commodity", "week", "price_kg").collect():
        groups[r[0], r[1], r[2]].append(r[3])
    got = quality.weekly_median_approx(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r["market_id"], r["commodity"], r["week"]])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_approx"]]
        assert r["n"] == n and min(abs(i - (n + 1) / 2) for i in ranks) <= math.ceil(0.01 * n)


def test_histogram_bins_hold_every_change_once(spark, sf0001):
    rows = read_table(spark, sf0001, "weekly_grain_stats").filter(f"grain = '{grain.DEFAULT_GRAIN}'").collect()
    changes, last = [], {}
    for r in sorted(rows, key=lambda r: (r["market_id"], r["year_week"])):
        before, last[r["market_id"]] = last.get(r["market_id"]), r["price_mean"]
        if before is not None and r["price_mean"] is not None:
            changes.append(r["price_mean"] - before)
    bins = defaultdict(dict)
    for r in grain.price_histogram(spark, sf0001).collect():
        bins[r["series"]][r["bin"]] = r
    assert {s: sorted(b) for s, b in bins.items()} == {s: [*range(1, 51)] for s in ("raw", "transformed")}
    assert [sum(r["count"] for r in b.values()) for b in bins.values()] == [len(changes)] * 2
    assert bins["raw"][1]["lo"] == pytest.approx(min(changes)) and bins["raw"][50]["hi"] == pytest.approx(max(changes))


def test_template_keeps_its_rows_after_the_forecasts(spark, sf0001):
    template = read_table(spark, sf0001, "export_template").collect()
    got = forecast.template_merge(spark, sf0001).orderBy("position").collect()
    assert [r["position"] for r in got] == [*range(len(got))]
    assert [r["ID"] for r in got[-50:]] == [r["ID"] for r in template[10:]]
    targets = {r["ID"].split("_Week_")[0] for r in template}
    assert len(got) > 50 and {r["ID"].split("_Week_")[0] for r in got[:-50]} <= targets


def test_level_features_are_complete_and_lagged(spark, sf0001):
    prices = defaultdict(list)
    for r in grain.grain_rows(spark, sf0001).orderBy("market_id", "year_week").collect():
        prices[r["market_id"]].append((r["year_week"], r["price_mean"]))
    got = grain.level_features(spark, sf0001).collect()
    assert got and all(v is not None for r in got for v in r)
    for r in got:
        series = prices[r["market_id"]]
        i = [week for week, _ in series].index(r["year_week"])
        assert (r["label"], r["price_mean_lag_1"]) == (series[i][1], series[i - 1][1])
        assert r["price_velocity_2"] == pytest.approx(series[i - 2][1] - series[i - 3][1])


def test_change_forecast_stays_within_history(spark, sf0001, county_panel):
    last = max(r["week"] for r in county_panel)
    history = defaultdict(list)
    for r in county_panel:
        history[r["county"]].append(r["price_mean"])
    got = models.price_change_forecast(spark, sf0001).collect()
    assert sorted((r["county"], r["week"], r["horizon"]) for r in got) == sorted(
        (c, last + dt.timedelta(weeks=h), h) for c in history for h in (1, 2))
    for r in got:
        values = history[r["county"]]
        spread = pstdev(values) * math.sqrt(len(values) / (len(values) - 1))
        assert min(values) - spread - 1e-6 <= r["prediction"] <= max(values) + spread + 1e-6


def test_change_model_job_reports_the_no_change_forecast(spark, sf0001, tmp_out, county_panel):
    report = models.run_price_change_forecast(spark, sf0001, tmp_out)
    by_key = {(r["county"], r["week"]): r["price_mean"] for r in county_panel}
    held = sorted({r["week"] for r in county_panel})[-2:]
    errors = [abs(v - by_key[c, w - dt.timedelta(weeks=1)]) for (c, w), v in by_key.items() if w in held]
    assert report["no_change"]["mae"] == pytest.approx(mean(errors))
    assert report["model"]["n"] == len(errors) and math.isfinite(report["model"]["rmse"])


def test_two_source_forecast_steps_weekly_from_one_origin(spark, sf0001):
    got = models.two_source_forecast(spark, sf0001).collect()
    origin = {r["week"] - dt.timedelta(weeks=r["horizon"]) for r in got}
    assert len(origin) == 1
    steps = defaultdict(list)
    for r in got:
        steps[r["county"]].append(r["horizon"])
        assert math.isfinite(r["prediction"])
    assert steps and all(sorted(h) == [1, 2, 3, 4] for h in steps.values())


def test_trend_forecast_adds_one_week_and_brackets(spark, sf0001):
    weeks = defaultdict(list)
    for r in panel.weekly_median_price(spark, sf0001).collect():
        weeks[r["county"]].append(r["week"])
    future = {}
    for r in trend.trend_seasonal_forecast(spark, sf0001).collect():
        assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
        if r["is_future"]:
            future[r["county"]] = r["week"]
        else:
            weeks[r["county"]].remove(r["week"])
    assert not any(weeks.values()) and future.keys() == weeks.keys()


def test_iterative_fill_keeps_observed_prices(spark, sf0001):
    observed = {(r["market_id"], r["week"]): r["price_mean"]
                for r in grain.calendar_series(spark, sf0001).collect() if r["price_mean"] is not None}
    cells = {(r["market_id"], r["week"]): r["filled"] for r in iterative.fill_iterative(spark, sf0001).collect()}
    assert all(v is not None and math.isfinite(v) for v in cells.values())
    assert all(cells[k] == pytest.approx(v) for k, v in observed.items())


def test_panel_of_all_series_contains_the_county_panel(spark, sf0001, county_panel):
    white = panel.all_series_panel(spark, sf0001).filter(f"classification = '{panel.DEFAULT_CLASS}'").collect()
    got = {(r["county"], r["week"]): r["fill_source"] for r in white}
    assert got == {(r["county"], r["week"]): r["fill_source"] for r in county_panel}
    filled = [r for r in white if r["fill_source"] == "county_median"]
    assert all(r["price_mean"] is not None for r in filled) and median(r["price_mean"] for r in white) > 0


def test_iterative_fill_of_more_markets_than_weeks_regresses_on_all_others(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(12)]
    rng = np.random.default_rng(3)
    prices = 40 + rng.normal(size=(12, 3)) @ rng.normal(size=(3, 300)) + rng.normal(scale=0.1, size=(12, 300))
    missing = rng.random(prices.shape) < 0.1
    cells = spark.createDataFrame(
        [(j, w, None if missing[i, j] else float(prices[i, j])) for i, w in enumerate(weeks) for j in range(300)],
        "market_id long, week date, price_mean double")
    matrix = iterative.market_rows(cells, weeks)
    # what is summed and collected has the size of the calendar, not of the market list
    assert iterative.week_products(matrix, 12).shape == (12, 12)
    got = {r["market_id"]: r["filled"] for r in iterative.impute_matrix(matrix, 12, rounds=1).collect()}

    start = np.where(missing, np.nanmean(np.where(missing, np.nan, prices), axis=0), prices)
    away = start - start.mean(axis=0)
    for j in range(0, 300, 20):
        others = np.delete(away, j, axis=1)
        slopes = np.linalg.solve(others.T @ others / 12 + 1e-3 * np.eye(299), others.T @ away[:, j] / 12)
        fitted = start[:, j].mean() + others @ slopes
        np.testing.assert_allclose(got[j], np.where(missing[:, j], fitted, prices[:, j]), rtol=1e-6)
