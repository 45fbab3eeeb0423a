"""Held-out rows and interval widths of the trend backtest."""

import datetime as dt
import time

import numpy as np
import pandas as pd

from harvestcast.operators.trend import _design, _solve, fit_series
from harvestcast.plans.trend import trend_forecast_backtest


def test_intervals_widen_and_hold_planted_noise():
    draw = np.random.default_rng(8)
    weeks = pd.Series(pd.date_range("2021-01-04", periods=124, freq="7D"))
    inside = np.zeros(4)
    for _ in range(150):
        values = pd.Series(40 + 0.1 * np.arange(124) + draw.normal(0, 2, 124))
        out = fit_series(weeks[:120], values[:120], horizon=4)
        ahead = out[out["is_future"]]
        width = (ahead["yhat_upper"] - ahead["yhat_lower"]).to_numpy()
        assert (np.diff(width) > -1e-9).all() and width[0] >= (out["yhat_upper"] - out["yhat_lower"]).iloc[0]
        inside += values[120:].between(ahead["yhat_lower"].to_numpy(), ahead["yhat_upper"].to_numpy()).to_numpy()
    assert ((0.7 < inside / 150) & (inside / 150 < 0.92)).all()


def test_backtest_covers_each_held_out_week_once(spark, sf0001, tmp_out):
    stats = spark.read.parquet(f"{sf0001}/weekly_grain_stats.parquet")
    got = trend_forecast_backtest(spark, sf0001).toPandas()
    rows = stats.select("grain", "market_id", "year_week", "price_median").toPandas()
    rows["week"] = pd.to_datetime(rows["year_week"], utc=True).dt.tz_localize(None).dt.date
    expected = {}
    for key, own in rows.groupby(["grain", "market_id"]):
        last = own["week"].max()
        own = own[own["price_median"].notna()]
        for k in range(1, 7):
            origin = last - dt.timedelta(weeks=4 * k)
            if (own["week"] <= origin).sum() >= 10:
                for r in own.itertuples():
                    h = (r.week - origin).days // 7
                    if 1 <= h <= 4:
                        expected[*key, r.week] = (h, r.price_median)
    found = {(r.grain, r.market_id, r.week): (r.horizon, r.actual) for r in got.itertuples()}
    assert found == expected and len(got) == len(found)
    assert ((got["yhat_lower"] <= got["yhat"]) & (got["yhat"] <= got["yhat_upper"])).all()


def test_a_fit_step_costs_the_same_however_long_the_series():
    n = 200_000
    t = np.linspace(0, 1, n)
    design, n_trend = _design(t * 700, t, np.linspace(0.05, 0.5, 10), yearly=False)
    bends = np.arange(n_trend) >= 2
    y = np.sin(9 * t) + np.random.default_rng(1).normal(scale=0.1, size=n)
    began = time.process_time()
    beta = _solve(design, y, bends, 1e-5, np.zeros(n_trend), 0.0)
    assert time.process_time() - began < 10
    assert np.mean((y - design @ beta) ** 2) < 0.1
