"""Backtest of the change model: what a forecast may know, and what it is compared with."""

import datetime as dt
import random

from harvestcast.plans.backtest import backtest, backtest_metrics, panels_as_of

START = dt.date(2023, 1, 2)


def series(last_price=None):
    """Made-up weekly prices of three counties with gaps and one price typed 100 times too high."""
    draw = random.Random(4)
    rows = []
    for k, county in enumerate("ABC"):
        price = 40.0 + 5 * k
        for w in range(70):
            price += draw.choice([-1.5, 0.0, 1.5])
            if draw.random() < 0.8 or (k, w) == (1, 60):
                rows.append((county, START + dt.timedelta(weeks=w), price * (100 if (k, w) == (1, 60) else 1), 1.0))
    if last_price:
        last = max(r[1] for r in rows)
        rows = [(c, w, last_price if w == last else p, s) for c, w, p, s in rows]
    return rows


SCHEMA = "county string, week date, price_mean double, price_std double"


def test_forecasts_see_nothing_after_their_origin(spark):
    rows = series()
    one = {(r.county, r.week, r.horizon): r for r in backtest(spark.createDataFrame(rows, SCHEMA)).collect()}
    other = {(r.county, r.week, r.horizon): r for r in backtest(spark.createDataFrame(series(9000.0), SCHEMA)).collect()}
    assert {k: (r.prediction, r.no_change, r.split) for k, r in one.items()} == {
        k: (r.prediction, r.no_change, r.split) for k, r in other.items()}
    weeks = sorted({r[1] for r in rows})
    reported = {(c, w): p for c, w, p, _ in rows}
    expected = {}
    for i in range(len(weeks) - 18, len(weeks)):
        for h in (1, 2):
            for county in "ABC":
                if (county, weeks[i]) in reported:
                    known = max(w for c, w in reported if c == county and w <= weeks[i - h])
                    expected[county, weeks[i], h] = (reported[county, weeks[i]], reported[county, known],
                                                     "test" if i >= len(weeks) - 6 else "validation")
    assert {k: (r.actual, r.no_change, r.split) for k, r in one.items()} == expected
    errors = {(r.split, r.horizon, r.forecast): r.mae
              for r in backtest_metrics(spark.createDataFrame(list(one.values()))).collect()}
    assert len(errors) == 8
    # the mistyped price is carried on by no change, and not by the model
    assert errors["validation", 1, "prediction"] < errors["validation", 1, "no_change"]


def test_past_panels_equal_panels_of_the_past(spark):
    from harvestcast.operators.grid import grid_observed_weeks
    from harvestcast.plans.panel import fill_panel
    seen = spark.createDataFrame(series(), SCHEMA)
    origin = START + dt.timedelta(weeks=40)
    columns = ["county", "week", "price_mean", "price_std", "fill_source"]
    stacked = panels_as_of(seen, [origin, START + dt.timedelta(weeks=55)]).filter(f"origin = '{origin}'").select(columns)
    alone = fill_panel(grid_observed_weeks(seen.filter(f"week <= '{origin}'"), [], "county", "week"), []).select(columns)
    assert sorted(stacked.collect()) == sorted(alone.collect())
