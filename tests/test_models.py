"""Fits checked against brute-force NumPy solutions on planted data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from harvestcast.operators.trend import fit_series


def enet_cd(x, y, alpha, l1, iters=20000):
    """Coordinate descent on (1/2n)|y - Xw - b|^2 + alpha*(l1|w|_1 + (1-l1)/2|w|^2)."""
    n, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(p)
    for _ in range(iters):
        old = w.copy()
        for j in range(p):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            z = xc[:, j] @ xc[:, j] / n + alpha * (1 - l1)
            w[j] = np.sign(rho) * max(abs(rho) - alpha * l1, 0) / z
        if np.max(np.abs(w - old)) < 1e-13:
            break
    return w, ym - xm @ w


def yj_loglik(y, lam):
    psi = np.where(y >= 0,
                   np.log1p(y) if abs(lam) < 1e-12 else ((y + 1) ** lam - 1) / lam,
                   -np.log1p(-y) if abs(lam - 2) < 1e-12 else -((1 - y) ** (2 - lam) - 1) / (2 - lam))
    return -len(y) / 2 * np.log(psi.var()) + (lam - 1) * np.sum(np.sign(y) * np.log1p(np.abs(y)))


def test_trend_recovers_a_changepoint_and_brackets():
    weeks = pd.Series(pd.date_range("2020-01-06", periods=120, freq="7D"))
    t = np.arange(120, dtype=float)
    y = 50 + 0.1 * t + np.where(t > 40, 0.4 * (t - 40), 0.0)
    out = fit_series(weeks, pd.Series(y), horizon=2)
    hist = out[~out["is_future"]]
    assert np.max(np.abs(hist["yhat"].to_numpy() - y)) < 1.5
    fut = out[out["is_future"]]
    assert list(fut["week"]) == [dt.date(2022, 4, 25), dt.date(2022, 5, 2)]
    assert abs(fut["yhat"].iloc[0] - (50 + 0.1 * 120 + 0.4 * 80)) < 3
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()


def test_level_model_beats_the_training_mean_on_held_out_weeks(spark, sf001):
    from harvestcast.plans import models
    model, split, _ = models.fit_level_model(spark, sf001)
    mean = split.filter("split = 'train'").agg(F.avg("label")).first()[0]
    test = model.transform(split.filter("split = 'test'")).select("label", "prediction").toPandas()
    assert len(test) > 0
    model_mae = float(np.abs(test["label"] - test["prediction"]).mean())
    mean_mae = float(np.abs(test["label"] - mean).mean())
    assert model_mae < mean_mae


def test_change_features_come_from_earlier_weeks_only(spark):
    """Another price in the last week changes that week's label and no feature."""
    from harvestcast.plans.models import DELTA_FEATURES, delta_feature_table

    def last_rows(last_price):
        rows = [(c, dt.date(2024, 1, 1) + dt.timedelta(weeks=w), last_price if w == 24 else 50.0 + (w * k) % 7, 1.0 + w % 3)
                for k, c in ((3, "A"), (5, "B")) for w in range(25)]
        panel = spark.createDataFrame(rows, "county string, week date, price_mean double, price_std double")
        table = delta_feature_table(panel).filter("week = '2024-06-17'").orderBy("county")
        return table.select(DELTA_FEATURES).collect(), [r["label"] for r in table.collect()]

    features, labels = last_rows(60.0)
    others, other_labels = last_rows(90.0)
    assert len(features) == 2 and features == others
    assert [b - a for a, b in zip(labels, other_labels)] == [30.0, 30.0]
    first = features[0].asDict()
    assert first["pct_1"] == first["m1"] / first["m2"] - 1
