"""Neighbour lookups and fills on a few places whose distances are known."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from harvestcast.functions.geo import EARTH_RADIUS_KM
from harvestcast.plans.geo import fill_from_neighbours, nearest_k, pairs_within

DEGREE_KM = 111.1949


def test_pairs_cross_the_date_line_and_keep_shared_points(spark):
    sites = [(1, "a", 0.0, 179.9), (2, "b", 0.0, -179.9), (3, "c", 0.0, 179.9), (4, "d", 1.0, 179.9), (5, "e", 90.0, 0.0)]
    points = spark.createDataFrame(sites, "market_id long, market string, latitude double, longitude double")

    def pairs(radius):
        return {(r["market_id"], r["other_id"]): r["km"] for r in pairs_within(points, radius).collect()}

    near = pairs(0.2 * DEGREE_KM + 0.001)
    assert set(near) == {(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1)}
    assert near[1, 3] == 0 and near[1, 2] == near[2, 1] == pytest.approx(0.2 * DEGREE_KM, abs=1e-3)
    assert set(pairs(0.0)) == {(1, 3), (3, 1)}
    assert set(near) < set(pairs(120.0))
    assert len(pairs(30000.0)) == 20


def test_gap_takes_the_nearest_observed_price(spark):
    week, later = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    counties = spark.createDataFrame([("Near", 0.0, 1.0), ("Also", 0.0, -1.0), ("Far", 0.0, 5.0), ("Gap", 0.0, 0.0)],
                                     "county string, latitude double, longitude double")
    cells = [("Near", week, 10.0), ("Also", week, 20.0), ("Far", week, 30.0), ("Gap", week, None),
             ("Near", later, None), ("Also", later, None), ("Far", later, 40.0), ("Gap", later, None)]
    grid = spark.createDataFrame([("Maize", *c) for c in cells], "commodity string, county string, week date, price_mean double")
    got = {(r["county"], r["week"]): (r["price"], r["source_county"], round(r["km"], 2))
           for r in fill_from_neighbours(grid, counties, ["commodity"]).collect()}
    assert got[("Gap", week)] == (20.0, "Also", 111.19)  # as near as Near, first by name
    assert got[("Near", week)] == (10.0, "Near", 0.0)
    assert got[("Gap", later)] == (40.0, "Far", 555.97)  # prices lent to others are never lent on


def test_nearest_markets_of_a_crowded_town(spark):
    """100,000 markets within a few kilometres, 20,000 at one point and some far
    out; markets of each kind are compared with all others."""
    rng = np.random.default_rng(5)
    lat = np.concatenate([rng.normal(-1.3, 0.01, 100_000), np.full(20_000, -1.31), rng.uniform(-4, 4, 200)])
    lon = np.concatenate([rng.normal(36.8, 0.01, 100_000), np.full(20_000, 36.81), rng.uniform(34, 41, 200)])
    names = rng.permutation(len(lat))
    rows = spark.createDataFrame([(i, f"m{names[i]:06}", float(lat[i]), float(lon[i])) for i in range(len(lat))],
                                 "market_id long, market string, latitude double, longitude double")
    probes = [*range(0, 100_000, 5_000), *range(100_000, 120_000, 4_000), *range(120_000, 120_200, 20)]
    near = nearest_k(rows, 3)
    assert near.count() == 3 * len(lat)
    got = {}
    for r in near.filter(near.market_id.isin(probes)).orderBy("market_id", "rank").collect():
        got.setdefault(r["market_id"], []).append(r["other_id"])
    p, q = np.radians(lat), np.radians(lon)
    for i in probes:
        a = np.sin((p - p[i]) / 2) ** 2 + np.cos(p) * np.cos(p[i]) * np.sin((q - q[i]) / 2) ** 2
        km = np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(a)), 3)
        km[i] = np.inf
        assert got[i] == np.lexsort((names, km))[:3].tolist()
