"""Iterative imputation of the week x market price matrix.

Start from each market's mean, then for up to ``rounds`` rounds regress every
market's prices on those of all other markets (ridge, with intercept) and
replace its missing cells by the fitted values; observed cells never change.

The matrix is stored as one row per market.  A ridge fit needs either the
products of all pairs of markets or those of all pairs of weeks; weeks are
bounded by the calendar and markets are not, so each round sums the week x week
products over the markets.  Their eigenvectors, shipped to every task, give the
fit of any market from its own row: leaving that market out of the sum changes it
by one outer product (Sherman-Morrison).  No task holds more than the week x
week products and a batch of markets.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.plans.grain import DEFAULT_GRAIN, calendar_series
from harvestcast.session import staged

MATRIX = "market_id long, observed array<boolean>, filled array<double>, change double"


def market_rows(cells: DataFrame, weeks: list[date]) -> DataFrame:
    """One row per market with a price for each of ``weeks``; missing ones get the market's mean."""
    place = {week: i for i, week in enumerate(weeks)}

    def start(batches):
        for pdf in batches:
            rows = []
            for market, own in zip(pdf["market_id"], pdf["cells"]):
                x = np.full(len(weeks), np.nan)
                for cell in own:
                    if cell["price_mean"] is not None:
                        x[place[cell["week"]]] = cell["price_mean"]
                seen = ~np.isnan(x)
                rows.append((market, seen, np.where(seen, x, x[seen].mean() if seen.any() else 0.0), None))
            yield pd.DataFrame(rows, columns=["market_id", "observed", "filled", "change"])

    return cells.groupBy("market_id").agg(F.collect_list(F.struct("week", "price_mean")).alias("cells")).mapInPandas(
        start, MATRIX)


def week_products(matrix: DataFrame, n_weeks: int) -> np.ndarray:
    """Products of every two weeks' prices, each market less its mean, summed over the markets."""
    def partial(batches):
        total = np.zeros((n_weeks, n_weeks))
        for pdf in batches:
            x = np.stack(pdf["filled"]) if len(pdf) else np.zeros((0, n_weeks))
            x = x - x.mean(axis=1, keepdims=True)
            total += x.T @ x
        yield pd.DataFrame({"week": range(n_weeks), "products": [row.tobytes() for row in total]})

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(row) for row in parts["products"])
        return pd.DataFrame({"week": [key[0]], "products": [total.tobytes()]})

    schema = "week int, products binary"
    rows = matrix.select("filled").mapInPandas(partial, schema).groupBy("week").applyInPandas(add, schema).collect()
    total = np.zeros((n_weeks, n_weeks))
    for row in rows:
        total[row["week"]] = np.frombuffer(row["products"])
    return total


def impute_matrix(matrix: DataFrame, n_weeks: int, rounds: int = 10, ridge: float = 1e-3,
                  tol: float = 1e-6) -> DataFrame:
    """Refit the missing cells of ``market_rows`` until none changes by ``tol`` or more."""
    matrix = staged(matrix, "price-matrix")
    weight = ridge * n_weeks
    for _ in range(rounds):
        values, vectors = np.linalg.eigh(week_products(matrix, n_weeks))
        scale = np.maximum(values, 0.0) + weight

        def update(batches, vectors=vectors, scale=scale):
            for pdf in batches:
                if pdf.empty:
                    continue
                x, seen = np.stack(pdf["filled"]), np.stack(pdf["observed"]).astype(bool)
                along = (x - x.mean(axis=1, keepdims=True)) @ vectors
                part = along / scale
                # what the other markets leave unexplained of this one
                rest = weight * (part @ vectors.T) / (1.0 - (along * part).sum(axis=1, keepdims=True))
                new = np.where(seen, x, x - rest)
                yield pdf.assign(filled=list(new), change=np.abs(new - x).max(axis=1))

        matrix = staged(matrix.mapInPandas(update, MATRIX), "price-matrix")
        if (matrix.agg(F.max("change")).first()[0] or 0.0) < tol:
            break
    return matrix


def fill_iterative(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN,
                   rounds: int = 10) -> DataFrame:
    """Long output: market_id, week, observed, filled."""
    cells = calendar_series(spark, base, grain).select("market_id", "week", "price_mean")
    weeks = sorted(r[0] for r in cells.select("week").distinct().collect())
    if not weeks:
        return spark.createDataFrame([], "market_id long, week date, observed boolean, filled double")
    filled = impute_matrix(market_rows(cells, weeks), len(weeks), rounds)
    cell = F.explode(F.arrays_zip(F.lit(weeks).alias("week"), "observed", "filled")).alias("cell")
    return filled.select("market_id", cell).select("market_id", "cell.week", "cell.observed", "cell.filled")
