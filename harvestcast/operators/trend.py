"""Piecewise-linear trend plus yearly seasonality, fitted per series.

After Taylor and Letham (2018): time is scaled to [0, 1] and values by their
largest magnitude; up to 25 trend changepoints sit evenly over the first
``changepoint_range`` of the rows, with an L1 penalty standing for the
Laplace(prior_scale) prior on rate changes; order-10 yearly Fourier terms are
added only with two years of history.  The penalised least squares problem is
solved by proximal gradient steps in NumPy.  80% intervals have a closed form
(``forecast_variance``) and widen with the horizon.

Spark groups rows by series and runs ``fit_series`` on each group with
``applyInPandas``; a group is one series of at most a few hundred weeks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

Z80 = 1.2815515655446004  # two-sided 80% normal quantile
YEAR_DAYS = 365.25


def _design(days: np.ndarray, t: np.ndarray, cps: np.ndarray, yearly: bool, order: int = 10):
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in cps]
    n_trend = len(cols)
    if yearly:
        for k in range(1, order + 1):
            arg = 2 * np.pi * k * days / YEAR_DAYS
            cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols), n_trend


def _solve(X, y, l1_mask, lam1, lam2_mask, lam2, iters: int = 3000):
    n = len(y)
    L = np.linalg.norm(X, 2) ** 2 / n + lam2 + 1e-12
    gram, target = X.T @ X / n, X.T @ y / n
    beta = np.linalg.lstsq(gram + 1e-6 * np.eye(X.shape[1]), target, rcond=None)[0]
    beta[l1_mask] = 0.0
    step = 1.0 / L
    # a gradient step is one product with a matrix of the coefficients' size, however many weeks there are
    keep = np.eye(X.shape[1]) - step * (gram + lam2 * np.diag(lam2_mask))
    add = step * target
    thr = np.where(l1_mask, step * lam1, 0.0)
    for i in range(iters):
        nb = keep @ beta + add
        nb -= np.minimum(np.maximum(nb, -thr), thr)
        done = i % 10 == 9 and np.abs(nb - beta).max() < 1e-10
        beta = nb
        if done:
            break
    return beta


def forecast_variance(X, y, beta, ahead, cps, season, lam2, t_ahead) -> tuple[float, np.ndarray]:
    """Residual variance, and the variance of forecasts (scaled values, time from 1 on).

    A forecast adds to the noise the uncertainty of the coefficients in use and that
    of rate changes still to come: as frequent and as large as the fitted ones.
    Where residuals follow the one before, fewer of them count as independent.
    """
    used = np.abs(beta) > 0
    away = y - X @ beta
    noise = float(away @ away) / max(len(X) - int(used.sum()), 1)
    follow = float(np.clip(away[1:] @ away[:-1] / max(away @ away, 1e-300), 0.0, 0.9))
    inverse = np.linalg.pinv(X[:, used].T @ X[:, used] + lam2 * np.diag(season[used]))
    fitted = noise * (1 + follow) / (1 - follow) * np.einsum("ij,jk,ik->i", ahead[:, used], inverse, ahead[:, used])
    changes = 0.0
    if len(cps):
        usual = np.abs(beta[2:2 + len(cps)]).mean()
        changes = 2 * usual ** 2 * len(cps) / max(cps[-1], 1e-9) * (t_ahead - 1) ** 3 / 3
    return noise, np.maximum.accumulate(noise + fitted + changes)


def fit_series(weeks: pd.Series, values: pd.Series, horizon: int = 1,
               changepoint_range: float = 0.5, prior_scale: float = 0.3,
               n_changepoints: int = 25) -> pd.DataFrame:
    """Fitted values for the history weeks and ``horizon`` following Mondays."""
    order = np.argsort(weeks.values)
    wk = pd.to_datetime(weeks.values[order])
    y_raw = values.values[order].astype(float)
    days = ((wk - wk[0]) / np.timedelta64(1, "D")).astype(float)
    future = wk[-1] + pd.to_timedelta(7 * np.arange(1, horizon + 1), unit="D")
    fdays = ((future - wk[0]) / np.timedelta64(1, "D")).astype(float)
    span = days[-1] if days[-1] > 0 else 1.0
    t, ft = days / span, fdays / span
    scale = np.max(np.abs(y_raw)) or 1.0
    y = y_raw / scale
    hist = int(np.floor(len(y) * changepoint_range))
    k = min(n_changepoints, max(hist - 1, 0))
    cps = t[np.round(np.linspace(0, hist - 1, k + 1)).astype(int)[1:]] if k > 0 else np.array([])
    yearly = days[-1] >= 2 * YEAR_DAYS
    X, n_trend = _design(days, t, cps, yearly)
    FX, _ = _design(fdays, ft, cps, yearly)
    p = X.shape[1]
    l1_mask = np.zeros(p, dtype=bool)
    l1_mask[2:n_trend] = True
    season = np.zeros(p)
    season[n_trend:] = 1.0
    # noise level from a lightly penalised fit sets the weight of the priors
    base = np.linalg.lstsq(X.T @ X + 1e-3 * np.eye(p), X.T @ y, rcond=None)[0]
    sigma2 = max(float(np.mean((y - X @ base) ** 2)), 1e-8)
    beta = _solve(X, y, l1_mask, sigma2 / prior_scale / len(y), season, sigma2 / 100.0 / len(y))
    fit_h = X @ beta * scale
    fit_f = FX @ beta * scale
    noise, ahead = forecast_variance(X, y, beta, FX, cps, season, sigma2 / 100.0, ft)
    width = Z80 * scale * np.sqrt(np.concatenate([np.full(len(y), noise), ahead]))
    out = pd.DataFrame({
        "week": np.concatenate([wk.values, future.values]),
        "is_future": [False] * len(wk) + [True] * horizon,
        "yhat": np.concatenate([fit_h, fit_f])})
    out["yhat_lower"] = out["yhat"] - width
    out["yhat_upper"] = out["yhat"] + width
    out["week"] = pd.to_datetime(out["week"]).dt.date
    return out


def series_forecaster(keys: list[str], week: str, value: str, horizon: int, **kw):
    """A function for ``applyInPandas`` over one series' rows."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf[value].notna()]
        if pdf.empty:
            return pd.DataFrame(columns=[*keys, "week", "is_future", "yhat", "yhat_lower",
                                         "yhat_upper"])
        out = fit_series(pdf[week], pdf[value], horizon, **kw)
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "week", "is_future", "yhat", "yhat_lower", "yhat_upper"]]
    return run
