"""Per-series trend and seasonality forecasts, one model per series.

Series are formed with Spark aggregates; ``applyInPandas`` then fits every
series in parallel, one group per task slot, each group a few hundred weekly
values at most (its weeks, not its quotes).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.operators.trend import fit_series, series_forecaster
from harvestcast.plans.panel import DEFAULT_CLASS, weekly_median_price
from harvestcast.sources.tables import read_table, utc_date

OUT = "week date, is_future boolean, yhat double, yhat_lower double, yhat_upper double"


def forecast_series(series: DataFrame, keys: list[str], week: str, value: str,
                    horizon: int, min_points: int = 1) -> DataFrame:
    """Fit each series (rows with a value) and score its weeks plus ``horizon``."""
    rows = series.filter(F.col(value).isNotNull())
    if min_points > 1:
        counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        rows = rows.join(counts.filter(F.col("_n") >= min_points).select(*keys), keys)
    key_types = ", ".join(f"{k} {dict(series.dtypes)[k]}" for k in keys)
    fn = series_forecaster(keys, week, value, horizon)
    return rows.select(*keys, week, value).groupBy(*keys).applyInPandas(fn, f"{key_types}, {OUT}")


def trend_seasonal_forecast(spark: SparkSession, base: str,
                            classification: str = DEFAULT_CLASS) -> DataFrame:
    medians = weekly_median_price(spark, base, classification)
    return forecast_series(medians, ["county"], "week", "median_price", horizon=1)


def all_series_trend_forecast(spark: SparkSession, base: str, horizon: int = 4,
                              min_points: int = 10) -> DataFrame:
    rows = read_table(spark, base, "weekly_grain_stats").select(
        "grain", "market_id", utc_date(F.col("year_week")).alias("week"), "price_median")
    return forecast_series(rows, ["grain", "market_id"], "week", "price_median", horizon,
                           min_points)


BACKTEST = "week date, horizon int, yhat double, yhat_lower double, yhat_upper double"
AHEAD = 4


def trend_forecast_backtest(spark: SparkSession, base: str, origins: int = 6, min_points: int = 10) -> DataFrame:
    """Forecasts of held-out weeks, one to four weeks after each of the latest origins, beside the actual prices.

    Origins lie four weeks apart, so every held-out week is forecast once.  Each
    series and origin is fitted on its own, from the weeks up to the origin.
    """
    median = F.when(~F.isnan("price_median"), F.col("price_median"))
    rows = read_table(spark, base, "weekly_grain_stats").select(
        "grain", "market_id", utc_date(F.col("year_week")).alias("week"), median.alias("actual"))
    keys = ["grain", "market_id"]
    last = rows.groupBy(*keys).agg(F.max("week").alias("last"))
    points = F.transform(F.sequence(F.lit(1), F.lit(origins)), lambda k: F.date_sub("last", (k * 7 * AHEAD).cast("int")))
    known = (rows.filter("actual is not null").join(last, keys)
             .withColumn("origin", F.explode(F.filter(points, lambda o: o >= F.col("week")))))

    def run(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        origin = key[2]
        if len(own) < min_points:
            return pd.DataFrame(columns=[*keys, "week", "horizon", "yhat", "yhat_lower", "yhat_upper"])
        # the newest price may be older than the origin
        out = fit_series(own["week"], own["actual"], (origin - own["week"].max()).days // 7 + AHEAD)
        out["horizon"] = [(w - origin).days // 7 for w in out["week"]]
        out = out[out["is_future"] & (out["horizon"] > 0)]
        return out.assign(grain=key[0], market_id=key[1])[[*keys, "week", "horizon", "yhat", "yhat_lower", "yhat_upper"]]

    forecasts = known.select(*keys, "origin", "week", "actual").groupBy(*keys, "origin").applyInPandas(
        run, f"grain string, market_id long, {BACKTEST}")
    return rows.filter("actual is not null").join(forecasts, [*keys, "week"]).select(
        *keys, "week", "horizon", "actual", "yhat", "yhat_lower", "yhat_upper")


def interval_metrics(rows: DataFrame) -> DataFrame:
    """MAE, RMSE and the share of actual prices inside the interval, per horizon."""
    error = F.col("actual") - F.col("yhat")
    return rows.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.col("actual").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("int")).alias("inside"))


def run_trend_forecast_backtest(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the forecasts and their errors per horizon."""
    trend_forecast_backtest(spark, base).write.mode("overwrite").parquet(f"{out_dir}/trend_backtest")
    interval_metrics(spark.read.parquet(f"{out_dir}/trend_backtest")).write.mode("overwrite").parquet(
        f"{out_dir}/trend_backtest_metrics")
