"""Backtest of the price-change model: forecasts made from past weeks as they were known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.operators.grid import grid_observed_weeks
from harvestcast.plans.ingest import survey_quote_ingest
from harvestcast.plans.models import change_forecast, fit_change_model
from harvestcast.plans.panel import DEFAULT_CLASS, fill_panel, weekly_county_stats
from harvestcast.plans.reconcile import metrics_frame
from harvestcast.session import checkpoint_root

HORIZONS = 2
VALIDATION, TEST = 12, 6


def panels_as_of(seen: DataFrame, origins: list) -> DataFrame:
    """For each origin week, the filled panel of what was reported up to it.

    Each panel is filled from its own weeks alone, so nothing later reaches a
    forecast through gap fills, county medians or clip bounds.  The work grows with the
    number of origins times the panel, not with the quotes.
    """
    known = seen.withColumn("origin", F.explode(F.filter(F.array(*map(F.lit, origins)), lambda o: o >= F.col("week"))))
    return fill_panel(grid_observed_weeks(known, ["origin"], "county", "week"), ["origin"])


def backtest(seen: DataFrame) -> DataFrame:
    """Forecasts of the newest weeks beside actual prices and the forecast that nothing changes.

    ``seen`` has county, week, price_mean and price_std of the reported weeks.
    The model is fitted once, on the weeks before all held-out ones.
    """
    held = VALIDATION + TEST
    newest = seen.select("week").distinct().orderBy(F.desc("week")).limit(held + HORIZONS).collect()
    weeks = sorted(r["week"] for r in newest)
    first = weeks[-held:][0]
    before = seen.filter(F.col("week") < F.lit(first))
    model, _ = fit_change_model(fill_panel(grid_observed_weeks(before, [], "county", "week"), []), test_weeks=0)
    steps = [(weeks[i - h], weeks[i], h, "test" if i >= len(weeks) - TEST else "validation")
             for i in range(max(len(weeks) - held, 0), len(weeks)) for h in range(1, HORIZONS + 1) if i >= h]
    origins = sorted({s[0] for s in steps})
    forecasts = change_forecast(panels_as_of(seen, origins), model, HORIZONS, ["origin"]).drop("week")
    plan = F.broadcast(seen.sparkSession.createDataFrame(steps, "origin date, week date, horizon int, split string"))
    last = (seen.join(plan.select("origin").distinct(), F.col("week") <= F.col("origin"))
            .groupBy("origin", "county").agg(F.max_by("price_mean", "week").alias("no_change")))
    actual = seen.select("county", "week", F.col("price_mean").alias("actual")).join(plan, "week")
    return (actual.join(last, ["origin", "county"]).join(forecasts, ["origin", "county", "horizon"])
            .select("county", "week", "horizon", "split", "actual", "no_change", "prediction"))


def change_model_backtest(spark: SparkSession, base: str, classification: str = DEFAULT_CLASS) -> DataFrame:
    """The price-change model on the 18 newest weeks, one and two weeks ahead."""
    clean = survey_quote_ingest(spark, base).filter(F.col("classification") == classification)
    checkpoint_root(spark)
    return backtest(weekly_county_stats(clean, []).filter("price_mean is not null").checkpoint())


def backtest_metrics(rows: DataFrame) -> DataFrame:
    """MAE, RMSE, R2 and MAPE of the model and of no change, per split and horizon."""
    named = rows.withColumn("part", F.concat_ws(" ", "split", "horizon"))
    each = [metrics_frame(named, "actual", c, "part").filter("grp != 'ALL'").withColumn("forecast", F.lit(c))
            for c in ("prediction", "no_change")]
    part = F.split("grp", " ")
    return each[0].unionByName(each[1]).select(
        part[0].alias("split"), part[1].cast("int").alias("horizon"), "forecast", "n", "mae", "rmse", "r2", "mape")


def run_change_model_backtest(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the forecasts and their errors; return the errors."""
    change_model_backtest(spark, base).write.mode("overwrite").parquet(f"{out_dir}/change_model_backtest")
    rows = spark.read.parquet(f"{out_dir}/change_model_backtest")
    backtest_metrics(rows).write.mode("overwrite").parquet(f"{out_dir}/change_model_backtest_metrics")
    return spark.read.parquet(f"{out_dir}/change_model_backtest_metrics")
