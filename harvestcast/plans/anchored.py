"""Submission anchored on trade prices: learn from grain history, start from the newest observed prices.

The two sources price the same maize on different levels.  A target county's
own trade prices are laid over the end of its history, so the forecast starts on
the level that it is judged on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.sources.tables import utc_date
from harvestcast.operators.grid import grid_calendar
from harvestcast.operators.joins import checked_broadcast
from harvestcast.plans.forecast import anchor_prices, export_rows, write_export_csv
from harvestcast.plans.grain import DEFAULT_GRAIN, grain_rows
from harvestcast.plans.models import change_forecast, change_model_metrics, fit_change_model
from harvestcast.plans.panel import fill_panel
from harvestcast.session import checkpoint_root


def grain_history(spark: SparkSession, base: str, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Weekly county prices: means over the county's markets; missing prices are left out."""
    def number(c: str):
        return F.when(~F.isnan(c), F.col(c))

    return (grain_rows(spark, base, grain)
            .groupBy("county", utc_date(F.col("year_week")).alias("week"))
            .agg(F.avg(number("price_mean")).alias("price_mean"), F.avg(number("price_std")).alias("price_std"))
            .filter("price_mean is not null"))


def anchored_series(history: DataFrame, anchors: DataFrame) -> DataFrame:
    """History with the anchors laid over it: county, week, price_mean, price_std.

    An anchored county's series ends with its last anchor week; anchor prices
    replace the history's in their weeks.  Other counties keep their history; an
    anchored county without history has its anchors alone.
    """
    own = anchors.select("county", "week", F.col("prediction").alias("anchor"))
    ends = checked_broadcast(own.groupBy("county").agg(F.max("week").alias("_end")))
    joined = history.join(own, ["county", "week"], "full").join(ends, "county", "left")
    return joined.filter("_end is null or week <= _end").select(
        "county", "week", F.coalesce("anchor", "price_mean").alias("price_mean"), "price_std")


def anchored_forecast(series: DataFrame, targets: DataFrame, horizons: int = 2):
    """Forecasts of the target counties after their own last week, with the model and its rows by split."""
    panel = fill_panel(grid_calendar(series, ["county"], "week").drop("observed"), []).checkpoint()
    model, rows = fit_change_model(panel)
    # all counties stay in the panel: the national means are inputs
    forecasts = change_forecast(panel, model, horizons, history=series)
    return forecasts.join(checked_broadcast(targets), "county"), model, rows


def submission(anchors: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Observed rows by week and county, then forecasts by county and week, numbered from 0."""
    def part(rows: DataFrame, k: int, places: int | None) -> DataFrame:
        out = export_rows(rows, places=places).withColumn("is_forecast", F.lit(bool(k)))
        return out.withColumn("_county", F.regexp_extract("ID", r"^(.*)_Week_\d+$", 1))

    both = part(anchors, 0, None).unionByName(part(forecasts, 1, 2))
    # a few rows per county of the template: one ordered window numbers them
    order = Window.orderBy("is_forecast", F.when(~F.col("is_forecast"), F.col("week")), "_county", "week")
    return both.select((F.row_number().over(order) - 1).cast("int").alias("position"), "ID", "week", "is_forecast",
                       "Target_RMSE", "Target_MAE")


def _submission(spark: SparkSession, base: str):
    checkpoint_root(spark)
    anchors = anchor_prices(spark, base).checkpoint()
    series = anchored_series(grain_history(spark, base), anchors).checkpoint()
    forecasts, model, rows = anchored_forecast(series, anchors.select("county").distinct())
    return submission(anchors, forecasts), model, rows


def anchored_submission(spark: SparkSession, base: str) -> DataFrame:
    """Six observed and two forecast weeks of each target county, ready for export."""
    return _submission(spark, base)[0]


def run_anchored_submission(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the CSV with its index column; return held-out errors of the model and of no change."""
    rows_out, model, rows = _submission(spark, base)
    write_export_csv(rows_out, f"{out_dir}/anchored_submission", index=True)
    return {r["forecast"]: r.asDict() for r in change_model_metrics(model, rows).collect()}
