"""Recursive forecasts from the latest state of each series, and exports.

A forecast never loops over series on the driver: the state of every series
is one row, and a recursion over horizons is a SQL ``aggregate`` over a
``sequence`` inside that row, so all series advance in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.functions.calendar import iso_week
from harvestcast.functions.text import rint_round
from harvestcast.operators.joins import checked_broadcast
from harvestcast.plans.grain import bounds
from harvestcast.plans.ingest import CLEAN_TRADE_SQL, trade_quote_ingest
from harvestcast.plans.panel import COUNTY_PANEL_SQL, weekly_panel_build
from harvestcast.plans.reconcile import TRADE_CLASS
from harvestcast.sources.tables import read_table


def series_state(panel: DataFrame, key: str = "county", week: str = "week",
                 value: str = "price_mean") -> DataFrame:
    """Latest week and the three newest values per series, newest first;
    a short series repeats its oldest value."""
    w = Window.partitionBy(key).orderBy(week)
    v1 = F.col(value)
    v2 = F.coalesce(F.lag(value, 1).over(w), v1)
    v3 = F.coalesce(F.lag(value, 2).over(w), v2)
    rows = panel.select(key, week, F.struct(F.col(week).alias("last_week"), v1.alias("v1"),
                                            v2.alias("v2"), v3.alias("v3")).alias("_s"))
    return rows.groupBy(key).agg(F.max_by("_s", week).alias("_s")).select(key, "_s.*")


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    return series_state(weekly_panel_build(spark, base))


def two_step(state: DataFrame, b: float = 1.0, w=(0.1, 0.4, 0.3, 0.2)) -> DataFrame:
    def f(x0, x1, x2, x3):
        return F.lit(b) + w[0] * x0 + w[1] * x1 + w[2] * x2 + w[3] * x3
    p1 = f(F.col("v1"), F.col("v1"), F.col("v2"), F.col("v3"))
    out = state.withColumn("p1", p1)
    p2 = f(F.col("p1"), F.col("p1"), F.col("v1"), F.col("v2"))
    return out.select("county", F.date_add("last_week", 7).alias("week_1"), "p1",
                      F.date_add("last_week", 14).alias("week_2"), p2.alias("p2"))


def forecast_two_step(spark: SparkSession, base: str) -> DataFrame:
    return two_step(latest_state(spark, base))


def recurse_until(state: DataFrame, end=None, b: float = 1.0, w=(0.5, 0.3, 0.2),
                  default_days: int = 28) -> DataFrame:
    """p_h = b + w1*l1 + w2*l2 + w3*l3 over the three newest values, from the
    latest week of any series until origin + 7h reaches ``end``."""
    # one row per series: the global origin is a max over a small table
    origin = F.max("last_week").over(Window.partitionBy())
    s = state.withColumn("_origin", origin)
    end_col = F.date_add("_origin", default_days) if end is None else F.lit(end).cast("date")
    steps = F.ceil(F.datediff(end_col, F.col("_origin")) / 7).cast("int")
    s = s.withColumn("_n", F.greatest(steps, F.lit(0)))
    init = "named_struct('l1', v1, 'l2', v2, 'l3', v3, 'p', cast(array() as array<double>))"
    step = (f"named_struct('l1', {b} + {w[0]} * acc.l1 + {w[1]} * acc.l2 + {w[2]} * acc.l3, "
            "'l2', acc.l1, 'l3', acc.l2, "
            f"'p', concat(acc.p, array({b} + {w[0]} * acc.l1 + {w[1]} * acc.l2 + {w[2]} * acc.l3)))")
    preds = F.expr(f"aggregate(sequence(1, greatest(_n, 1)), {init}, (acc, h) -> "
                   f"CASE WHEN h <= _n THEN {step} ELSE acc END).p")
    return (s.select("county", "_origin", F.posexplode(preds).alias("_i", "prediction"))
            .select("county", F.date_add("_origin", (F.col("_i") + 1) * 7).alias("week"),
                    (F.col("_i") + 1).cast("int").alias("horizon"), "prediction"))


def forecast_until(spark: SparkSession, base: str, end=None) -> DataFrame:
    return recurse_until(latest_state(spark, base), end)


def clip_col(x, lo, hi):
    """Clamp into [lo, hi]; a null bound leaves that side open."""
    x, lo, hi = F.col(x) if isinstance(x, str) else x, F.col(lo), F.col(hi)
    lower = F.when(lo.isNotNull() & (x < lo), lo).otherwise(x)
    return F.when(hi.isNotNull() & (lower > hi), hi).otherwise(lower)


def delta_clipped(panel: DataFrame, c0: float = 0.0, c1: float = 0.5) -> DataFrame:
    """Two steps of level = previous + c0 + c1 * (previous - one before),
    each clipped to the county's [min - std, max + std]."""
    state = series_state(panel)
    bnd = bounds(panel, ["county"], "price_mean").select("county", "lo", "hi")
    s = state.join(bnd, "county", "left")
    s = s.withColumn("p1", clip_col(F.col("v1") + c0 + c1 * (F.col("v1") - F.col("v2")), "lo", "hi"))
    s = s.withColumn("p2", clip_col(F.col("p1") + c0 + c1 * (F.col("p1") - F.col("v1")), "lo", "hi"))
    out = s.select("county", "last_week", F.explode(F.array(
        F.struct(F.lit(1).alias("horizon"), F.col("p1").alias("prediction")),
        F.struct(F.lit(2).alias("horizon"), F.col("p2").alias("prediction")))).alias("f"))
    return out.select("county", F.date_add("last_week", F.col("f.horizon") * 7).alias("week"),
                      F.col("f.horizon").cast("int").alias("horizon"), "f.prediction")


def forecast_delta_clipped(spark: SparkSession, base: str) -> DataFrame:
    return delta_clipped(weekly_panel_build(spark, base))


def export_rows(forecast: DataFrame, value: str = "prediction", places: int | None = 2) -> DataFrame:
    """ID = {county}_Week_{ISO week, unpadded}; the value in both targets."""
    v = rint_round(value, places) if places is not None else F.col(value)
    return forecast.select(
        F.concat(F.col("county"), F.lit("_Week_"), iso_week("week").cast("string")).alias("ID"),
        "week", v.alias("Target_RMSE"), v.alias("Target_MAE"))


def export_ids(spark: SparkSession, base: str) -> DataFrame:
    return export_rows(forecast_delta_clipped(spark, base))


def template_counties(template: DataFrame) -> DataFrame:
    return template.select(F.regexp_extract("ID", r"^(.*)_Week_\d+$", 1).alias("county")).distinct()


def anchor_prices(spark: SparkSession, base: str, anchor_weeks: int = 6) -> DataFrame:
    """The latest weekly trade prices of each target county: county, week, prediction (the observed price)."""
    targets = checked_broadcast(template_counties(read_table(spark, base, "export_template")))
    trade = (trade_quote_ingest(spark, base)
             .filter(F.col("commodity_classification") == TRADE_CLASS)
             .groupBy("county", "week").agg(F.avg("price_kg").alias("prediction"))
             .join(targets, "county"))
    newest = F.row_number().over(Window.partitionBy("county").orderBy(F.col("week").desc()))
    return trade.withColumn("_r", newest).filter(F.col("_r") <= anchor_weeks).drop("_r")


def export_with_actuals(spark: SparkSession, base: str, anchor_weeks: int = 6) -> DataFrame:
    """The anchor window (latest observed trade prices of each target county,
    unrounded) followed by the formatted forecasts, with a 0-based position."""
    targets = checked_broadcast(template_counties(read_table(spark, base, "export_template")))
    observed = export_rows(anchor_prices(spark, base, anchor_weeks), places=None).withColumns(
        {"_part": F.lit(0), "_county": F.regexp_extract("ID", r"^(.*)_Week_\d+$", 1)})
    fc = (forecast_delta_clipped(spark, base).join(targets, "county"))
    forecasts = export_rows(fc).withColumns(
        {"_part": F.lit(1), "_county": F.regexp_extract("ID", r"^(.*)_Week_\d+$", 1)})
    both = observed.unionByName(forecasts)
    # the export is bounded by the template; one ordered window numbers it
    pos = F.row_number().over(Window.orderBy("_part", "_county", "week")) - 1
    return both.select(pos.cast("int").alias("position"), "ID", "week", "Target_RMSE", "Target_MAE")


def template_merge(spark: SparkSession, base: str, skip: int = 10) -> DataFrame:
    """New forecast rows, then the template's own rows from position ``skip``."""
    template = read_table(spark, base, "export_template").select(
        "*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_i"))
    targets = checked_broadcast(template_counties(template.select("ID")))
    fc = export_rows(forecast_delta_clipped(spark, base).join(targets, "county")).select(
        F.lit(0).alias("_part"), F.col("ID").alias("_county_id"), "week",
        F.lit(None).cast("string").alias("_f"), F.lit(None).cast("long").alias("_i"),
        "ID", "Target_RMSE", "Target_MAE")
    fc = fc.withColumn("_county_id", F.regexp_extract("ID", r"^(.*)_Week_\d+$", 1))
    stored = template.withColumn("_t", F.row_number().over(Window.orderBy("_f", "_i")) - 1)
    kept = stored.filter(F.col("_t") >= skip).select(
        F.lit(1).alias("_part"), F.lit(None).cast("string").alias("_county_id"),
        F.lit(None).cast("date").alias("week"), "_f", "_i", "ID", "Target_RMSE", "Target_MAE")
    both = fc.unionByName(kept)
    pos = F.row_number().over(Window.orderBy("_part", "_county_id", "week", "_f", "_i")) - 1
    return both.select(pos.cast("int").alias("position"), "ID", "Target_RMSE", "Target_MAE")


def write_export_csv(df: DataFrame, path: str, index: bool = False) -> None:
    """One CSV file with header ID, Target_RMSE, Target_MAE, in position order.

    With ``index``, the position comes first, in a column without a name.
    """
    columns = ["ID", "Target_RMSE", "Target_MAE"]
    if index:
        columns = [F.col("position").alias(""), *columns]
    (df.orderBy("position").select(*columns).coalesce(1)
     .write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path))


_PANEL = f"p AS ({COUNTY_PANEL_SQL})"

LATEST_STATE_SQL = f"""
WITH {_PANEL},
l AS (SELECT county, week, price_mean AS v1,
        coalesce(lag(price_mean, 1) OVER w, price_mean) AS v2,
        coalesce(lag(price_mean, 2) OVER w, lag(price_mean, 1) OVER w, price_mean) AS v3,
        row_number() OVER (PARTITION BY county ORDER BY week DESC) AS rn
      FROM p WINDOW w AS (PARTITION BY county ORDER BY week))
SELECT county, week AS last_week, v1, v2, v3 FROM l WHERE rn = 1
"""

FORECAST_TWO_STEP_SQL = f"""
WITH s AS ({LATEST_STATE_SQL}),
a AS (SELECT *, 1 + 0.1 * v1 + 0.4 * v1 + 0.3 * v2 + 0.2 * v3 AS p1 FROM s)
SELECT county, CAST(last_week + 7 AS DATE) AS week_1, p1, CAST(last_week + 14 AS DATE) AS week_2,
  1 + 0.1 * p1 + 0.4 * p1 + 0.3 * v1 + 0.2 * v2 AS p2 FROM a
"""

FORECAST_UNTIL_SQL = f"""
WITH RECURSIVE s AS ({LATEST_STATE_SQL}),
o AS (SELECT *, max(last_week) OVER () AS origin FROM s),
r AS (SELECT county, origin, 1 AS h, 1 + 0.5 * v1 + 0.3 * v2 + 0.2 * v3 AS p, v1 AS l2, v2 AS l3 FROM o
      UNION ALL
      SELECT county, origin, h + 1, 1 + 0.5 * p + 0.3 * l2 + 0.2 * l3, p, l2 FROM r WHERE h < 4)
SELECT county, CAST(origin + 7 * h AS DATE) AS week, h AS horizon, p AS prediction FROM r
"""

FORECAST_DELTA_CLIPPED_SQL = f"""
WITH {_PANEL}, s AS ({LATEST_STATE_SQL}),
b AS (SELECT county, min(price_mean) - stddev_samp(price_mean) AS lo,
        max(price_mean) + stddev_samp(price_mean) AS hi FROM p WHERE price_mean IS NOT NULL GROUP BY county),
j AS (SELECT s.*, b.lo, b.hi, v1 + 0.5 * (v1 - v2) AS r1 FROM s LEFT JOIN b USING (county)),
c1 AS (SELECT *, CASE WHEN hi IS NOT NULL AND (CASE WHEN lo IS NOT NULL AND r1 < lo THEN lo ELSE r1 END) > hi
           THEN hi ELSE (CASE WHEN lo IS NOT NULL AND r1 < lo THEN lo ELSE r1 END) END AS p1 FROM j),
c2 AS (SELECT *, p1 + 0.5 * (p1 - v1) AS r2 FROM c1),
c3 AS (SELECT *, CASE WHEN hi IS NOT NULL AND (CASE WHEN lo IS NOT NULL AND r2 < lo THEN lo ELSE r2 END) > hi
           THEN hi ELSE (CASE WHEN lo IS NOT NULL AND r2 < lo THEN lo ELSE r2 END) END AS p2 FROM c2)
SELECT county, CAST(last_week + 7 AS DATE) AS week, 1 AS horizon, p1 AS prediction FROM c3
UNION ALL
SELECT county, CAST(last_week + 14 AS DATE), 2, p2 FROM c3
"""

EXPORT_IDS_SQL = f"""
WITH f AS ({FORECAST_DELTA_CLIPPED_SQL})
SELECT county || '_Week_' || CAST(weekofyear(week) AS VARCHAR) AS ID, week,
  round_even(prediction, 2) AS Target_RMSE, round_even(prediction, 2) AS Target_MAE FROM f
"""

EXPORT_WITH_ACTUALS_SQL = f"""
WITH f AS ({FORECAST_DELTA_CLIPPED_SQL}), trade AS ({CLEAN_TRADE_SQL}),
t AS (SELECT DISTINCT regexp_extract(ID, '^(.*)_Week_\\d+$', 1) AS county FROM export_template),
tv AS (SELECT county, week, avg(price_kg) AS v FROM trade
       WHERE commodity_classification = 'Dry_White_Maize' AND county IN (SELECT county FROM t) GROUP BY ALL),
obs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY county ORDER BY week DESC) AS rn FROM tv)
        WHERE rn <= 6),
u AS (SELECT 0 AS part, county, week, v FROM obs
      UNION ALL SELECT 1, county, week, round_even(prediction, 2) FROM f WHERE county IN (SELECT county FROM t))
SELECT CAST(row_number() OVER (ORDER BY part, county, week) - 1 AS INTEGER) AS position,
  county || '_Week_' || CAST(weekofyear(week) AS VARCHAR) AS ID, week, v AS Target_RMSE, v AS Target_MAE
FROM u
"""
