"""Change, volatility and surge features of the filled county panel.

All columns of one query come from one window specification (county by
week), so the panel is shuffled and sorted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.operators import windows as W
from harvestcast.plans.panel import COUNTY_PANEL_SQL, weekly_panel_build

KEYS = ["county"]


def with_jumps(panel: DataFrame) -> DataFrame:
    return panel.withColumns({
        "jump": W.jump("price_mean", KEYS, "week"),
        **{f"pct_{n}": W.pct_change("price_mean", KEYS, "week", n) for n in (1, 2, 4)}})


def with_rolling(panel: DataFrame) -> DataFrame:
    df = with_jumps(panel).withColumn("_m1", F.lag("price_mean", 1).over(W.win(KEYS, "week")))
    return df.withColumns({
        "ma3": W.rolling_mean("price_mean", KEYS, "week", 3),
        "jump_std": W.rolling_std("jump", KEYS, "week", 12, 4),
        "local_min_3w": W.rolling_min("_m1", KEYS, "week", 3),
        "local_max_3w": W.rolling_max("_m1", KEYS, "week", 3)})


def with_surges(panel: DataFrame) -> DataFrame:
    df = with_rolling(panel)
    w = W.win(KEYS, "week")
    df = df.withColumns({
        "is_surge": F.when(F.abs("jump") > 2 * F.col("jump_std"), 1).otherwise(0),
        "volatility_spike": F.when(F.lag("price_std", 1).over(w) > 1.3 * F.lag("price_std", 2).over(w),
                                   1).otherwise(0)})
    return df.withColumn("weeks_since_surge", W.rows_since_flag("is_surge", KEYS, "week"))


def price_jump(spark: SparkSession, base: str) -> DataFrame:
    return with_jumps(weekly_panel_build(spark, base)).select(
        "county", "week", "jump", "pct_1", "pct_2", "pct_4")


def rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    return with_rolling(weekly_panel_build(spark, base)).select(
        "county", "week", "ma3", "jump_std", "local_min_3w", "local_max_3w")


def surge_flags(spark: SparkSession, base: str) -> DataFrame:
    return with_surges(weekly_panel_build(spark, base)).select(
        "county", "week", F.col("is_surge").cast("int"), "weeks_since_surge",
        F.col("volatility_spike").cast("int"))


_P = f"""
WITH p AS ({COUNTY_PANEL_SQL}),
j AS (SELECT *, price_mean - lag(price_mean) OVER w AS jump,
        lag(price_mean) OVER w AS m1, lag(price_mean, 2) OVER w AS m2, lag(price_mean, 4) OVER w AS m4,
        lag(price_std) OVER w AS s1, lag(price_std, 2) OVER w AS s2
      FROM p WINDOW w AS (PARTITION BY county ORDER BY week)),
r AS (SELECT *, avg(price_mean) OVER (PARTITION BY county ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma3,
        CASE WHEN count(jump) OVER w12 >= 4 THEN stddev_samp(jump) OVER w12 END AS jump_std,
        min(m1) OVER w3 AS local_min_3w, max(m1) OVER w3 AS local_max_3w
      FROM j WINDOW w12 AS (PARTITION BY county ORDER BY week ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
                    w3 AS (PARTITION BY county ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
"""

PRICE_JUMP_SQL = _P + """
SELECT county, week, jump, price_mean / nullif(m1, 0) - 1 AS pct_1, price_mean / nullif(m2, 0) - 1 AS pct_2,
  price_mean / nullif(m4, 0) - 1 AS pct_4 FROM r
"""

ROLLING_STATS_SQL = _P + "SELECT county, week, ma3, jump_std, local_min_3w, local_max_3w FROM r"

SURGE_FLAGS_SQL = _P + """,
f AS (SELECT *, CASE WHEN abs(jump) > 2 * jump_std THEN 1 ELSE 0 END AS is_surge,
        row_number() OVER (PARTITION BY county ORDER BY week) AS rn FROM r),
g AS (SELECT *, max(CASE WHEN is_surge = 1 THEN rn END) OVER (PARTITION BY county ORDER BY week
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_rn FROM f)
SELECT county, week, is_surge, CAST(coalesce(rn - last_rn, 999) AS INTEGER) AS weeks_since_surge,
  CASE WHEN s1 > 1.3 * s2 THEN 1 ELSE 0 END AS volatility_spike FROM g
"""
