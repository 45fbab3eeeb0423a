"""Weekly panels: per-county series of one commodity, and of all commodities.

A panel cell is (series, week).  Raw quotes are aggregated with map-side
partial aggregates (mean and std need only sums), so a hot county never sends
its quotes to one task; everything after that works on the panel, whose size
is series x weeks, independent of the quote volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.functions.calendar import iso_week
from harvestcast.operators.fill import fill_cascade
from harvestcast.operators.grid import grid_observed_weeks
from harvestcast.plans.ingest import CLEAN_SURVEY_SQL, survey_quote_ingest

DEFAULT_CLASS = "White Maize"
PANEL_COLUMNS = ["county", "week", "price_mean", "price_std", "fill_source"]


def weekly_county_stats(clean: DataFrame, group: list[str]) -> DataFrame:
    """Mean and sample std of price_kg per group, county and week."""
    return clean.groupBy(*group, "county", "week").agg(
        F.avg("price_kg").alias("price_mean"), F.stddev_samp("price_kg").alias("price_std"))


def unfilled_grid(clean: DataFrame, group: list[str]) -> DataFrame:
    """Counties of each group crossed with the weeks any of them reports."""
    return grid_observed_weeks(weekly_county_stats(clean, group), group, "county", "week")


def fill_panel(grid: DataFrame, group: list[str]) -> DataFrame:
    """Fill mean and std separately with the trailing/seasonal/median cascade."""
    keys = [*group, "county"]
    season = iso_week("week")
    out = fill_cascade(grid, "price_mean", keys, "week", season, "_mean_f",
                       source="fill_source", median_label="county_median")
    out = fill_cascade(out, "price_std", keys, "week", season, "_std_f")
    return (out.drop("price_mean", "price_std")
            .withColumnsRenamed({"_mean_f": "price_mean", "_std_f": "price_std"}))


def county_panel(clean: DataFrame, classification: str = DEFAULT_CLASS) -> DataFrame:
    """The filled county panel of one classification."""
    one = clean.filter(F.col("classification") == classification)
    return fill_panel(unfilled_grid(one, []), []).select(*PANEL_COLUMNS)


def weekly_panel_build(spark: SparkSession, base: str,
                       classification: str = DEFAULT_CLASS) -> DataFrame:
    return county_panel(survey_quote_ingest(spark, base), classification)


def run_panel_build(spark: SparkSession, base: str, out_dir: str,
                    classification: str = DEFAULT_CLASS) -> dict:
    """Write the panel; return the number of cells each fill step supplied."""
    weekly_panel_build(spark, base, classification).write.mode("overwrite").parquet(
        f"{out_dir}/panel")
    panel = spark.read.parquet(f"{out_dir}/panel")
    counts = {r["fill_source"]: r["n"] for r in
              panel.groupBy("fill_source").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {k: int(counts.get(k, 0)) for k in
            ("observed", "trailing", "seasonal", "county_median", None)}


def all_series_panel(spark: SparkSession, base: str) -> DataFrame:
    """The filled panel of every (commodity, classification) at once."""
    clean = survey_quote_ingest(spark, base).filter(F.col("classification").isNotNull())
    group = ["commodity", "classification"]
    return fill_panel(unfilled_grid(clean, group), group).select(*group, *PANEL_COLUMNS)


def run_all_series_panel(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the multi-commodity panel partitioned by commodity."""
    (all_series_panel(spark, base).hint("rebalance", "commodity").write.mode("overwrite")
     .partitionBy("commodity").parquet(f"{out_dir}/all_series_panel"))


def panel_pivot(spark: SparkSession, base: str, classification: str = DEFAULT_CLASS) -> DataFrame:
    """The unfilled week x county matrix in long form (null where absent).

    Long form keeps the column set fixed however many counties there are;
    ``pivot_wide`` gives the wide matrix when a caller wants one.
    """
    clean = survey_quote_ingest(spark, base).filter(F.col("classification") == classification)
    return unfilled_grid(clean, []).select("week", "county", "price_mean")


def pivot_wide(long: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """One row per ``row`` value and one column per ``col`` value.

    The column values are read first and passed to ``pivot`` so Spark does not
    scan twice; rows whose cells are all null stay.
    """
    names = [r[0] for r in long.select(col).distinct().orderBy(col).collect()]
    return long.groupBy(row).pivot(col, names).agg(F.first(value))


def panel_unpivot(spark: SparkSession, base: str, classification: str = DEFAULT_CLASS) -> DataFrame:
    """Panel -> week x (mean, std per county) wide table -> long again."""
    panel = weekly_panel_build(spark, base, classification)
    counties = [r[0] for r in panel.select("county").distinct().orderBy("county").collect()]
    wide = panel.groupBy("week").pivot("county", counties).agg(
        F.first("price_mean").alias("mean"), F.first("price_std").alias("std"),
        F.first(F.lit(1)).alias("present"))
    stacked = wide.select("week", F.explode(F.array(*[
        F.struct(F.lit(c).alias("county"), F.col(f"`{c}_mean`").alias("price_mean"),
                 F.col(f"`{c}_std`").alias("price_std"), F.col(f"`{c}_present`").alias("present"))
        for c in counties])).alias("s"))
    return (stacked.filter(F.col("s.present").isNotNull())
            .select("week", "s.county", "s.price_mean", "s.price_std"))


def weekly_median_price(spark: SparkSession, base: str,
                        classification: str = DEFAULT_CLASS) -> DataFrame:
    """Interpolated median price_kg per county and week (the trend model input).

    Spark's exact median aggregates as value -> count maps on the map side, so
    a hot county-week costs its number of distinct prices, not its quotes.
    """
    clean = survey_quote_ingest(spark, base).filter(F.col("classification") == classification)
    return clean.groupBy("county", "week").agg(F.count(F.lit(1)).alias("n"),
                                               F.median("price_kg").alias("median_price"))


def weekly_commodity_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, median and sample std of price, retail and supply volume per
    grain (commodity__classification), county and week."""
    clean = (survey_quote_ingest(spark, base)
             .withColumn("grain", F.concat_ws("__", "commodity", "classification"))
             .filter(F.col("classification").isNotNull()))
    aggs = []
    for src, name in (("price_kg", "price"), ("retail_kg", "retail"), ("supply_volume", "sv")):
        aggs += [F.avg(src).alias(f"{name}_mean"), F.median(src).alias(f"{name}_median"),
                 F.stddev_samp(src).alias(f"{name}_std")]
    return clean.groupBy("grain", "county", "week").agg(*aggs)


CLEAN = f"clean AS ({CLEAN_SURVEY_SQL})"

_GRID_SQL = f"""
WITH {CLEAN},
one AS (SELECT * FROM clean WHERE classification = 'White Maize'),
st AS (SELECT county, week, avg(price_kg) AS price_mean, stddev_samp(price_kg) AS price_std
       FROM one GROUP BY county, week),
grid AS (SELECT c.county, w.week, st.price_mean, st.price_std
         FROM (SELECT DISTINCT county FROM st) c CROSS JOIN (SELECT DISTINCT week FROM st) w
         LEFT JOIN st ON st.county = c.county AND st.week = w.week)
"""

PANEL_PIVOT_SQL = _GRID_SQL + "SELECT week, county, price_mean FROM grid"

COUNTY_PANEL_SQL = _GRID_SQL + """,
t AS (SELECT *, weekofyear(week) AS wk,
        coalesce(price_mean, avg(price_mean) OVER (PARTITION BY county ORDER BY week
                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) AS m_t,
        coalesce(price_std, avg(price_std) OVER (PARTITION BY county ORDER BY week
                 ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)) AS s_t
      FROM grid),
s AS (SELECT *, coalesce(m_t, median(price_mean) OVER (PARTITION BY county, wk)) AS m_s,
        coalesce(s_t, median(price_std) OVER (PARTITION BY county, wk)) AS s_s FROM t),
f AS (SELECT *, coalesce(m_s, median(m_s) OVER (PARTITION BY county)) AS m_f,
        coalesce(s_s, median(s_s) OVER (PARTITION BY county)) AS s_f FROM s)
SELECT county, week, m_f AS price_mean, s_f AS price_std,
  CASE WHEN price_mean IS NOT NULL THEN 'observed' WHEN m_t IS NOT NULL THEN 'trailing'
       WHEN m_s IS NOT NULL THEN 'seasonal' WHEN m_f IS NOT NULL THEN 'county_median' END
    AS fill_source
FROM f
"""

WEEKLY_MEDIAN_PRICE_SQL = f"""
WITH {CLEAN}
SELECT county, week, count(*) AS n, median(price_kg) AS median_price
FROM clean WHERE classification = 'White Maize' GROUP BY county, week
"""

WEEKLY_COMMODITY_STATS_SQL = f"""
WITH {CLEAN}
SELECT commodity || '__' || classification AS grain, county, week,
  avg(price_kg) AS price_mean, median(price_kg) AS price_median, stddev_samp(price_kg) AS price_std,
  avg(retail_kg) AS retail_mean, median(retail_kg) AS retail_median,
  stddev_samp(retail_kg) AS retail_std,
  avg(supply_volume) AS sv_mean, median(supply_volume) AS sv_median,
  stddev_samp(supply_volume) AS sv_std
FROM clean WHERE classification IS NOT NULL GROUP BY ALL
"""

PANEL_UNPIVOT_SQL = f"""
WITH p AS ({COUNTY_PANEL_SQL})
SELECT week, county, price_mean, price_std FROM p
"""
