"""Profiling and load checks over the raw and clean tables.

Each profile is one aggregate pass (map-side partial aggregation), then a
reshape of its small result; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.functions.calendar import (calendar_columns, iso_week_monday, iso_weeks_in_year,
                                            week_label, week_start)
from harvestcast.functions.text import parse_number
from harvestcast.operators.joins import checked_broadcast
from harvestcast.operators.quantiles import exact_quantiles, value_counts
from harvestcast.plans.ingest import survey_quote_ingest, tag_survey_quotes, tag_trade_quotes
from harvestcast.plans.panel import CLEAN
from harvestcast.session import checkpoint_root
from harvestcast.sources.tables import SCHEMAS, read_table, table_path, utc_date


def unpivot_struct(df: DataFrame, structs: list, alias: str = "s") -> DataFrame:
    """Turn a one-row frame of struct columns into rows."""
    return df.select(F.explode(F.array(*structs)).alias(alias))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    quotes = read_table(spark, base, "price_quotes")
    cols = SCHEMAS["price_quotes"].fieldNames()
    one = quotes.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"),
                 F.try_divide(F.col(c), F.col("_n")).cast("double").alias("null_share"))
        for c in cols])).alias("s")).select("s.*")
    # eleven rows: a global ordering window is the simplest exact rank
    rank = F.row_number().over(Window.orderBy(F.col("null_count").desc(), "column_name"))
    return rows.withColumn("rank", rank.cast("int"))


def price_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample std, range and exact quartiles per commodity.

    The quotes are reduced to distinct prices with their counts in one pass;
    the rest works on those, and a dominant commodity is never in one task.
    """
    counts = value_counts(survey_quote_ingest(spark, base), "commodity", "price_kg")
    value, times = F.col("value"), F.col("times")
    stats = counts.groupBy("commodity").agg(F.sum("times").alias("n"), (F.sum(value * times) / F.sum(times)).alias("mean"),
                                            F.min("value").alias("min"), F.max("value").alias("max"))
    away = counts.join(stats.select("commodity", "n", "mean"), "commodity").groupBy("commodity").agg(
        F.sqrt(F.try_divide(F.sum(times * (value - F.col("mean")) ** 2), F.max("n") - 1)).alias("std"))
    q = exact_quantiles(counts, "commodity", (0.25, 0.5, 0.75))
    return stats.join(away, "commodity").join(q, "commodity").select(
        "commodity", "n", "mean", "std", "min", *[F.col("quantiles")[i].alias(c) for i, c in enumerate(("p25", "p50", "p75"))],
        "max")


def table_extent(spark: SparkSession, base: str) -> DataFrame:
    parts = []
    for name, day in (("price_quotes", F.col("obs_date")), ("trade_quotes", F.col("obs_date")),
                      ("weekly_grain_stats", utc_date(F.col("year_week")))):
        df = read_table(spark, base, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.min(day).alias("_lo"),
                            F.max(day).alias("_hi")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(spark.read.parquet(table_path(base, name)).columns)).alias("n_columns"),
            week_start("_lo").alias("first_week"), week_start("_hi").alias("last_week")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quote_counts(spark: SparkSession, base: str) -> DataFrame:
    counts = survey_quote_ingest(spark, base).groupBy("county").agg(F.count(F.lit(1)).alias("n"))
    # one row per county: the ranking window sees a few dozen rows
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), "county"))
    return counts.withColumn("rank", rank.cast("int"))


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    trades = read_table(spark, base, "trade_quotes")
    cols = ["county", "commodity_classification", "year_week"]
    long = trades.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("s")).select("s.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    # after the aggregate a column holds only its distinct values (counties,
    # classes, week labels), so each window partition stays small
    n_distinct = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    return counts.withColumn("n_distinct", n_distinct.cast("long"))


def missing_price_by_week(spark: SparkSession, base: str) -> DataFrame:
    quotes = read_table(spark, base, "price_quotes")
    missing = parse_number("wholesale").isNull()
    return (quotes.groupBy(week_start("obs_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(missing).alias("n_missing"))
            .withColumn("share", F.col("n_missing") / F.col("n_rows")))


def weekly_median_approx(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate weekly median from mergeable quantile sketches.

    ``percentile_approx`` returns a value of the group whose rank is within
    n / accuracy of the requested rank; sketches merge map-side, so very large
    or skewed groups never gather their quotes in one task.
    """
    clean = survey_quote_ingest(spark, base)
    return clean.groupBy("market_id", "commodity", "week").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_kg", 0.5, accuracy).alias("median_approx"))


def quote_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    quotes = read_table(spark, base, "price_quotes").distinct()
    delay = F.datediff(utc_date(F.col("fetched_at")), F.col("obs_date"))
    return (quotes.withColumn("_d", delay).groupBy(week_start("obs_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("n"), F.median("_d").alias("median_delay"),
                 F.max("_d").cast("int").alias("max_delay"),
                 (F.count_if(F.col("_d") > 14) / F.count(F.lit(1))).alias("late_share")))


def weekly_price_revisions(spark: SparkSession, base: str, days: int = 14) -> DataFrame:
    """Weekly county prices as known from quotes fetched within ``days``, beside their final values."""
    on_time = F.datediff(utc_date(F.col("fetched_at")), F.col("obs_date")) <= days
    return survey_quote_ingest(spark, base).groupBy("commodity", "classification", "county", "week").agg(
        F.count_if(on_time).alias("n_first"), F.count(F.lit(1)).alias("n_final"),
        F.avg(F.when(on_time, F.col("price_kg"))).alias("price_first"), F.avg("price_kg").alias("price_final"))


def bag_unit_price(spark: SparkSession, base: str) -> DataFrame:
    trades = read_table(spark, base, "trade_quotes").dropDuplicates(["submission_id"])
    unit = F.when(F.col("bag_size_kg") != 0, F.col("bag_price") / F.col("bag_size_kg"))
    w = F.when(~F.isnan("wholesale"), F.col("wholesale"))
    return (trades.select("submission_id", unit.alias("unit_price"), w.alias("_w"))
            .select("submission_id", "unit_price", (F.col("_w") - F.col("unit_price")).alias("diff"))
            .withColumn("consistent", F.abs("diff") <= 0.01))


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    days = (read_table(spark, base, "trade_quotes").select("obs_date")
            .filter(F.col("obs_date").isNotNull()).distinct())
    cal = calendar_columns("obs_date")
    return days.select("obs_date", week_start("obs_date").alias("week"),
                       week_label("obs_date").alias("label"),
                       *[cal[k].alias(k) for k in ("iso_week", "month", "quarter", "year",
                                                   "sin_week", "cos_week", "sin_month",
                                                   "cos_month")])


def week_label_parse(spark: SparkSession, base: str) -> DataFrame:
    trades = read_table(spark, base, "trade_quotes").filter(F.col("year_week").isNotNull())
    parts = F.split("year_week", "-", 2)
    year = parts[0].try_cast("int")
    week = F.element_at(parts, 2).try_cast("int")
    labelled = trades.select("year_week", "obs_date", year.alias("year"), week.alias("week"))
    valid = F.coalesce(F.col("week").between(1, 53)
                       & ((F.col("week") < 53) | (iso_weeks_in_year("year") == 53)), F.lit(False))
    monday = F.when(valid, iso_week_monday("year", "week"))
    tagged = labelled.withColumns({"valid": valid}).withColumn("monday", monday)
    inside = (F.col("valid") & (F.col("obs_date") >= F.col("monday"))
              & (F.col("obs_date") < F.date_add("monday", 7)))
    return tagged.groupBy("year_week", "year", "week", "valid", "monday").agg(
        (F.count_if(F.coalesce(inside, F.lit(False))) / F.count(F.lit(1)))
        .alias("matches_date_share"))


NULL_PROFILE_SQL = """
WITH u AS (UNPIVOT (SELECT
    count(*) FILTER (WHERE product_id IS NULL) AS product_id,
    count(*) FILTER (WHERE commodity IS NULL) AS commodity,
    count(*) FILTER (WHERE classification IS NULL) AS classification,
    count(*) FILTER (WHERE market IS NULL) AS market,
    count(*) FILTER (WHERE county IS NULL) AS county,
    count(*) FILTER (WHERE obs_date IS NULL) AS obs_date,
    count(*) FILTER (WHERE wholesale IS NULL) AS wholesale,
    count(*) FILTER (WHERE retail IS NULL) AS retail,
    count(*) FILTER (WHERE unit IS NULL) AS unit,
    count(*) FILTER (WHERE supply_volume IS NULL) AS supply_volume,
    count(*) FILTER (WHERE fetched_at IS NULL) AS fetched_at
  FROM price_quotes) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, null_count, null_count / (SELECT count(*) FROM price_quotes) AS null_share,
  CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
FROM u
"""

PRICE_DESCRIBE_SQL = f"""
WITH {CLEAN}
SELECT commodity, count(*) AS n, avg(price_kg) AS mean, stddev_samp(price_kg) AS std,
  min(price_kg) AS min, quantile_cont(price_kg, 0.25) AS p25, quantile_cont(price_kg, 0.5) AS p50,
  quantile_cont(price_kg, 0.75) AS p75, max(price_kg) AS max
FROM clean GROUP BY commodity
"""

TABLE_EXTENT_SQL = """
SELECT 'price_quotes' AS table_name, count(*) AS n_rows, 11 AS n_columns,
  CAST(date_trunc('week', min(obs_date)) AS DATE) AS first_week,
  CAST(date_trunc('week', max(obs_date)) AS DATE) AS last_week FROM price_quotes
UNION ALL
SELECT 'trade_quotes', count(*), 11, CAST(date_trunc('week', min(obs_date)) AS DATE),
  CAST(date_trunc('week', max(obs_date)) AS DATE) FROM trade_quotes
UNION ALL
SELECT 'weekly_grain_stats', count(*), 13,
  CAST(date_trunc('week', min(CAST(year_week AS DATE))) AS DATE),
  CAST(date_trunc('week', max(CAST(year_week AS DATE))) AS DATE) FROM weekly_grain_stats
"""

QUOTE_COUNTS_SQL = f"""
WITH {CLEAN}
SELECT county, count(*) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, county) AS INTEGER) AS rank
FROM clean GROUP BY county
"""

DISTINCT_VALUES_SQL = """
WITH l AS (SELECT 'county' AS column_name, county AS value FROM trade_quotes
           UNION ALL SELECT 'commodity_classification', commodity_classification FROM trade_quotes
           UNION ALL SELECT 'year_week', year_week FROM trade_quotes)
SELECT column_name, value, count(*) AS n_rows,
  count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM l WHERE value IS NOT NULL GROUP BY column_name, value
"""

MISSING_PRICE_BY_WEEK_SQL = r"""
WITH q AS (SELECT obs_date, TRY_CAST(replace(regexp_replace(wholesale, '^\s+|\s+$', '', 'g'), ',', '')
             AS DOUBLE) AS w FROM price_quotes)
SELECT CAST(date_trunc('week', obs_date) AS DATE) AS week, count(*) AS n_rows,
  count(*) FILTER (WHERE w IS NULL OR NOT isfinite(w)) AS n_missing,
  (count(*) FILTER (WHERE w IS NULL OR NOT isfinite(w))) / count(*) AS share
FROM q GROUP BY 1
"""

QUOTE_ARRIVAL_DELAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_quotes),
x AS (SELECT obs_date, CAST(CAST(fetched_at AS DATE) - obs_date AS INTEGER) AS dd FROM d)
SELECT CAST(date_trunc('week', obs_date) AS DATE) AS week, count(*) AS n,
  CAST(median(dd) AS DOUBLE) AS median_delay, max(dd) AS max_delay,
  (count(*) FILTER (WHERE dd > 14)) / count(*) AS late_share
FROM x GROUP BY 1
"""

BAG_UNIT_PRICE_SQL = """
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn
                            FROM trade_quotes) WHERE rn = 1),
u AS (SELECT submission_id, CASE WHEN bag_size_kg <> 0 THEN bag_price / bag_size_kg END AS unit_price,
        CASE WHEN NOT isnan(wholesale) THEN wholesale END AS w FROM one)
SELECT submission_id, unit_price, w - unit_price AS diff, abs(w - unit_price) <= 0.01 AS consistent
FROM u
"""

CALENDAR_FEATURES_SQL = """
SELECT obs_date, CAST(date_trunc('week', obs_date) AS DATE) AS week, strftime(obs_date, '%G-%V') AS label,
  CAST(weekofyear(obs_date) AS INTEGER) AS iso_week, CAST(month(obs_date) AS INTEGER) AS month,
  CAST(quarter(obs_date) AS INTEGER) AS quarter, CAST(year(obs_date) AS INTEGER) AS year,
  sin(2 * pi() * weekofyear(obs_date) / 52) AS sin_week, cos(2 * pi() * weekofyear(obs_date) / 52) AS cos_week,
  sin(2 * pi() * month(obs_date) / 12) AS sin_month, cos(2 * pi() * month(obs_date) / 12) AS cos_month
FROM (SELECT DISTINCT obs_date FROM trade_quotes WHERE obs_date IS NOT NULL)
"""

WEEK_LABEL_PARSE_SQL = """
WITH l AS (SELECT year_week, obs_date, TRY_CAST(split_part(year_week, '-', 1) AS INTEGER) AS year,
             TRY_CAST(split_part(year_week, '-', 2) AS INTEGER) AS week
           FROM trade_quotes WHERE year_week IS NOT NULL),
v AS (SELECT *, coalesce(week BETWEEN 1 AND 53 AND (week < 53 OR weekofyear(make_date(year, 12, 28)) = 53),
             false) AS valid FROM l),
m AS (SELECT *, CASE WHEN valid THEN CAST(date_trunc('week', make_date(year, 1, 4)) AS DATE) + (week - 1) * 7 END
             AS monday FROM v)
SELECT year_week, year, week, valid, monday,
  (count(*) FILTER (WHERE valid AND obs_date >= monday AND obs_date < monday + 7)) / count(*)
    AS matches_date_share
FROM m GROUP BY ALL
"""


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined rows per source, reason and week (repeats counted once)."""
    survey = tag_survey_quotes(read_table(spark, base, "price_quotes"),
                               read_table(spark, base, "county_points"),
                               read_table(spark, base, "market_sites"))
    trade = tag_trade_quotes(read_table(spark, base, "trade_quotes"))
    parts = [survey.select(F.lit("survey").alias("source"), "reason",
                           week_start("obs_date").alias("week")),
             trade.select(F.lit("trade").alias("source"), "reason", "week")]
    rows = parts[0].unionByName(parts[1]).filter(F.col("reason").isNotNull())
    return rows.groupBy("source", "reason", "week").agg(F.count(F.lit(1)).alias("n"))


QUARANTINE_SUMMARY_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM price_quotes),
cp AS (SELECT county AS county_ok, lower(regexp_replace(county, '^\s+|\s+$', '', 'g')) AS k
       FROM county_points),
ms AS (SELECT lower(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS k, min(market_id) AS market_id
       FROM market_sites GROUP BY 1),
p AS (
  SELECT r.county, r.market, r.obs_date, cp.county_ok, ms.market_id,
    CASE lower(regexp_replace(unit, '^\s+|\s+$', '', 'g'))
      WHEN 'kg' THEN 1.0 WHEN '90kg bag' THEN 90.0 WHEN '50kg bag' THEN 50.0 END AS dv,
    TRY_CAST(replace(regexp_replace(wholesale, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) AS w
  FROM raw r
  LEFT JOIN cp ON lower(regexp_replace(r.county, '^\s+|\s+$', '', 'g')) = cp.k
  LEFT JOIN ms ON lower(regexp_replace(r.market, '^\s+|\s+$', '', 'g')) = ms.k),
s AS (
  SELECT 'survey' AS source,
    CASE WHEN county IS NULL THEN 'null_county' WHEN county_ok IS NULL THEN 'unknown_county'
         WHEN market IS NULL THEN 'null_market' WHEN market_id IS NULL THEN 'unknown_market'
         WHEN dv IS NULL THEN 'unknown_unit'
         WHEN NOT coalesce(isfinite(w / dv), false) THEN 'unusable_price'
         WHEN w / dv <= 0 THEN 'nonpositive_price' END AS reason,
    CAST(date_trunc('week', obs_date) AS DATE) AS week
  FROM p),
t AS (
  SELECT 'trade' AS source,
    CASE WHEN obs_date IS NULL THEN 'null_date'
         WHEN wholesale IS NULL OR isnan(wholesale) THEN 'missing_price'
         WHEN wholesale <= 0 THEN 'nonpositive_price' END AS reason,
    CAST(date_trunc('week', obs_date) AS DATE) AS week
  FROM trade_quotes QUALIFY row_number() OVER (PARTITION BY submission_id) = 1)
SELECT source, reason, week, count(*) AS n
FROM (SELECT * FROM s UNION ALL SELECT * FROM t)
WHERE reason IS NOT NULL
GROUP BY source, reason, week
"""


def price_outliers(spark: SparkSession, base: str, factor: float = 20.0) -> DataFrame:
    """Clean quotes more than ``factor`` times above or below their
    commodity-week median (exact, aggregated as value counts map-side)."""
    clean = survey_quote_ingest(spark, base)
    med = clean.groupBy("commodity", "week").agg(F.median("price_kg").alias("week_median"))
    # the medians (one row per commodity-week) are written once to the shared
    # folder, so the size check and the join read that copy instead of each
    # aggregating the quotes again
    checkpoint_root(spark)
    med = med.checkpoint(eager=True)
    joined = clean.join(checked_broadcast(med), ["commodity", "week"])
    ratio = F.col("price_kg") / F.col("week_median")
    return (joined.withColumn("ratio", ratio)
            .filter((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor))
            .select("commodity", "county", "market_id", "obs_date", "week", "price_kg",
                    "week_median", "ratio"))



PRICE_OUTLIERS_SQL = f"""
WITH {CLEAN},
m AS (SELECT commodity, week, median(price_kg) AS week_median FROM clean GROUP BY ALL)
SELECT commodity, county, market_id, obs_date, week, price_kg, week_median, price_kg / week_median AS ratio
FROM clean JOIN m USING (commodity, week)
WHERE price_kg / week_median > 20 OR price_kg / week_median < 1.0 / 20
"""

WEEKLY_PRICE_REVISIONS_SQL = f"""
WITH {CLEAN}
SELECT commodity, classification, county, week, count(*) FILTER (fetched_at::DATE - obs_date <= 14) AS n_first,
  count(*) AS n_final, avg(price_kg) FILTER (fetched_at::DATE - obs_date <= 14) AS price_first, avg(price_kg) AS price_final
FROM clean GROUP BY ALL
"""
