"""Ingest jobs: raw survey quotes and trade submissions to clean tables.

Survey quotes arrive as scraped text: names padded or in another case,
prices as text per bag or per kilogram.  Trade submissions arrive clean but
replayed.  Both jobs keep the good rows, priced per kilogram and keyed on the
Monday of their week, and set the bad rows aside with a reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.functions.calendar import week_label, week_start
from harvestcast.functions.text import match_key, parse_number, unit_divisor
from harvestcast.operators.joins import checked_broadcast
from harvestcast.sources.tables import SCHEMAS, read_table

SURVEY_COLUMNS = ["commodity", "classification", "county", "market_id", "obs_date", "week",
                  "price_kg", "retail_kg", "supply_volume", "fetched_at"]
TRADE_COLUMNS = ["submission_id", "trader_id", "county", "commodity_classification",
                 "obs_date", "week", "price_kg", "label_ok", "received_at"]


def county_lookup(county_points: DataFrame) -> DataFrame:
    """Match key -> official county spelling."""
    return checked_broadcast(county_points.select(
        match_key("county").alias("_county_key"), F.col("county").alias("_county")))


def market_lookup(market_sites: DataFrame) -> DataFrame:
    """Match key -> market_id (names are unique, so one id per key)."""
    return checked_broadcast(market_sites.groupBy(match_key("market").alias("_market_key"))
                             .agg(F.min("market_id").alias("_market_id")))


def validate_survey_rows(rows: DataFrame, county_points: DataFrame,
                         market_sites: DataFrame) -> DataFrame:
    """Raw quotes with their clean columns and a ``reason`` (null for a good row).

    Works on batch and streaming frames alike: the lookups are small
    dimension tables joined by broadcast.
    """
    div = unit_divisor("unit")
    price = parse_number("wholesale") / div
    tagged = (rows
              .join(county_lookup(county_points), match_key("county") == F.col("_county_key"), "left")
              .join(market_lookup(market_sites), match_key("market") == F.col("_market_key"), "left")
              .withColumns({"_price": price, "_retail": parse_number("retail") / div}))
    reason = (F.when(F.col("county").isNull(), "null_county")
              .when(F.col("_county").isNull(), "unknown_county")
              .when(F.col("market").isNull(), "null_market")
              .when(F.col("_market_id").isNull(), "unknown_market")
              .when(div.isNull(), "unknown_unit")
              .when(F.col("_price").isNull(), "unusable_price")
              .when(F.col("_price") <= 0, "nonpositive_price"))
    return tagged.withColumn("reason", reason)


def tag_survey_quotes(quotes: DataFrame, county_points: DataFrame,
                      market_sites: DataFrame) -> DataFrame:
    """Distinct raw quotes with their clean columns, ``copies`` and ``reason``.

    Exact repeats collapse to one row; ``copies`` counts the extra copies.
    """
    cols = SCHEMAS["price_quotes"].fieldNames()
    distinct = quotes.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("copies"))
    return validate_survey_rows(distinct, county_points, market_sites)


def clean_columns(tagged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The good rows of a tagged frame, in the clean observation layout
    (plus any ``extra`` columns carried along)."""
    return (tagged.filter(F.col("reason").isNull())
            .select("commodity", "classification", F.col("_county").alias("county"),
                    F.col("_market_id").alias("market_id"), "obs_date",
                    week_start("obs_date").alias("week"), F.col("_price").alias("price_kg"),
                    F.col("_retail").alias("retail_kg"), "supply_volume", "fetched_at", *extra))


def clean_survey_quotes(quotes: DataFrame, county_points: DataFrame,
                        market_sites: DataFrame) -> DataFrame:
    """Validated, de-duplicated survey quotes priced per kilogram."""
    return clean_columns(tag_survey_quotes(quotes, county_points, market_sites))


def survey_quote_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean survey observations read from the stored tables under ``base``."""
    return clean_survey_quotes(read_table(spark, base, "price_quotes"),
                               read_table(spark, base, "county_points"),
                               read_table(spark, base, "market_sites"))


def run_survey_ingest(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the clean table (by week) and the quarantine; return the counts."""
    tagged = tag_survey_quotes(read_table(spark, base, "price_quotes"),
                               read_table(spark, base, "county_points"),
                               read_table(spark, base, "market_sites"))
    tagged = tagged.persist(StorageLevel.DISK_ONLY)
    try:
        clean_columns(tagged).hint("rebalance", "week").write.mode("overwrite").partitionBy("week").parquet(
            f"{out_dir}/observations")
        cols = SCHEMAS["price_quotes"].fieldNames()
        (tagged.filter(F.col("reason").isNotNull()).select(*cols, "copies", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
        row = tagged.agg(
            (F.count(F.lit(1)) + F.sum("copies")).alias("read"),
            F.sum("copies").alias("repeated"),
            F.count_if(F.col("reason").isNull()).alias("kept"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined")).first()
    finally:
        tagged.unpersist()
    return {k: int(row[k] or 0) for k in ("read", "kept", "repeated", "quarantined")}


CLEAN_SURVEY_SQL = r"""
WITH raw AS (SELECT DISTINCT * FROM price_quotes),
cp AS (SELECT county AS county_ok, lower(county) AS k FROM county_points),
ms AS (SELECT lower(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS k, min(market_id) AS market_id
       FROM market_sites GROUP BY 1),
p AS (
  SELECT r.*, cp.county_ok, ms.market_id,
    CASE lower(regexp_replace(unit, '^\s+|\s+$', '', 'g'))
      WHEN 'kg' THEN 1.0 WHEN '90kg bag' THEN 90.0 WHEN '50kg bag' THEN 50.0 END AS dv,
    TRY_CAST(replace(regexp_replace(wholesale, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) AS w,
    TRY_CAST(replace(regexp_replace(retail, '^\s+|\s+$', '', 'g'), ',', '') AS DOUBLE) AS rt
  FROM raw r
  LEFT JOIN cp ON lower(regexp_replace(r.county, '^\s+|\s+$', '', 'g')) = cp.k
  LEFT JOIN ms ON lower(regexp_replace(r.market, '^\s+|\s+$', '', 'g')) = ms.k)
SELECT commodity, classification, county_ok AS county, market_id, obs_date,
  CAST(date_trunc('week', obs_date) AS DATE) AS week, w / dv AS price_kg,
  CASE WHEN isfinite(rt) THEN rt / dv END AS retail_kg, supply_volume, fetched_at
FROM p
WHERE county_ok IS NOT NULL AND market_id IS NOT NULL AND isfinite(w / dv) AND w / dv > 0
"""


def tag_trade_quotes(trades: DataFrame) -> DataFrame:
    """One row per submission_id with the clean columns and a ``reason``."""
    one = trades.dropDuplicates(["submission_id"])
    w = F.col("wholesale")
    reason = (F.when(F.col("obs_date").isNull(), "null_date")
              .when(w.isNull() | F.isnan(w), "missing_price")
              .when(w <= 0, "nonpositive_price"))
    label_ok = F.coalesce(F.col("year_week") == week_label("obs_date"), F.lit(False))
    return one.withColumns({"week": week_start("obs_date"), "price_kg": w,
                            "label_ok": label_ok, "reason": reason})


def clean_trade_quotes(trades: DataFrame) -> DataFrame:
    """Trade submissions without replays or unusable prices, keyed on their week."""
    return tag_trade_quotes(trades).filter(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def trade_quote_ingest(spark: SparkSession, base: str) -> DataFrame:
    return clean_trade_quotes(read_table(spark, base, "trade_quotes"))


def run_trade_ingest(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the clean trade table and the quarantine; return the counts."""
    tagged = tag_trade_quotes(read_table(spark, base, "trade_quotes")).persist(
        StorageLevel.DISK_ONLY)
    try:
        (tagged.filter(F.col("reason").isNull()).select(*TRADE_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/trade"))
        (tagged.filter(F.col("reason").isNotNull())
         .select(*SCHEMAS["trade_quotes"].fieldNames(), "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/trade_quarantine"))
        row = tagged.agg(F.count_if(F.col("reason").isNull()).alias("kept"),
                         F.count_if(F.col("reason").isNotNull()).alias("quarantined")).first()
    finally:
        tagged.unpersist()
    return {"kept": int(row["kept"] or 0), "quarantined": int(row["quarantined"] or 0)}


CLEAN_TRADE_SQL = r"""
WITH one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY submission_id) AS rn
                            FROM trade_quotes) WHERE rn = 1)
SELECT submission_id, trader_id, county, commodity_classification, obs_date,
  CAST(date_trunc('week', obs_date) AS DATE) AS week, wholesale AS price_kg,
  coalesce(year_week = strftime(obs_date, '%G-%V'), false) AS label_ok, received_at
FROM one
WHERE obs_date IS NOT NULL AND wholesale IS NOT NULL AND NOT isnan(wholesale) AND wholesale > 0
"""

