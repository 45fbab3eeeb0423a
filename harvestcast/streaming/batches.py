"""Merge late-arriving quotes into the weekly commodity statistics table.

Quotes arrive in batches, one per fetch day.  Merging a batch:

1. cleans it as the batch ingest does and appends its clean rows, each with a
   row key (hash of the raw row), to an observation log partitioned by week;
2. recomputes the statistics of the (commodity, classification, market, week)
   keys the batch touched, reading only the touched week partitions of the log
   and counting each row key once (so a repeated batch changes nothing);
3. adds those rows to the statistics table as the newest values of their keys;
4. records the batch as merged.  A restart resumes after the last recorded
   batch; redoing a half-finished batch is harmless by steps 2 and 3.

The median is exact, so it is recomputed from the touched groups' rows rather
than combined from summaries; every other statistic could be merged, but one
recomputation keeps the table equal to a full rebuild by construction.
Catch-up runs may merge several pending days at once (``days_per_merge``);
days commute, so the result is the same as merging them one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.plans.ingest import CLEAN_SURVEY_SQL
from harvestcast.session import scratch_path
from harvestcast.sources.tables import read_table, utc_date
from harvestcast.streaming.quotes import identified_quotes
from harvestcast.streaming.upsert import current_rows, read_if_exists, refresh_groups

KEYS = ["commodity", "classification", "market_id", "week"]
WEEKLY_STATS = ("commodity string, classification string, market_id long, week date, n long, price_mean double, "
                "price_median double, price_std double, retail_mean double")


def weekly_stats(obs: DataFrame) -> DataFrame:
    one = obs.dropDuplicates([*KEYS, "row_key"])  # repeats share a group, so they already meet there
    return one.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_kg").alias("price_mean"),
        F.median("price_kg").alias("price_median"), F.stddev_samp("price_kg").alias("price_std"),
        F.avg("retail_kg").alias("retail_mean"))


def merge_batch(spark: SparkSession, quotes: DataFrame, county_points: DataFrame,
                market_sites: DataFrame, store: str, batch_ids: list[int]) -> None:
    refresh_groups(identified_quotes(quotes, county_points, market_sites), f"{store}/observations",
                   f"{store}/weekly_stats", KEYS, weekly_stats)
    _record(spark, store, batch_ids)


def _record(spark: SparkSession, store: str, batch_ids: list[int]) -> None:
    (spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id long").write.mode("append")
     .parquet(f"{store}/_merged_batches"))


def merged_batches(spark: SparkSession, store: str) -> set[int]:
    done = read_if_exists(spark, f"{store}/_merged_batches")
    return set() if done is None else {r[0] for r in done.distinct().collect()}


def run_batches(spark: SparkSession, base: str, store: str, days_per_merge: int = 1,
                max_merges: int | None = None) -> int:
    """Merge every pending fetch-day batch of the quote table; return how
    many merges ran.  Batch ids are fetch days (days since 1970-01-01)."""
    quotes = read_table(spark, base, "price_quotes").withColumn(
        "_day", F.unix_date(utc_date(F.col("fetched_at"))))
    days = sorted(r[0] for r in quotes.select("_day").distinct().collect())
    done = merged_batches(spark, store)
    pending = [d for d in days if d not in done]
    cps, ms = read_table(spark, base, "county_points"), read_table(spark, base, "market_sites")
    runs = 0
    for i in range(0, len(pending), days_per_merge):
        if max_merges is not None and runs >= max_merges:
            break
        group = pending[i:i + days_per_merge]
        batch = quotes.filter(F.col("_day").between(group[0], group[-1])
                              & F.col("_day").isin(group)).drop("_day")
        merge_batch(spark, batch, cps, ms, store, group)
        runs += 1
    return runs


def stats_table(spark: SparkSession, store: str) -> DataFrame:
    return current_rows(spark, f"{store}/weekly_stats", KEYS, WEEKLY_STATS)


def weekly_stats_upsert(spark: SparkSession, base: str, days_per_merge: int = 1000) -> DataFrame:
    """Build the table by merging the quote table's fetch-day batches in order."""
    store = scratch_path(spark, "weekly-stats")
    run_batches(spark, base, store, days_per_merge)
    return stats_table(spark, store)


WEEKLY_STATS_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT commodity, classification, market_id, week, count(*) AS n, avg(price_kg) AS price_mean,
  median(price_kg) AS price_median, stddev_samp(price_kg) AS price_std, avg(retail_kg) AS retail_mean
FROM clean GROUP BY ALL
"""
