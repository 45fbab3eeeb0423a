"""Weekly survey prices kept current from a stream of arriving quotes.

The stream reads the Parquet files of a quote table, oldest first.  Each
micro-batch validates its quotes as the batch ingest does, adds them to a
stored log and recomputes the (county, commodity, week) groups they touch, so
a quote counts however late it arrives.  Exact repeats share a row key and
count once.  What the stream has seen lives in the log, not in executor
memory, and the streaming checkpoint lets a restarted query resume: a batch
that was half done is logged again and still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.plans.ingest import CLEAN_SURVEY_SQL, clean_columns, validate_survey_rows
from harvestcast.session import scratch_path
from harvestcast.sources.tables import SCHEMAS, read_table, stream_files, table_path
from harvestcast.streaming.upsert import current_rows, refresh_groups

KEYS = ["county", "commodity", "week"]
WEEKLY_QUOTES = ("county string, commodity string, week date, n long, price_mean double, "
                 "latest_fetch timestamp")


def identified_quotes(quotes: DataFrame, county_points: DataFrame, market_sites: DataFrame) -> DataFrame:
    """Clean quotes, repeats included, with a ``row_key`` that exact repeats of a raw row share.

    The key is 16 bytes of a digest, since every quote carries it to the log and to its group.
    """
    raw = [F.col(c).cast("string") for c in SCHEMAS["price_quotes"].fieldNames()]
    key = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*raw)), 256)), 1, 16)
    tagged = validate_survey_rows(quotes.withColumn("row_key", key), county_points, market_sites)
    return clean_columns(tagged, ("row_key",))


def weekly_quotes(log: DataFrame) -> DataFrame:
    return log.dropDuplicates([*KEYS, "row_key"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_kg").alias("price_mean"),
        F.max("fetched_at").alias("latest_fetch"))


def run_quote_stream(spark: SparkSession, landing: str, county_points: DataFrame,
                     market_sites: DataFrame, store: str, files_per_trigger: int = 100) -> None:
    """Process every file of ``landing`` that ``store`` has not seen yet."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        refresh_groups(identified_quotes(batch, county_points, market_sites), f"{store}/log",
                       f"{store}/weekly", KEYS, weekly_quotes)

    query = (stream_files(spark, landing, "price_quotes", files_per_trigger).writeStream
             .option("checkpointLocation", f"{store}/checkpoint").foreachBatch(merge)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def weekly_quote_table(spark: SparkSession, store: str) -> DataFrame:
    return current_rows(spark, f"{store}/weekly", KEYS, WEEKLY_QUOTES)


def quote_stream_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly prices per county and commodity after streaming the stored quote table."""
    store = scratch_path(spark, "quote-stream")
    run_quote_stream(spark, table_path(base, "price_quotes"), read_table(spark, base, "county_points"),
                     read_table(spark, base, "market_sites"), store)
    return weekly_quote_table(spark, store)


WEEKLY_QUOTES_SQL = f"""
WITH clean AS ({CLEAN_SURVEY_SQL})
SELECT county, commodity, week, count(*) AS n, avg(price_kg) AS price_mean,
  max(fetched_at) AS latest_fetch
FROM clean GROUP BY ALL
"""
