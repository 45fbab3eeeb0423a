"""Weekly trade prices kept current from a stream of arriving submissions.

A replayed submission repeats its whole row, possibly months later, so the
stream keeps every submission_id it has seen in checkpointed state (on disk
with the RocksDB state store) and passes each id once.  Each micro-batch
appends its new clean submissions to a stored log partitioned by week, then
recomputes only the (county, class, week) groups it touched from that log —
distinct traders need the group's rows, not a running sum.  A repeated batch
re-appends rows that the recomputation de-duplicates by submission_id, so a
restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.functions.calendar import week_start
from harvestcast.plans.ingest import CLEAN_TRADE_SQL
from harvestcast.session import scratch_path
from harvestcast.sources.tables import stream_files, table_path
from harvestcast.streaming.upsert import current_rows, refresh_groups

KEYS = ["county", "commodity_classification", "week"]
WEEKLY_TRADES = ("county string, commodity_classification string, week date, n long, price_mean double, "
                 "n_traders long")


def clean_trade_stream(stream: DataFrame) -> DataFrame:
    """First copy of each submission, with a usable price and date."""
    once = stream.dropDuplicates(["submission_id"])
    w = F.col("wholesale")
    good = once.filter(F.col("obs_date").isNotNull() & w.isNotNull() & ~F.isnan(w) & (w > 0))
    return good.select("submission_id", "trader_id", "county", "commodity_classification",
                       week_start("obs_date").alias("week"), w.alias("price_kg"), "received_at")


def weekly_trade_groups(log: DataFrame) -> DataFrame:
    one = log.dropDuplicates(["submission_id"])
    return one.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.avg("price_kg").alias("price_mean"),
                                  F.count_distinct("trader_id").alias("n_traders"))


def run_trade_stream(spark: SparkSession, landing: str, store: str, files_per_trigger: int = 100) -> None:
    """Process every file of ``landing`` that ``store`` has not seen yet."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        refresh_groups(batch, f"{store}/log", f"{store}/weekly", KEYS, weekly_trade_groups)

    clean = clean_trade_stream(stream_files(spark, landing, "trade_quotes", files_per_trigger))
    query = (clean.writeStream.option("checkpointLocation", f"{store}/checkpoint").foreachBatch(merge)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def weekly_trade_table(spark: SparkSession, store: str) -> DataFrame:
    return current_rows(spark, f"{store}/weekly", KEYS, WEEKLY_TRADES)


def trade_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Weekly trade prices after streaming the stored submissions, replays counted once."""
    store = scratch_path(spark, "trade-stream")
    run_trade_stream(spark, table_path(base, "trade_quotes"), store)
    return weekly_trade_table(spark, store)


WEEKLY_TRADES_SQL = f"""
WITH trade AS ({CLEAN_TRADE_SQL})
SELECT county, commodity_classification, week, count(*) AS n, avg(price_kg) AS price_mean,
  count(DISTINCT trader_id) AS n_traders
FROM trade GROUP BY ALL
"""
