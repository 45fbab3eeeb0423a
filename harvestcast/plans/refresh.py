"""The filled panel of all series, kept current as newly fetched quotes arrive.

A series (commodity, classification) is filled from its own quotes alone, so
new quotes can only change the series that they belong to.  Those are computed
again and the others left as they are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.functions.calendar import week_start
from harvestcast.operators.grid import grid_observed_weeks
from harvestcast.operators.joins import checked_broadcast
from harvestcast.plans.ingest import survey_quote_ingest
from harvestcast.plans.panel import PANEL_COLUMNS, fill_panel
from harvestcast.session import checkpoint_root

GROUP = ["commodity", "classification"]
KEYS = [*GROUP, "county", "week"]


def latest_monday(clean: DataFrame) -> datetime:
    """00:00 UTC on the Monday of the latest week with a quote."""
    return clean.agg(F.date_format(week_start(F.max("week")), "yyyy-MM-dd 00:00:00").alias("t")).first()["t"]


def touched_stats(clean: DataFrame, cutoff) -> DataFrame:
    """Weekly means and stds of the series with quotes fetched from ``cutoff`` on: of all quotes, and of the older ones."""
    quotes = clean.filter(F.col("classification").isNotNull())
    new = F.col("fetched_at") >= F.lit(cutoff).cast("timestamp")
    price, old = F.col("price_kg"), F.when(~new, F.col("price_kg"))
    checkpoint_root(clean.sparkSession)
    # series are picked by their weekly values: dealing out the quotes by series would
    # send all quotes of the most frequent one to one task
    stats = quotes.groupBy(*KEYS).agg(
        F.avg(price).alias("price_mean"), F.stddev_samp(price).alias("price_std"),
        F.avg(old).alias("old_mean"), F.stddev_samp(old).alias("old_std"), F.max(new).alias("_new")).checkpoint()
    touched = checked_broadcast(stats.filter("_new").select(*GROUP).distinct())
    return stats.drop("_new").join(touched, GROUP, "left_semi")


def filled(stats: DataFrame) -> DataFrame:
    """The panel of these weekly values, as ``all_series_panel`` gives it."""
    return fill_panel(grid_observed_weeks(stats, GROUP, "county", "week"), GROUP).select(*GROUP, *PANEL_COLUMNS)


def differs(a: Column, b: Column) -> Column:
    apart = F.abs(a - b) > 1e-6 * F.greatest(F.lit(1.0), F.abs(a))
    return F.coalesce(apart, a.isNull() != b.isNull())


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks ('added') or has with other values ('changed')."""
    def named(panel: DataFrame, age: str) -> DataFrame:
        return panel.select(*KEYS, F.col("price_mean").alias(f"{age}_price"), F.col("price_std").alias(f"{age}_std"),
                            F.col("fill_source").alias(f"{age}_source"), F.lit(True).alias(f"_{age}"))

    both = named(after, "new").join(named(before, "old"), KEYS, "left")
    other = (differs(F.col("old_price"), F.col("new_price")) | differs(F.col("old_std"), F.col("new_std"))
             | ~F.col("old_source").eqNullSafe(F.col("new_source")))
    return both.withColumn("change", F.when(F.col("_old").isNull(), "added").when(other, "changed")).filter(
        "change is not null").select(*KEYS, "change", "old_price", "new_price", "old_std", "new_std", "old_source", "new_source")


def panel_refresh(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Panel rows that the quotes fetched from ``cutoff`` on add or change (default: the latest week's Monday)."""
    clean = survey_quote_ingest(spark, base)
    stats = touched_stats(clean, cutoff or latest_monday(clean))
    old = stats.filter("old_mean is not null").select(*KEYS, F.col("old_mean").alias("price_mean"),
                                                      F.col("old_std").alias("price_std"))
    return changes(filled(old), filled(stats.drop("old_mean", "old_std")))


def _runs(spark: SparkSession, store: str) -> list[str]:
    """Folders of the finished runs, oldest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/run=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(s.getPath().getParent()) for s in found)


def stored_panel(spark: SparkSession, store: str) -> DataFrame:
    """The current panel: each series from the newest finished run that wrote it."""
    rows = None
    for k, path in enumerate(_runs(spark, store)):
        part = spark.read.parquet(path).withColumn("run", F.lit(k))
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        raise FileNotFoundError(f"no finished run in {store}")
    newest = rows.groupBy(*GROUP).agg(F.max("run").alias("run"))
    return rows.join(newest, [*GROUP, "run"], "left_semi").drop("run")


def run_panel_refresh(spark: SparkSession, base: str, store: str, cutoff, until=None) -> None:
    """Bring the stored panel up to date with the quotes fetched from ``cutoff`` to before ``until``.

    The touched series are written to a folder named after the cutoff, which
    counts once it is complete; readers see the old panel until then.  After a
    stop, the same call writes the same folder again.  Series without new
    quotes are not written.
    """
    clean = survey_quote_ingest(spark, base)
    if until is not None:
        clean = clean.filter(F.col("fetched_at") < F.lit(until).cast("timestamp"))
    name = "".join(c for c in str(cutoff) if c.isdigit()).ljust(14, "0")
    filled(touched_stats(clean, cutoff).drop("old_mean", "old_std")).write.mode("overwrite").parquet(
        f"{store.rstrip('/')}/run={name}")
