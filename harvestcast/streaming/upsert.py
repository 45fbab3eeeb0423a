"""Keyed tables that batches keep current, and the logs they are computed from.

A table holds every value that a row ever had, each with a version number; a
reader sees the newest value of each key.  So an update only adds files: it
writes the rows it changed, reads none of the others, and a stop at any point
loses nothing.  Repeating an update after a failure writes the same values
again under a newer version.  One writer at a time may update a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from harvestcast.operators.joins import BROADCAST_MAX_ROWS, checked_broadcast


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the listing
        return df
    except AnalysisException:
        return None


def upsert(spark: SparkSession, updates: DataFrame, path: str, partition: str) -> None:
    """Write new values for the keys in ``updates``; all other rows stay as they are."""
    existing = read_if_exists(spark, path)
    newest = existing.agg(F.max("version")).first()[0] if existing is not None else None
    (updates.withColumn("version", F.lit((newest or 0) + 1).cast("long")).hint("rebalance", partition)
     .write.mode("append").partitionBy(partition).parquet(path))


def current_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of each key (nulls are a key of their own), with the columns of ``schema``.

    A table that was never written has no rows.
    """
    found = read_if_exists(spark, path)
    if found is None:
        return spark.createDataFrame([], schema)
    columns = spark.createDataFrame([], schema).columns
    values = [c for c in columns if c not in keys]
    # dealt out first: rows of many keys gain nothing from sorting and combining where they are read
    newest = found.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("row"))
    return newest.select(*[F.col(c if c in keys else f"row.{c}").alias(c) for c in columns])


def touched_groups(logged: DataFrame, new: Column, keys: list[str], few: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """All logged rows of the groups of ``keys`` that have a ``new`` row; nulls are keys like any other.

    The keys of up to ``few`` new rows are sent to every task, so that only
    their groups are shuffled.  More new rows touch most groups: each row is
    then shuffled once, to its group, where ``summarise`` finds it in place.
    A group is what one week holds for its keys, so it fits a task.
    """
    added = logged.filter(new).select(*keys)
    if added.limit(few + 1).count() <= few:
        touched = F.broadcast(added.distinct())
        return logged.join(touched, [logged[k].eqNullSafe(touched[k]) for k in keys], "left_semi")
    return logged.withColumn("_touched", F.max(new).over(Window.partitionBy(*keys))).filter("_touched").drop("_touched")


def refresh_groups(rows: DataFrame, log: str, table: str, keys: list[str],
                   summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` to the log and recompute the groups of ``keys`` that they touch.

    Only the touched weeks of the log are read.  ``summarise`` turns logged
    rows into one row per group and must count repeated rows once, because a
    repeated batch is logged again.  ``rows`` are computed once: the log tells
    which groups they touch by the number of the merge that wrote them.
    """
    spark = rows.sparkSession
    merge = uuid.uuid4().int >> 65
    (rows.hint("rebalance", "week").withColumn("merge", F.lit(merge)).write.mode("append")
     .partitionBy("week").parquet(log))
    # logs begun without merge numbers are read with nulls there
    logged = spark.read.schema(StructType([*rows.schema, StructField("merge", LongType())])).parquet(log)
    new = F.col("merge") == merge
    weeks = checked_broadcast(logged.filter(new).select("week").distinct())
    if weeks.isEmpty():
        return
    # the plain join on week skips the log's other partitions
    touched = touched_groups(logged.join(weeks, "week"), new, keys)
    upsert(spark, summarise(touched), table, "week")


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition: str) -> None:
    """Append the rows whose ``keys`` the table does not hold yet; nulls count as equal.

    Equal new rows become one, so a repeated run adds nothing.
    """
    rows = rows.dropDuplicates(keys)
    existing = read_if_exists(spark, path)
    if existing is not None:
        old = existing.select(partition, *keys)
        rows = rows.join(old, [rows[k].eqNullSafe(old[k]) for k in [partition, *keys]], "left_anti")
    rows.write.mode("append").partitionBy(partition).parquet(path)
