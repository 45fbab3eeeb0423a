"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.session import staged


def value_counts(df: DataFrame, key: str, x: str) -> DataFrame:
    """key, value and how often it occurs: spread over tasks by value, so no group meets in one."""
    return staged(df.filter(F.col(x).isNotNull()).groupBy(key, F.col(x).alias("value")).agg(
        F.count(F.lit(1)).alias("times")), "value-counts")


def exact_quantiles(counts: DataFrame, key: str, shares: Sequence[float]) -> DataFrame:
    """Per key, ``quantiles``: the value at position share * (n - 1) from 0, interpolated, for each share.

    ``counts`` comes from ``value_counts``.  Values are sorted in ranges that
    split large groups; each range adds up its own counts, and one row per key
    and range tells where it starts.
    """
    ranged = staged(counts.repartitionByRange(key, "value").withColumn("part", F.spark_partition_id()), "value-ranges")
    own = Window.partitionBy(key)
    parts = ranged.groupBy(key, "part").agg(F.sum("times").alias("rows"))
    starts = parts.select(key, "part", (F.sum("rows").over(own.orderBy("part")) - F.col("rows")).alias("start"),
                          F.sum("rows").over(own).alias("n"))
    up_to = F.sum("times").over(Window.partitionBy(key, "part").orderBy("value"))
    placed = ranged.withColumn("up_to", up_to).join(starts, [key, "part"]).withColumn("end", F.col("start") + F.col("up_to"))

    def at(position):
        inside = (position >= F.col("end") - F.col("times")) & (position < F.col("end"))
        return F.max(F.when(inside, F.col("value")))

    found, values = [], []
    for i, share in enumerate(shares):
        place = F.lit(float(share)) * (F.col("n") - 1)
        found += [at(F.floor(place)).alias(f"lo{i}"), at(F.ceil(place)).alias(f"hi{i}")]
        part = F.lit(float(share)) * (F.col("n") - 1) % 1
        values.append(F.col(f"lo{i}") + part * (F.col(f"hi{i}") - F.col(f"lo{i}")))
    return placed.groupBy(key).agg(F.max("n").alias("n"), *found).select(key, F.array(*values).alias("quantiles"))
