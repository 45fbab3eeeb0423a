"""Mixing sources to target weights by words, with exact budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestcast.llm.common import WORD_PATTERN, read, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 2.0


def shared_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share `total` by weight; no target exceeds `most` times its size, and the excess is shared again."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        weight = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = left * weights[i] / weight
        full = {i for i in open_ if targets[i] > most * sizes[i]}
        for i in full:
            targets[i] = most * sizes[i]
        if not full:
            break
        open_ -= full
    return targets


def source_targets(sized: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """source, source_size and target; the driver sees one row per source, never documents."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in rows]
    targets = shared_targets(sizes, [weights[i % len(weights)] for i in range(len(rows))],
                             share * sum(sizes), MOST_EPOCHS)
    return sized.sparkSession.createDataFrame(
        [(r["source"], n, float(t)) for r, n, t in zip(rows, sizes, targets)],
        "source string, source_size long, target double")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code-point order (null last) take the weights in turn and share
    `share` times all words.  A source runs through whole epochs of its
    documents while its target lasts; in the last one, documents count in the
    order of a hash of their id until the budget is spent, so the document at
    the cut gives only its first words and each source meets its target to
    the word.  Reruns give the same mix.

    Null and blank texts have size 0 and are never taken; documents whose
    hashes tie are ordered by id and size; repeated rows count each; an empty
    table gives an empty result; other columns of `docs` are ignored.
    """
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    order = ["key", "doc_id", "size"]
    # sorted ranges: a source with a third of all documents spreads over many
    ranged = written(sized.repartitionByRange("source", *order).sortWithinPartitions("source", *order)
                     .withColumn("part", F.spark_partition_id()), "mix-order")
    sums = ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = sums.withColumn("before_part", F.sum("part_size").over(
        Window.partitionBy("source").orderBy("part")) - F.col("part_size")).select(
        F.col("source").alias("s"), F.col("part").alias("p"), "before_part")
    goals = source_targets(ranged, weights, share).withColumnRenamed("source", "g")
    running = ranged.withColumn("in_part", F.sum("size").over(
        Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)))
    placed = (running.join(earlier, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("g"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - epochs * F.col("source_size")
    before = F.col("before_part") + F.coalesce("in_part", F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return placed.select("doc_id", "size", "source_size", "target",
                         (epochs * F.col("size") + last).cast("long").alias("taken"), "source")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixed(read(spark, base, "documents"))
