"""Bounded, repeatable samples of labelled texts for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(texts: DataFrame, labels: DataFrame, per_label: int, most_bytes: int) -> list[tuple[bytes, object]]:
    """About `per_label` (text, label) pairs of each label, whole texts.

    The texts of a label hold `per_label` times `most_bytes` bytes in all, and the
    one that reaches this bound: where texts are long, fewer are drawn.

    `texts` has doc_id and text, `labels` doc_id and label.  A hash of the id
    decides, so reruns draw the same rows, in the same order, on any
    partitioning.  Ids are drawn from the labels alone; only the drawn texts
    move.
    """
    labels = labels.filter("label is not null").select("doc_id", "label")
    counts = labels.groupBy("label").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = (labels.withColumn("draw", draw).join(F.broadcast(counts), "label")
             .filter(F.col("draw") * F.col("n") < per_label).select("draw", "doc_id", "label"))
    earlier = Window.partitionBy("label").orderBy("draw", "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    found = (texts.filter("text is not null").select("doc_id", F.col("text").cast("binary"))
             .join(F.broadcast(drawn), "doc_id").withColumn("before", F.sum(F.octet_length("text")).over(earlier))
             .filter(F.coalesce("before", F.lit(0)) < per_label * most_bytes)
             .select("draw", "doc_id", "label", "text").collect())
    found.sort(key=lambda r: (r["draw"], r["doc_id"], bytes(r["text"])))
    return [(bytes(r["text"]), r["label"]) for r in found]
