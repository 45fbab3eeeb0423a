"""Fitted boosted trees as a table of nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.plans.models import fit_level_model
from harvestcast.session import scratch_path


def saved_nodes(spark: SparkSession, model: GBTRegressionModel) -> DataFrame:
    """The nodes as MLlib stores them: tree, n (the node's fields)."""
    path = scratch_path(spark, "tree-nodes")
    model.write().save(path)
    return spark.read.parquet(f"{path}/data").select(F.col("treeID").alias("tree"), F.col("nodeData").alias("n"))


def tree_nodes(spark: SparkSession, model: GBTRegressionModel, features: Sequence[str]) -> DataFrame:
    """One row per node: tree, node, feature, threshold, left_values, left_node, right_node, value, n_rows, gain.

    Inner nodes send a row left when its feature is at most ``threshold``, or
    among ``left_values`` for a categorical feature.  A leaf's ``value`` is what it adds
    to the prediction, its tree's weight included.
    """
    names = F.array(*map(F.lit, features))
    weights = F.array(*[F.lit(float(w)) for w in model.treeWeights])
    inner = F.col("n.leftChild") >= 0
    split = F.col("n.split")
    continuous = split["numCategories"] < 0
    left = split["leftCategoriesOrThreshold"]
    return saved_nodes(spark, model).select(
        F.col("tree").cast("int"), F.col("n.id").cast("int").alias("node"),
        F.when(inner, F.get(names, split["featureIndex"])).alias("feature"),
        F.when(inner & continuous, F.get(left, F.lit(0))).alias("threshold"),
        F.when(inner & ~continuous, left.cast("array<int>").cast("array<string>")).alias("left_values"),
        F.when(inner, F.col("n.leftChild")).cast("int").alias("left_node"),
        F.when(inner, F.col("n.rightChild")).cast("int").alias("right_node"),
        F.when(~inner, F.col("n.prediction") * F.get(weights, F.col("tree"))).alias("value"),
        F.col("n.rawCount").cast("long").alias("n_rows"), F.when(inner, F.col("n.gain")).alias("gain"))


def price_model_trees(spark: SparkSession, base: str) -> DataFrame:
    """The nodes of the price-level model."""
    model, _, features = fit_level_model(spark, base)
    return tree_nodes(spark, model, features).drop("gain")


def split_counts(nodes: DataFrame) -> DataFrame:
    """Per feature, the inner nodes that split on it and their total gain."""
    return nodes.filter("feature is not null").groupBy("feature").agg(
        F.count(F.lit(1)).alias("splits"), F.sum("gain").alias("gain"))


def run_price_model_trees(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the nodes and the split counts of the price-level model."""
    model, _, features = fit_level_model(spark, base)
    nodes = tree_nodes(spark, model, features)
    nodes.write.mode("overwrite").parquet(f"{out_dir}/level_model_trees")
    split_counts(spark.read.parquet(f"{out_dir}/level_model_trees")).write.mode("overwrite").parquet(
        f"{out_dir}/level_model_splits")
