"""What the corpus operators share: reading tables, staging results, freeing shuffles, components."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.session import scratch_path

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return; `bytes.split()` cuts at the same six.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps start from the files: a lost executor costs no recomputation,
    and a result that is used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def never_broadcast(df: DataFrame) -> DataFrame:
    """Join this side by sorting: it grows with the corpus, however small it is today."""
    return df.hint("merge")


class Steps:
    """Tables that one computation writes and drops again as soon as later steps don't need them."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.paths[name] = path = scratch_path(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote; each has a folder of its own."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Within the block, each finished write frees the shuffle files it used."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, root) per linked node.

    `root` is the smallest node that can be reached.  Each round hangs the
    neighbours of a node on its smallest neighbour, first the larger ones,
    then the smaller ones, until nothing changes; the rounds grow with the
    logarithm of a component's size.  Links stay on the executors and every
    round is written to the shared folder.  An empty table gives no rows.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return (df.filter("a != b")
                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def hung(links: DataFrame, larger: bool) -> DataFrame:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        near = around.join(least, "a")
        if larger:
            return near.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (near.select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.select("a", F.col("m").alias("b"))))

    def digest(links: DataFrame):
        return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    links = written(pairs(edges), "links")
    state = digest(links)
    while state[0]:
        links = written(pairs(hung(pairs(hung(links, True)), False)), "links")
        last, state = state, digest(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
