"""Exact top-k search by inner product: ball trees per shard, searched branch and bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read, written

LEAF = 128
SHARD_ROWS = 4096
QUERY_ROWS = 1024


def quantised(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and floor(scale * x) of each component; rows with a null or non-finite one are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return vectors.filter(F.col("embedding").isNotNull() & usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("v"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


class BallTree:
    """Points in an order where each node of a binary tree is a slice within a ball."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.nodes: list[tuple[int, int, np.ndarray, float, int, int]] = []
        order = np.arange(len(points))
        self._split(points, order, 0, len(points))
        self.points, self.ids = points[order], ids[order]

    def _split(self, points: np.ndarray, order: np.ndarray, a: int, b: int) -> int:
        own = points[order[a:b]]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        at = len(self.nodes)
        self.nodes.append((a, b, centre, float(away.max()), -1, -1))
        if b - a > LEAF and away.max() > 0:
            # cut at the median along the line between two far points
            p = own[away.argmax()]
            q = own[((own - p) ** 2).sum(axis=1).argmax()]
            middle = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(own @ (q - p), middle)]
            left = self._split(points, order, a, a + middle)
            right = self._split(points, order, a + middle, b)
            self.nodes[at] = (*self.nodes[at][:4], left, right)
        return at


class Best:
    """The k best (score, id) of each query of a block so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, queries, k
        self.norms = np.sqrt((queries ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, tree: BallTree) -> None:
        """Take in a tree's points, visiting the node with the highest bound first.

        No point of a ball scores above <query, centre> + |query| * radius;
        queries whose k-th score is higher skip the node.
        """
        def bound(node: int, active: np.ndarray) -> np.ndarray:
            _, _, centre, radius, _, _ = tree.nodes[node]
            # the last term covers rounding, so that ties are never cut
            return self.queries[active] @ centre + self.norms[active] * radius * (1 + 1e-9) + 1e-6

        stack = [(0, np.arange(len(self.query_ids)))]
        while stack:
            node, active = stack.pop()
            active = active[bound(node, active) >= self.scores[active, -1]]
            if not len(active):
                continue
            a, b, _, _, left, right = tree.nodes[node]
            if left < 0:
                self._take(active, tree.points[a:b], tree.ids[a:b])
            else:
                ranked = sorted((left, right), key=lambda x: bound(x, active).mean())
                stack += [(x, active) for x in ranked]

    def _take(self, active: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        for k in range(0, len(points), 4096):  # a leaf of equal points may be large
            part = ids[k:k + 4096]
            scores = self.queries[active] @ points[k:k + 4096].T
            scores[self.query_ids[active][:, None] == part] = -np.inf
            some = (scores >= self.scores[active, -1:]).any(axis=1)
            at = active[some]
            all_scores = np.concatenate([self.scores[at], scores[some]], axis=1)
            all_ids = np.concatenate([self.ids[at], np.broadcast_to(part, (len(at), len(part)))], axis=1)
            order = np.lexsort((all_ids, -all_scores))[:, :self.k]
            self.scores[at] = np.take_along_axis(all_scores, order, axis=1)
            self.ids[at] = np.take_along_axis(all_ids, order, axis=1)

    def frame(self) -> pd.DataFrame:
        q, rank = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({"query_id": self.query_ids[q], "rank": (rank + 1).astype(np.int32),
                             "vec_id": self.ids[q, rank], "score": self.scores[q, rank].astype(np.int64)})


def top_k(vectors: DataFrame, every: int = 20, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The k rows of highest integer inner product for each query: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by `every`; their own row
    is no candidate.  Ties go to the smaller vec_id, and a query with fewer
    than k candidates gets all of them.

    Vectors that are null or hold null or non-finite components take no part;
    shorter vectors count as padded with zeros; rows that repeat a vec_id are
    candidates each, unless it is the query's, and equal queries are answered
    once.  An empty table gives an
    empty result; other columns of `vectors` are ignored.
    """
    spark = vectors.sparkSession
    usable = written(quantised(vectors, scale), "vectors")
    n, n_queries, width = usable.agg(F.count("*"), F.count_if(F.col("vec_id") % every == 0),
                                     F.max(F.size("v"))).first()
    shards, blocks, width = -(-n // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1, width or 0

    def packed(rows: DataFrame, parts: int, seed: int) -> DataFrame:
        """Rows dealt evenly by a hash of the id, each part packed into one row."""
        def pack(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
            own = own.sort_values("vec_id", kind="stable")
            return pd.DataFrame({"part": [key[0]], "ids": [own["vec_id"].to_numpy(np.int64).tobytes()],
                                 "points": [_matrix(own["v"], width).tobytes()]})

        part = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
        return rows.withColumn("part", part).groupBy("part").applyInPandas(pack, "part int, ids binary, points binary")

    trees = written(packed(usable, shards, 1), "vector-shards")
    queries = packed(usable.filter(F.col("vec_id") % every == 0).distinct(), blocks, 2)
    # each block of queries meets all shards one after another, and what it has
    # found so far narrows the search of the next
    visits = queries.select(F.col("part").alias("block"), F.lit(-1).alias("shard"), "ids", "points").unionByName(
        trees.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                     F.col("part").alias("shard"), "ids", "points"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        schema = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
        for batch in batches:
            for shard, ids, points in zip(*(batch.column(c) for c in ("shard", "ids", "points"))):
                own = np.frombuffer(ids.as_py(), np.int64)
                values = np.frombuffer(points.as_py()).reshape(len(own), width)
                if shard.as_py() < 0:
                    if best:
                        yield pa.RecordBatch.from_pandas(best.frame(), schema, preserve_index=False)
                    best = Best(own, values, k)
                elif best:
                    best.search(BallTree(values, own))
        if best:
            yield pa.RecordBatch.from_pandas(best.frame(), schema, preserve_index=False)

    return visits.repartition(blocks, "block").sortWithinPartitions("block", "shard").mapInArrow(
        search, "query_id long, rank int, vec_id long, score long")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products for every 20th embedding."""
    return top_k(read(spark, base, "embeddings"), every=20, k=20, scale=64.0)
