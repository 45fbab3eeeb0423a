"""Merkle manifest of a dataset: one tree per group of rows, one more over the groups.

A parent is the SHA-256 of its children's digests.  While it is hashed, a copy
of the hash state is kept before every child, so that a changed child is folded
into the root from that state on: with the new digest and the siblings to its
right, never again with those to its left.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.llm.common import written

ARITY = 2
HEIGHT = 12  # levels that one task builds at a time: 4,096 nodes

NODE = "key string, at long, n long, digest string"
PATH = "key string, at long, lefts array<string>, rights array<string>, subroot string, root string"
PROOF = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
         "folded_root string, verified boolean, lang string")


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of the values, each as UTF-8 byte count, colon and text, or `-` for null."""
    texts = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


class Parent:
    """A node that keeps the hash state before each of its children."""

    __slots__ = ("children", "states", "digest")

    def __init__(self, children: list[bytes]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, digest: bytes) -> bytes:
        """This node's digest if the child at `slot` had another one."""
        state = self.states[slot].copy()
        state.update(digest)
        for right in self.children[slot + 1:]:
            state.update(right)
        return state.hexdigest().encode()


def subtree(digests: list[bytes], n: int) -> list[list[Parent]]:
    """Up to HEIGHT levels of parents over a slice of a level with n nodes in all.

    Runs of ARITY nodes get a parent each, a shorter last run too; the levels end
    where the whole tree has come down to one node.
    """
    levels = []
    while n > 1 and len(levels) < HEIGHT:
        levels.append([Parent(digests[i:i + ARITY]) for i in range(0, len(digests), ARITY)])
        digests, n = [p.digest for p in levels[-1]], -(-n // ARITY)
    return levels


def _sorted_digests(nodes: pd.DataFrame) -> tuple[pd.DataFrame, list[bytes], list[list[Parent]]]:
    nodes = nodes.sort_values("at")
    digests = [x.encode() for x in nodes["digest"]]
    return nodes, digests, subtree(digests, int(nodes["n"].iloc[0]))


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes, digests, levels = _sorted_digests(nodes)
    top, width = levels[-1][0].digest if levels else digests[0], ARITY ** HEIGHT
    return pd.DataFrame({"key": [nodes["key"].iloc[0]], "at": [nodes["at"].iloc[0] // width],
                         "n": [-(-nodes["n"].iloc[0] // width)], "digest": [top.decode()]})


def _chain(levels: list[list[Parent]], i: int) -> list[tuple[Parent, int]]:
    """The parents above node i with the slot that leads down to it."""
    chain = []
    for level in levels:
        chain.append((level[i // ARITY], i % ARITY))
        i //= ARITY
    return chain


def _sides(parent: Parent, slot: int) -> tuple[str, str]:
    return b"".join(parent.children[:slot]).decode(), b"".join(parent.children[slot + 1:]).decode()


def _paths(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Siblings left and right of every node, level by level up to the root."""
    nodes, _, levels = _sorted_digests(nodes)
    up = above.iloc[0]
    sides = [[_sides(*step) for step in _chain(levels, i)] for i in range(len(nodes))]
    return pd.DataFrame({"key": nodes["key"], "at": nodes["at"],
                         "lefts": [[a for a, _ in s] + list(up["lefts"]) for s in sides],
                         "rights": [[b for _, b in s] + list(up["rights"]) for s in sides],
                         "subroot": up["subroot"], "root": up["root"]})


def _proofs(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proof digest and folded root of every leaf."""
    nodes, _, levels = _sorted_digests(nodes)
    up = above.iloc[0]
    higher = [(sha256(left.encode()), right.encode()) for left, right in zip(up["lefts"], up["rights"])]
    tail = "".join(a + b for a, b in zip(up["lefts"], up["rights"])).encode()
    proofs, roots = [], []
    for i, found in enumerate(nodes["found"]):
        proof, digest = sha256(), found.encode()
        for parent, slot in _chain(levels, i):
            for k, child in enumerate(parent.children):
                if k != slot:
                    proof.update(child)
            digest = parent.fold(slot, digest)
        proof.update(tail)
        for before, right in higher:
            state = before.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    return pd.DataFrame({"doc_id": nodes["doc_id"].astype("Int64"), "leaf": nodes["digest"], "subroot": up["subroot"],
                         "root": up["root"], "proof_sha256": proofs, "folded_root": roots,
                         "verified": [x == up["root"] for x in roots], "lang": nodes["lang"]})


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """`at`, the position of each row within its key from 0, and `n`, the key's rows.

    Rows are sorted by ranges, so a key with most of the rows spreads over many
    tasks; only one row per key and range is summed up in order.
    """
    ranged = written(rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
                     .withColumn("seq", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("seq", 33)  # the id holds the task in its upper bits, the row in the lower 33
    sums = ranged.groupBy("key", part.alias("part")).agg(F.min("seq").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("key")
    offsets = sums.select("key", "part", (F.sum("rows").over(own.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
                          F.sum("rows").over(own).alias("n"))
    return (ranged.withColumn("part", part).join(offsets, ["key", "part"])
            .withColumn("at", F.col("seq") + F.col("shift")).drop("seq", "part", "shift"))


def _slices(nodes: DataFrame):
    return nodes.groupBy("key", F.floor(F.col("at") / ARITY ** HEIGHT))


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then the tops of their slices, and so on to one node per key."""
    stages, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(stages) == 1 or most > 1:
        stages.append(written(_slices(stages[-1].select("key", "at", "n", "digest")).applyInPandas(_top, NODE), "manifest-tops"))
        most = -(-most // ARITY ** HEIGHT)
    return stages


def _descended(stages: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the tops of the first stage's slices, from those of the single top nodes."""
    for nodes in reversed(stages[1:-1]):
        paths = written(_slices(nodes).cogroup(paths.groupBy("key", "at")).applyInPandas(_paths, PATH), "manifest-paths")
    return paths


def proofs(rows: DataFrame) -> DataFrame:
    """Root, proof and check of every row: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified, lang.

    `rows` has doc_id, lang, leaf (the row's recorded digest) and found (its
    digest now, for instance after a transfer).  Each lang has a tree over its
    leaves by doc_id; the trees' roots, by lang with null first, have one more.
    `proof_sha256` is the digest of the siblings on the way from leaf to root,
    `folded_root` the root that `found` leads to, `verified` whether that is
    the recorded root.

    Null ids come first in their tree; rows with equal ids are ordered by leaf,
    so repeated rows have a leaf each.  A group with one row has that leaf as its
    root.  An empty table gives an empty result; other columns are ignored.
    """
    # a key that is never null and sorts null langs first
    key = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = written(rows.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                                 F.col("leaf").alias("digest"), "found").withColumn("key", key), "manifest-leaves")
    trees = _climbed(numbered(leaves, "doc_id", "digest", "found"))
    tops = trees[-1].select(F.lit("").alias("key"), F.col("key").alias("tree"), "digest")
    forest = _climbed(written(numbered(tops, "tree"), "manifest-forest"))
    none = F.array().cast("array<string>")
    root = forest[-1].select("key", "at", none.alias("lefts"), none.alias("rights"),
                             F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _slices(forest[0]).cogroup(_descended(forest, root).groupBy("key", "at")).applyInPandas(_paths, PATH)
    tree_paths = above.drop("key", "subroot").join(forest[0].select("at", "tree", F.col("digest").alias("subroot")), "at").select(
        F.col("tree").alias("key"), F.lit(0).cast("long").alias("at"), "lefts", "rights", "subroot", "root")
    slices = _descended(trees, written(tree_paths, "manifest-trees"))
    return _slices(trees[0]).cogroup(slices.groupBy("key", "at")).applyInPandas(_proofs, PROOF)
