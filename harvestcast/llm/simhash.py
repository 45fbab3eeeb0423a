"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import components, read, written

BITS = 64
SEED = 42
# Variants that a task holds at a time: 4 million take about 100 MB.
VARIANTS_AT_ONCE = 4_000_000


def fingerprint(data: bytes | None, shingle_words: int) -> int:
    """Majority of the bits of the shingles' XXH64 values; 0 without words."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    text, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())],
                      dtype=np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint (as a signed long) of every whole text."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(of, "doc_id long, fp long")


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks of up to `most` ones among the lowest `bits` bits."""
    masks = {0}
    for _ in range(most):
        masks |= {m | 1 << i for m in masks for i in range(bits)}
    return np.array(sorted(masks), dtype=np.uint64)


def _collisions(fps: np.ndarray, left: np.ndarray, bits: int, masks: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that share a variant in one part of the variants' space.

    `left` says how many bits each may still flip, among the lowest `bits`.
    A part with too many variants is halved at its next bit.
    """
    groups = [(k, np.flatnonzero(left == k)) for k in range(int(left.max(initial=0)) + 1)]
    for k, _ in groups:
        if (bits, k) not in masks:
            masks[bits, k] = _flips(bits, k)
    if bits and len(fps) > 1 and sum(len(at) * len(masks[bits, k]) for k, at in groups) > VARIANTS_AT_ONCE:
        top = (fps >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            rest = left - (top != side)
            stay = np.flatnonzero(rest >= 0)
            # the bit is settled, so fingerprints of both sides now agree in it
            for a, b in _collisions(fps[stay], rest[stay], bits - 1, masks):
                yield stay[a], stay[b]
        return
    low = np.uint64((1 << bits) - 1)
    variants = np.concatenate([((fps[at] & low)[:, None] ^ masks[bits, k]).ravel() for k, at in groups])
    owners = np.concatenate([np.repeat(at, len(masks[bits, k])) for k, at in groups])
    order = np.argsort(variants)
    variants, owners = variants[order], owners[order]
    same = np.flatnonzero(variants[1:] == variants[:-1])
    pairs = np.unique(np.stack([owners[same], owners[same + 1]], axis=1), axis=0)
    yield pairs[:, 0], pairs[:, 1]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index linked to each of n items."""
    root = np.arange(n)
    while len(a):
        least, before = np.minimum(root[a], root[b]), root.copy()
        for x in (a, b, before[a], before[b]):
            np.minimum.at(root, x, least)
        root = root[root]
        if (root == before).all():
            break
    return root


def linked_fingerprints(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `max_bits` apart.

    Two fingerprints are that close exactly if some value lies within half the
    distance of both.  Every fingerprint goes to each part of the value space
    (a setting of its leading bits) that its variants reach; there the
    variants are made, sorted and compared, so they never travel themselves.
    Colliding pairs are verified, and each part returns only the links that
    hold its groups together: at most one for a fingerprint.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side takes half of the distance")
    half = max_bits // 2
    total = fps.count()
    lead = 8
    while lead < 20 and total * len(_flips(BITS - lead, half)) >> lead > VARIANTS_AT_ONCE // 2:
        lead += 1
    reach = F.array(*[F.lit(int(m)) for m in _flips(lead, half)])
    parts = fps.select("fp", F.shiftrightunsigned("fp", BITS - lead).alias("own")).select(
        "fp", "own", F.explode(reach).alias("flip")).select("fp", F.col("own").bitwiseXOR(F.col("flip")).alias("part"))

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["fp"].to_numpy().astype(np.int64)).view(np.uint64)
        used = np.bitwise_count((own >> np.uint64(BITS - lead)) ^ np.uint64(key[0]))
        root = np.arange(len(own))
        for a, b in _collisions(own, half - used.astype(np.int64), BITS - lead, {}):
            near = np.bitwise_count(own[a] ^ own[b]) <= max_bits
            a, b = np.concatenate([np.arange(len(own)), a[near]]), np.concatenate([root, b[near]])
            root = _roots(len(own), a, b)
        held = np.flatnonzero(root != np.arange(len(own)))
        return pd.DataFrame({"a": own[held].view(np.int64), "b": own[root[held]].view(np.int64)})

    return parts.groupBy("part").applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Texts of fewer words than a shingle count as one shingle.  Equal rows and
    copies share a fingerprint, so a group of copies costs one fingerprint
    however large it is.  An empty table gives an empty result; other columns
    of `docs` are ignored.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(linked_fingerprints(distinct, max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(
        "fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, up to 4 differing bits."""
    return near_duplicates(read(spark, base, "documents"), shingle_words=4, max_bits=4)
