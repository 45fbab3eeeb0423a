"""Exact removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import Steps, read, shuffles_freed

BASE = 0x9E3779B97F4A7C15
# The lowest bits of a packed name hold its position: texts up to 64 GB.
POSITION = (1 << 36) - 1

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)
_letters = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, x, np.uint64)]), dtype=np.uint64)
                        for x in (BASE, pow(BASE, -1, 1 << 64)))
    return _powers


def names(data: bytes, length: int) -> np.ndarray:
    """A number for the string of `length` bytes at each position; equal strings have equal numbers."""
    up, down = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters[np.frombuffer(data, np.uint8)] * up[:len(data)], out=sums[1:])
    x = (sums[length:] - sums[:-length]) * down[:len(data) - length + 1]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` neighbours, from running minima within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n - width + 1], forward[width - 1:n])


def anchored(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of `length` bytes that share an anchor: start, end, and names.

    The anchor of a window is the half-length string in it with the smallest
    name, so equal windows have equal anchors at equal places, wherever they
    occur.  Returned are the first window and the end of each run, the name of
    its anchor, and two numbers for all bytes that the run spans.
    """
    half = length // 2
    own = names(data, half)
    packed = (own & np.uint64(~POSITION & (1 << 64) - 1)) | np.arange(len(own), dtype=np.uint64)
    at = (_least_of_each(packed, length - half + 1) & np.uint64(POSITION)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    end = np.concatenate([start[1:], [len(at)]])
    # the anchor's place in the run tells apart equal bytes with other windows
    spans = b"".join(xxhash.xxh3_128_digest(data[a:b + length - 1], p) for a, b, p in
                     zip(start.tolist(), end.tolist(), (at[start] - start).tolist()))
    spans = np.frombuffer(spans, np.int64).reshape(-1, 2)
    return start, end, own[at[start]].view(np.int64), spans[:, 0], spans[:, 1]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(i, anchored(x, length)) for i, x in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                     if x and len(x) >= length]
            if parts:
                columns = [np.concatenate(c) for c in zip(*(p for _, p in parts))]
                ids = np.repeat(np.array([i for i, _ in parts], np.int64), [len(p[0]) for _, p in parts])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, *columns)],
                                                 ["doc_id", "start", "end", "anchor", "span_a", "span_b"])

    return docs.mapInArrow(of, "doc_id long, start long, end long, anchor long, span_a long, span_b long")


def _positions(runs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Each window of the runs with its rank pair: the names of its two halves."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = length // 2
        for batch in batches:
            for i, text, runs_ in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
                own = names(text, half).view(np.int64)
                at = np.concatenate([np.arange(r["start"], r["end"]) for r in runs_])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), i)), pa.array(at), pa.array(own[at]), pa.array(own[at + length - half])],
                    ["doc_id", "at", "first", "second"])

    by_doc = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return docs.join(by_doc, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        of, "doc_id long, at long, first long, second long")


def _cut(docs: DataFrame, windows: DataFrame, length: int, keep_text: bool) -> DataFrame:
    """Remove the bytes that the repeated windows cover."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                text = text or b""
                edges = np.zeros(len(text) + 1, np.int64)
                for r in runs or ():
                    edges[r["start"]] += 1
                    edges[r["end"] + length - 1] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), len(text) - len(kept), spans, kept if keep_text else hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary() if keep_text else pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", last.split()[0]])

    last = "kept binary" if keep_text else "kept_sha256 string"
    by_doc = windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return docs.join(by_doc, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        of, f"doc_id long, n_bytes long, n_removed long, n_spans long, {last}")


def without_repeats(docs: DataFrame, length: int = 200, keep_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that starts more than once in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    what is left of the text as bytes, or only its SHA-256 digest.

    Repeats are found by prefix doubling over ranks, which here are numbers
    equal for equal strings.  Strings of half the length are ranked first, at
    anchors that equal windows choose alike; where that rank is unique, so are
    all windows around it, and they are left out.  Where all bytes around an
    anchor repeat, every window there does.  The other positions, mostly the
    edges of repeated passages, get the pair of their rank and the rank half
    the length further on, and pairs that occur twice mark repeats.

    Null texts count as empty.  Texts shorter than `length` stay whole, and a
    text may repeat itself.  Rows with the same doc_id must not differ in their
    text: each doc_id is one document.  An empty table gives an empty result;
    other columns of `docs` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    span = ["anchor", "span_a", "span_b"]
    steps = Steps(spark)
    with shuffles_freed(spark):
        runs = steps.write(_runs(texts, length), "runs")
        shared = steps.write(runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors")
        runs = steps.write(runs.join(shared, "anchor"), "shared-runs")
        steps.drop("runs", "anchors")
        spans = steps.write(runs.groupBy(*span).agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "end")).alias("run")), "spans")
        whole = steps.write(runs.join(spans.filter("n > 1").select(*span), span).select("doc_id", "start", "end"), "whole-runs")
        # one run stands for all that span the same bytes
        several = spans.groupBy("anchor").agg(F.count("*").alias("spans")).filter("spans > 1").select("anchor")
        open_runs = steps.write(spans.join(several, "anchor").select("run.*"), "open-runs")
        steps.drop("shared-runs", "spans")
        positions = steps.write(_positions(open_runs, texts, length), "positions")
        pairs = steps.write(positions.groupBy("first", "second").agg(F.count("*").alias("n")).filter("n > 1")
                            .select("first", "second"), "repeated-pairs")
        single = positions.join(pairs, ["first", "second"]).select(
            "doc_id", F.col("at").alias("start"), (F.col("at") + 1).alias("end"))
        repeated = steps.write(whole.unionByName(single), "repeats")
        steps.drop("whole-runs", "open-runs", "positions", "repeated-pairs")
    return _cut(texts, repeated, length, keep_text)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur elsewhere."""
    return without_repeats(read(spark, base, "documents"), length=200, keep_text=False)
