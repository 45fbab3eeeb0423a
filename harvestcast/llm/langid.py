"""Language identification from averaged embeddings of hashed subwords."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read
from harvestcast.llm.samples import labelled_sample

BUCKETS = 1 << 15
WIDTH = 16
UNKNOWN = "und"

_letter_table: np.ndarray | None = None


def _letters() -> np.ndarray:
    global _letter_table
    if _letter_table is None:
        _letter_table = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _letter_table


def subwords(text: str) -> np.ndarray:
    """How often each bucket is hit by the text's subwords.

    Subwords are runs of 1 to 4 characters of a lower-cased word with a blank
    on either side; other characters than letters count as blanks.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 32).astype(np.uint64)
    counts = np.zeros(BUCKETS, np.int64)
    h = np.zeros(len(points), np.uint64)
    for n in range(1, 5):
        m = len(points) - n + 1
        if m < 1:
            break
        h = h[:m] * np.uint64(0x100000001B3) + points[n - 1:] + np.uint64(n)
        inside = letter[:m].copy() if n == 1 else np.ones(m, bool)
        for k in range(1, n - 1):
            inside &= letter[k:k + m]
        if n == 2:
            inside = letter[:m] | letter[1:]
        mixed = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        counts += np.bincount((mixed[inside] >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Labels, the score of each bucket for each label, and how sure a prediction must be."""
    labels: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Label, calibrated probability, and whether it is accepted."""
        if not self.labels or not text or not _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)].any():
            return UNKNOWN, 0.0, False
        p = self.probabilities(subwords(text))
        best = int(p.argmax())
        return self.labels[best], float(p[best]), bool(p[best] >= self.least_score)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        # the mean embedding times the softmax weights is the mean of the buckets' scores
        return _softmax((counts @ self.scores / max(counts.sum(), 1) + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_language_model(sample: list[tuple[bytes, str]], epochs: int = 5, rate: float = 0.5,
                       most_wrong: float = 0.01) -> LanguageModel:
    """Train embeddings and softmax by stochastic gradient descent; every fifth text calibrates.

    Each text gives a whole and a short piece, so that short texts are learned
    too.  Calibration picks the temperature with the best likelihood, then the
    lowest score at which at most `most_wrong` of the accepted pieces are wrong.
    """
    rng = np.random.default_rng(1)
    labels = sorted({y for _, y in sample})
    rows = []
    for k, (data, y) in enumerate(sample):
        text = data.decode("utf-8", "ignore")
        words = text.split()
        at = int(rng.integers(max(1, len(words))))
        for piece in (text, " ".join(words[at:at + int(rng.integers(1, 12))])):
            counts = subwords(piece)
            hit = np.flatnonzero(counts)
            if len(hit):
                rows.append((k % 5 == 0, hit, counts[hit] / counts.sum(), labels.index(y)))
    train, check = [r for r in rows if not r[0]], [r for r in rows if r[0]]
    embed = rng.normal(0, 1 / WIDTH, (BUCKETS, WIDTH))
    weights, bias = np.zeros((WIDTH, len(labels))), np.zeros(len(labels))
    steps, step = epochs * len(train), 0
    for _ in range(epochs):
        for i in rng.permutation(len(train)):
            _, hit, share, y = train[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ embed[hit]
            error = _softmax(mean @ weights + bias)
            error[y] -= 1
            back = weights @ error
            weights -= now * np.outer(mean, error)
            bias -= 0.01 * now * error
            # a bucket moves by its share; the factor makes up for long texts' small shares
            embed[hit] -= now * 20 * np.outer(share, back)
    model = LanguageModel(labels, embed @ weights, bias, 1.0, 0.0)
    if check:
        logits = np.array([share @ model.scores[hit] + bias for _, hit, share, _ in check])
        truth = np.array([y for *_, y in check])

        def likelihood(t: float) -> float:
            return float(np.mean([np.log(_softmax(x / t)[y] + 1e-12) for x, y in zip(logits, truth)]))

        model.temperature = max((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=likelihood)
        p = np.array([_softmax(x / model.temperature) for x in logits])
        order = np.argsort(-p.max(axis=1), kind="stable")
        wrong = np.cumsum(p.argmax(axis=1)[order] != truth[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(wrong <= most_wrong)
        model.least_score = float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0
    return model


def identified(docs: DataFrame, train: DataFrame, per_language: int = 1500, most_bytes: int = 4000) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every whole text of `docs`.

    `train` has doc_id, text and lang; the model is fitted on about
    `per_language` whole texts of each language, or fewer long ones: `most_bytes`
    is their mean size at most, whatever the size of the table.  A prediction uses the text alone.  `accepted` is false
    where the score is too low to trust.

    A text that is null or has no letter gives `und` with score 0, and so does
    every text if nothing was learned.  Repeated rows are predicted each; an
    empty table gives an empty result; other columns are ignored.
    """
    labels = train.filter("text is not null").select("doc_id", F.col("lang").cast("string").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(
        fit_language_model(labelled_sample(train, labels, per_language, most_bytes)))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(None if x is None else x.decode("utf-8", "replace"))
                     for x in batch.column("text").to_pylist()]
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
                ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        of, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from training."""
    docs = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identified(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
