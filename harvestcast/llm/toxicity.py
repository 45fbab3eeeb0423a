"""Toxicity by compression distance to toxic and to ordinary text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read
from harvestcast.llm.samples import labelled_sample

LEVEL = 19
ORDINARY_BYTES = 60_000
TOXIC_BYTES = 16_384

# What makes a letter sequence telling: its length, the toxic texts it stands in, how many
# times its share of their words exceeds that in ordinary texts, and by how many standard errors.
GRAM = 5
LEAST_TEXTS = 4
TIMES = 3
ERRORS = 3
_DIGITS = re.compile(rb"[0-9]")
MARKS = b".,;:!?()[]{}\"'*$%&#|<>-_"
# Words whose distance a worker remembers before it starts afresh.
REMEMBERED = 2_000_000

# Savings of fewer bytes are within the noise of compression.
SAVING = 4

# A letter sequence is coded as eight bytes of its own, so only whole sequences match
# and a match outweighs what coding it costs.
_codes = np.random.default_rng(0).integers(0, 1 << 64, (GRAM, 256), dtype=np.uint64)


def windows(data: bytes) -> list[bytes]:
    """The text's words in lower case, without marks around them; numbers and addresses are left out."""
    return [w for w in (x.strip(MARKS) for x in data.decode("utf-8", "replace").lower().encode().split())
            if w and not _DIGITS.search(w)]


def _sequences(word: bytes) -> list[bytes]:
    word = (b" " + word + b" ").ljust(GRAM)
    return [word[i:i + GRAM] for i in range(len(word) - GRAM + 1)]


def _spread(word: bytes) -> bytes:
    """The codes of the word's letter sequences, in order."""
    letters = np.frombuffer((b" " + word + b" ").ljust(GRAM), np.uint8)
    n = len(letters) - GRAM + 1
    out = _codes[0][letters[:n]]
    for k in range(1, GRAM):
        out ^= _codes[k][letters[k:n + k]]
    return out.tobytes()


def _dictionary(pieces: Counter, size: int) -> bytes:
    """The most frequent pieces that fit, most frequent last, where references are cheapest."""
    chosen, used = [], 0
    for piece, _ in sorted(pieces.items(), key=lambda x: (-x[1], x[0])):
        if used + len(piece) > size:
            break
        chosen.append(piece)
        used += len(piece)
    return b"".join(reversed(chosen))


def _shares(texts: list[Counter], among: Counter | None = None) -> tuple[Counter, Counter, Counter]:
    """For each letter sequence: texts that have it, and the sums of its share of their words and of the squares."""
    having, total, squares = Counter(), Counter(), Counter()
    for words in texts:
        size, counts = words.total() + 50, Counter()  # a few words of a short text say little
        for word, n in words.items():
            for g in set(_sequences(word)):
                if among is None or g in among:
                    counts[g] += n
        for g, n in counts.items():
            having[g] += 1
            total[g] += n / size
            squares[g] += (n / size) ** 2
    return having, total, squares


def telling_sequences(toxic: list[Counter], ordinary: list[Counter]) -> set[bytes]:
    """Letter sequences with a clearly larger share of the words in toxic texts than in ordinary ones.

    Shares count, not only presence: a word stem that ordinary texts of a
    language use now and then tells when toxic ones use it all the time.
    """
    having, total, squares = _shares(toxic)
    candidates = Counter({g: n for g, n in having.items() if n >= LEAST_TEXTS})
    _, plain_total, plain_squares = _shares(ordinary, candidates)
    a, b = len(toxic), max(1, len(ordinary))
    telling = set()
    for g in candidates:
        own, plain = total[g] / a, plain_total[g] / b
        error = ((squares[g] / a - own ** 2) / a + (plain_squares[g] / b - plain ** 2) / b + 1e-12) ** 0.5
        if own > TIMES * (plain + 0.003 / b) and own - plain > ERRORS * error:
            telling.add(g)
    return telling


def _stretches(word: bytes, telling: set[bytes]) -> list[bytes]:
    """The codes of the word's runs of telling sequences."""
    codes, out, at = _spread(word), [], 0
    for tells, run in groupby(_sequences(word), telling.__contains__):
        end = at + 8 * len(list(run))
        if tells:
            out.append(codes[at:end])
        at = end
    return out


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionary contents for ordinary and for toxic text.

    Toxic texts are mostly ordinary words, so their dictionary takes only the
    telling parts of words.
    """
    toxic, ordinary = [[Counter(windows(x)) for x in texts] for texts in (toxic, ordinary)]
    telling = telling_sequences(toxic, ordinary)
    common, parts = Counter(), Counter()
    for words in ordinary:
        common.update(words)
    for words in toxic:
        for word, n in words.items():
            for part in _stretches(word, telling):
                parts[part] += n
    frequent = Counter({_spread(w): n for w, n in common.most_common(ORDINARY_BYTES // 8)})
    return _dictionary(frequent, ORDINARY_BYTES), _dictionary(parts, TOXIC_BYTES)


@dataclass
class ToxicityModel:
    """Two dictionaries and the logistic weights that calibrate their distances."""
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.array([-9.0, 0.0, 0.0, 0.0]))

    def __post_init__(self):
        self._known: dict[bytes, int] = {}
        self._pair = None

    def __getstate__(self):
        return self.ordinary, self.toxic, self.weights

    def __setstate__(self, state):
        self.__init__(*state)

    def distance(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves in compressing the word."""
        if (found := self._known.get(word)) is None:
            if self._pair is None:
                self._pair = [zstandard.ZstdCompressor(
                    level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
                    dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if x else None)
                    for x in (self.ordinary, self.ordinary + self.toxic)]
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            data = _spread(word)
            plain, toxic = (len(c.compress(data)) for c in self._pair)
            found = self._known[word] = plain - toxic
        return found

    def features(self, data: bytes) -> np.ndarray:
        """Constant, largest saving, sum of the two largest savings of different words, and percentage of words that save."""
        words = Counter(windows(data))
        savings = {w: self.distance(w) for w in words}
        best = sorted(savings.values(), reverse=True)[:2]
        saving = sum(n for w, n in words.items() if savings[w] >= SAVING)
        return np.array([1.0, max(best[:1] + [0]), max(sum(best), 0), 100 * saving / (words.total() + 20)])

    def score(self, data: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(data or b"") @ self.weights, -30, 30))))


def fit_toxicity(sample: list[tuple[bytes, int]]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the sample and the thresholds on the rest."""
    parts = {label: [x for x, y in sample if y == label] for label in (0, 1)}
    if not parts[0] or not parts[1]:
        return ToxicityModel(b"", b"")
    cut = {label: -(-2 * len(x) // 3) for label, x in parts.items()}
    ordinary, toxic = train_dictionaries(parts[1][:cut[1]], parts[0][:cut[0]])
    model = ToxicityModel(ordinary, toxic)
    rest = [(x, y) for y, texts in parts.items() for x in texts[cut[y]:]]
    if len({y for _, y in rest}) == 2:
        x, y = np.array([model.features(t) for t, _ in rest]), np.array([y for _, y in rest], float)
        w = np.zeros(4)
        for _ in range(50):  # Newton steps for a logistic fit with a light penalty
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            penalty = np.diag([1e-6, 0.1, 0.1, 0.1])
            w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        model.weights = w
    return model


def toxicity(docs: DataFrame, train: DataFrame, labels: DataFrame, per_label: int = 3000,
             most_bytes: int = 20_000) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) for every whole text.

    `train` has doc_id and text, `labels` doc_id and toxic (0 or 1); about
    `per_label` whole texts of either label are used, or fewer long ones:
    `most_bytes` is their mean size at most, whatever the size of the table.  A score uses the text alone: every word is a window, compressed
    once with each dictionary.

    Null and blank texts have no windows and get the score of a text without
    any saving.  Without labels of both kinds every score is near 0.  Repeated
    rows are scored each; an empty table gives an empty result; other columns
    are ignored.
    """
    known = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(labelled_sample(train, known, per_label, most_bytes)))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.value.score(x) for x in batch.column("text").to_pylist()], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        of, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity(docs, docs.filter(~held_out), read(spark, base, "labels")).select("doc_id", held_out.alias("held_out"), "score", "predicted")
