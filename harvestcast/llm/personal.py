"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

Fixed patterns lose a number that touches another one, because the match runs
over both.  So narrower candidates are cut out as well.  Labelers (formats,
checksums, lists of known prefixes and endings, the words before a span) vote
on them; expectation-maximisation estimates from all votes how far each labeler can be
trusted; a classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read, written

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "check", "known", "words", "edges")
SAMPLE = 50_000  # candidates that the span classifier is trained on, about

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit on fails from every later one too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Narrow forms, each ending where another number may begin.
CANDIDATES = {
    "email": re.compile(r"(?<![^\s<>()\[\],;:\"'@])[^\s<>()\[\],;:\"'@]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}(?![\w@])"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.\w)"),
    "card": re.compile(r"(?<![\w.])(?:[0-9]{12,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|"
                       r"[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{5})(?!\w|\.\w)"),
    "phone": re.compile(r"(?<![\w.+])(?:\+[1-9][0-9]{0,2}[\x20.-]?|00[1-9][0-9]{0,2}[\x20.-])(?:\([0-9]{1,4}\)[\x20.-]?)?"
                        r"[0-9]{2,4}(?:[\x20.-]?[0-9]{2,4}){1,3}(?!\w|\.\w)"),
}
USUAL = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}"),
    "card": re.compile(r"[0-9]{15,16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(r"\+[0-9]{1,3}[\x20-]?(?:\([0-9]+\)|[0-9]+)[\x20-][0-9\x20-]+"),
}
# Endings of mail domains, first digits of card issuers, one- and two-digit country calling codes.
ENDINGS = frozenset("com org net edu gov mil int info biz io de fr es uk us it nl be ch at pl pt se no dk fi ie "
                    "eu ca au nz jp cn in br mx ar ru ua tr za ke ng".split())
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[04-8]|6[0245]|62|81")
CALLING = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2}")
# Words before a span that speak for or against personal data, in English, German, French and Spanish.
FOR_WORDS = re.compile(r"\b(?:e-?mail|mail|correo|courriel|phone|tel|telefon|téléphone|teléfono|call|mobile|handy|card|karte|"
                       r"carte|tarjeta|ip|host|contact|kontakt|contacto)\b", re.IGNORECASE)
AGAINST_WORDS = re.compile(r"\b(?:order|invoice|version|isbn|issn|doi|token|key|hash|serial|rechnung|bestellung|facture|"
                           r"commande|factura|pedido)\b", re.IGNORECASE)


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether the digits' checksum, every second one from the right doubled, ends in 0."""
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def small_parts(address: str) -> bool:
    return all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in address.split(".")))


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the fixed patterns' matches that pass their checks, in order."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        own = text[free:at]
        start = free + len(own.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if small_parts(m.group()):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                number = digits(m.group())
                if least <= len(number) <= most and (kind == 3 or luhn(number)):
                    found.append((m.start(), kind, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def votes(kind: str, text: str, start: int, end: int) -> list[int]:
    """What each labeler says of a span: 1 personal data, -1 not, 0 no opinion."""
    span, before = text[start:end], text[max(0, start - 40):start]
    number = digits(span)
    if kind == "email":
        check = not re.search(r"\.\.|^[.-]|[.-]@|@-", span)
        known = span.rsplit(".", 1)[-1].lower() in ENDINGS
    elif kind == "ip":
        check, known = small_parts(span), not re.match(r"0|127\.|22[4-9]\.|2[3-9][0-9]\.|[3-9][0-9]{2}\.", span)
    elif kind == "card":
        check, known = luhn(number), ISSUERS.match(number) is not None
    else:
        code = number.removeprefix("00")
        check, known = 9 <= len(code) <= 15, CALLING.match(code) is not None
    words = 1 if FOR_WORDS.search(before) else -1 if AGAINST_WORDS.search(before) else 0
    around = text[max(0, start - 1):start] + text[end:end + 1]
    edges = -1 if any(c in "=\"'/_#" for c in around) else 1
    return [1 if USUAL[kind].fullmatch(span) else -1, 1 if check else -1, 1 if known else -1, words, edges]


def shape(span: str) -> list[float]:
    """What a span looks like: length, digits, groups, separators."""
    n = len(span)
    return [n / 20, len(digits(span)) / n, len(re.findall(r"[0-9]+", span)) / 4, span.count(" ") / 4, span.count(".") / 4,
            float(span[0] == "+")]


def candidates(text: str) -> list[tuple[str, int, int, list[int], list[float]]]:
    """Narrow spans of every kind with their votes and shape; also those that the fixed patterns find."""
    return [(kind, m.start(), m.end(), votes(kind, text, *m.span()), shape(m.group()))
            for kind, pattern in CANDIDATES.items() if kind != "email" or "@" in text for m in pattern.finditer(text)]


SPAN = "struct<kind string, start long, end long>"
SCANNED = (f"doc_id long, base array<{SPAN}>, "
           "candidates array<struct<kind string, start long, end long, votes array<int>, shape array<double>>>")
SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
CANDIDATE_TYPE = pa.struct([*SPAN_TYPE, ("votes", pa.list_(pa.int32())), ("shape", pa.list_(pa.float64()))])
HAS_DATA = re.compile(r"[0-9@]")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, more = [], []
        for data in batch.column("text"):
            text = (data.as_py() or b"").decode("utf-8", "replace")
            some = HAS_DATA.search(text)
            base.append([{"kind": k, "start": a, "end": b} for a, k, b in base_spans(text)] if some else [])
            more.append([dict(zip(("kind", "start", "end", "votes", "shape"), c)) for c in candidates(text)] if some else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, pa.list_(SPAN_TYPE)),
                                          pa.array(more, pa.list_(CANDIDATE_TYPE))], ["doc_id", "base", "candidates"])


# How often a labeler votes 1 on personal data and on other spans before any votes are seen, and
# the weight of that against all votes.  Checksums and ranges are known best: where the
# other labelers always agree, these must not be outvoted.
EXPECTED = {"format": (0.9, 0.5, 0.1), "check": (0.99, 0.1, 5.0), "known": (0.9, 0.5, 0.1),
            "words": (0.9, 0.3, 0.1), "edges": (0.95, 0.5, 0.1)}
SHARE_PRIOR = 1.0  # weight of an even split between the two classes, against all votes


def estimated(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that spans with each pattern of votes are personal data.

    Expectation-maximisation for two classes in which the labelers err
    independently.  Labelers without an opinion don't count.
    """
    expected = np.array([EXPECTED[x] for x in LABELERS])
    yes, weight = expected[:, :2], expected[:, 2] * counts.sum()
    rate, share, cast = yes.copy(), 0.5, patterns != 0
    for _ in range(rounds):
        # log odds of the two classes from every vote
        agree = np.log(rate[:, 0] / rate[:, 1])
        deny = np.log((1 - rate[:, 0]) / (1 - rate[:, 1]))
        odds = np.log(share / (1 - share)) + ((patterns > 0) * agree + (patterns < 0) * deny).sum(axis=1)
        p = 1 / (1 + np.exp(-odds))
        for k, own in enumerate((p * counts, (1 - p) * counts)):
            rate[:, k] = ((own @ (patterns > 0)) + weight * yes[:, k]) / (own @ cast + weight)
        rate = np.clip(rate, 1e-4, 1 - 1e-4)
        share = (p @ counts / counts.sum() + SHARE_PRIOR / 2) / (1 + SHARE_PRIOR)
    return p


def features(kinds: list[str], marks: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """For each kind a constant and its votes for and against; then the shape."""
    own = np.array([[k == x for x in KINDS] for k in kinds], dtype=float).reshape(-1, len(KINDS))
    ballots = np.hstack([np.ones((len(own), 1)), marks > 0, marks < 0])
    return np.hstack([(own[:, :, None] * ballots[:, None, :]).reshape(len(own), -1), shapes])


def trained(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on probabilities, by Newton steps with a light penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (q - p) + 0.01 * w
        w -= np.linalg.solve((x.T * (q * (1 - q))) @ x + 0.01 * np.eye(len(w)), slope)
    return w


def span_model(scanned: DataFrame, sample: int = SAMPLE) -> np.ndarray | None:
    """Weights of the span classifier; None without candidates.

    Votes are counted over all candidates: at most 3 to the number of labelers
    patterns a kind.  The classifier sees about `sample` candidates, drawn by a
    hash of their place.
    """
    spans = scanned.select("doc_id", F.explode("candidates").alias("c")).select("doc_id", "c.*")
    tally = spans.groupBy("kind", "votes").count().collect()
    if not tally:
        return None
    chance = {}
    for kind in {r["kind"] for r in tally}:
        own = sorted((r for r in tally if r["kind"] == kind), key=lambda r: r["votes"])
        p = estimated(np.array([r["votes"] for r in own]), np.array([float(r["count"]) for r in own]))
        chance |= {(kind, *r["votes"]): x for r, x in zip(own, p)}
    draw = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(1 << 30)) / float(1 << 30)
    drawn = spans.filter(draw * sum(r["count"] for r in tally) < sample).select("kind", "votes", "shape").collect()
    drawn.sort()
    x = features([r["kind"] for r in drawn], np.array([r["votes"] for r in drawn]).reshape(-1, len(LABELERS)),
                 np.array([r["shape"] for r in drawn]).reshape(-1, 6))
    return trained(x, np.array([chance[(r["kind"], *r["votes"])] for r in drawn]))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: doc_id, base and spans, both arrays of (kind, start, end).

    `base` holds the matches of the fixed patterns that pass their checks;
    `spans` those and the candidates that the classifier takes for personal data and
    that touch no earlier span.  Places count in code points, ends are exclusive.
    Both are ordered by start, then kind: email, ip, card, phone.

    Null and empty texts have no spans; repeated rows are judged alike; an
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    scanned = written(texts.mapInArrow(_scan, SCANNED), "personal-spans")
    weights = span_model(scanned)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for base, more in zip(batch.column("base").to_pylist(), batch.column("candidates").to_pylist()):
                taken = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in base]
                if len(more):
                    score = features([c["kind"] for c in more], np.array([c["votes"] for c in more]),
                                     np.array([c["shape"] for c in more])) @ weights
                    taken = with_new(taken, [(c["start"], KINDS.index(c["kind"]), c["end"])
                                             for c, x in zip(more, score) if x >= 0])
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(taken)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("base"),
                                              pa.array(spans, pa.list_(SPAN_TYPE))], ["doc_id", "base", "spans"])

    return scanned.mapInArrow(decide, f"doc_id long, base array<{SPAN}>, spans array<{SPAN}>")


def with_new(taken: list[tuple[int, int, int]], new: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The taken spans and, from left to right, the new ones that overlap none so far."""
    out, reach = list(taken), 0
    old, i = sorted(taken), 0
    for span in sorted(new):
        start, _, end = span
        while i < len(old) and old[i][0] < end:  # starts before this span ends
            reach = max(reach, old[i][2])
            i += 1
        if start >= reach:
            out.append(span)
            reach = end
    return out


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data per document: fixed-pattern matches by kind and in one digest, and all spans as text."""
    found = personal_spans(read(spark, base, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
