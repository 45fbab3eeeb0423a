"""Quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read, written

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_odd_chars"]

# Shares that are high in bad text; each gets an upper limit per group.  The
# slack keeps a group whose texts all look alike from rejecting small deviations.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars", 0.02),
    "odd_share": ("n_odd_chars", "word_chars", 0.05),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.20),
    "repeat_share": ("n_repeat_words", "n_words", 0.15),
}

_odd_table: np.ndarray | None = None


def _odd() -> np.ndarray:
    """Per code point of the basic plane: neither white space nor a small or caseless letter."""
    global _odd_table
    if _odd_table is None:
        _odd_table = np.array([not (c.isalpha() and not c.isupper()) and c not in WHITE
                               for c in map(chr, range(0x10000))])
    return _odd_table


def text_counts(data: bytes | None) -> tuple[int, ...]:
    """The COUNTS of one text; all zero for null."""
    words = (data or b"").split()
    if not words:
        return (0,) * len(COUNTS)
    text = data.decode("utf-8", "replace")
    ids: dict[bytes, int] = {}
    w = np.array([ids.setdefault(x, len(ids)) for x in words], dtype=np.int64)
    repeated = 0
    if len(w) > 3:
        pairs = w[:-1] * len(ids) + w[1:]
        if len(ids) >= 2_000_000:  # three numbers would not fit in 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, which, times = np.unique(pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
        again = times[which] > 1
        covered = np.zeros(len(w), dtype=bool)
        for k in range(3):
            covered[k:len(again) + k] |= again
        repeated = int(covered.sum())
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines),
            int(_odd()[np.minimum(points, 0xFFFF)].sum()))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [text_counts(x) for x in batch.column("text").to_pylist()]
        columns = [pa.array(x, pa.int64()) for x in zip(*counts)] or [pa.array([], pa.int64())] * len(COUNTS)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["doc_id", "lang", "source", *COUNTS])


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                       F.col("source").cast("string"), F.col("text").cast("binary"))
    return rows.mapInArrow(_count_batches, "doc_id long, lang string, source string, "
                           + ", ".join(f"{x} long" for x in COUNTS))


def _share(name: str) -> Column:
    part, whole, _ = SHARES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def adaptive_limits(counts: DataFrame, spread: float = 4.0, prior_rows: int = 50) -> DataFrame:
    """Upper limits per (lang, source), from mergeable quantile sketches.

    Every group is sketched once; the sketches of a language's sources merge
    into one for the language, and those into one for the corpus.  A group's
    limit is the mean of its own and its language's, weighted by its number of
    texts against `prior_rows`; a language's leans on the corpus's in the
    same way.  A limit lies `spread`
    times the distance from median to upper quartile above the median, plus
    the slack of SHARES.
    """
    def merged(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"),
                                           *[F.kll_merge_agg_double(x).alias(x) for x in SHARES])

    def limits(sketches: DataFrame, level: str) -> list[Column]:
        out = []
        for name, (_, _, slack) in SHARES.items():
            mid, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.5, 0.75))
            out.append((mid + spread * (high - mid) + slack).alias(f"{level}_{name}"))
        return out

    groups = written(counts.filter("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(_share(x)).alias(x) for x in SHARES]), "sketches")
    by_lang, overall = merged(groups, "lang"), merged(groups).filter("n > 0")
    own = groups.select("lang", "source", F.col("n").alias("own_n"), *limits(groups, "own"))
    lang = by_lang.select(F.col("lang").alias("of_lang"), F.col("n").alias("lang_n"), *limits(by_lang, "lang"))
    every = overall.select(*limits(overall, "all")).first() or {f"all_{x}": None for x in SHARES}

    def blended(n: str, own_limit: Column, wider: Column) -> Column:
        weight = F.col(n) / (F.col(n) + prior_rows)
        return weight * own_limit + (1 - weight) * wider

    return own.join(lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select("lang", "source", *[
        blended("own_n", F.col(f"own_{x}"), blended("lang_n", F.col(f"lang_{x}"), F.lit(every[f"all_{x}"])))
        .alias(f"most_{x}") for x in SHARES])


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document: its counts, whether it fails the base rules, and whether it is kept.

    Base rules: fewer than 50 words, or more than half of the words inside
    3-word windows that occur twice or more.  Other texts go if one of their
    shares lies above the limit of their language and source.

    Null and empty texts have no words and fail the base rules; a null
    language or source is a group like any other; repeated rows are judged
    one by one; an empty table gives an empty result; other columns of
    `docs` are ignored.
    """
    counts = written(measured(docs), "text-counts")
    limits = adaptive_limits(counts)
    joined = counts.alias("c").join(limits.alias("l"), F.col("c.lang").eqNullSafe(F.col("l.lang"))
                                    & F.col("c.source").eqNullSafe(F.col("l.source")), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    above = F.lit(False)
    for name in SHARES:
        above = above | F.coalesce(_share(name) > F.col(f"most_{name}"), F.lit(False))
    return joined.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & ~above).alias("kept"),
                         *[_share(x).alias(x) for x in SHARES])


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_rules(read(spark, base, "documents"))
