"""From raw documents to token ids: quality, repeated lines, near duplicates, source mix, encoding.

Each stage works on what the one before it kept.  A stage takes (spark, docs,
base), where `docs` has the columns of the documents table, and returns the
same columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.bpe import encoded
from harvestcast.llm.common import WORD_PATTERN, never_broadcast, read, written
from harvestcast.llm.lines import without_repeated_lines
from harvestcast.llm.mixing import mixed
from harvestcast.llm.quality import quality_rules
from harvestcast.llm.simhash import near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A word with the white space before it.
SPACED_WORD = rf"[\x20\x09-\x0D]*{WORD_PATTERN}"


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    good = quality_rules(docs).filter("kept").select("doc_id")
    return docs.join(never_broadcast(good), "doc_id", "left_semi").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that stand earlier in the corpus."""
    return without_repeated_lines(docs).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; repeated rows count once."""
    first = near_duplicates(docs, shingle_words=4, max_bits=4).filter("doc_id = component_id").select("doc_id")
    return docs.join(never_broadcast(first), "doc_id", "left_semi").select(*COLUMNS).dropDuplicates(["doc_id"])


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix takes them; where a budget ends within one, its first words."""
    taken = mixed(docs).filter("taken > 0").select("doc_id", "size", "taken")
    copies = taken.select("doc_id", "size", F.explode(F.filter(
        F.transform(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size"))),
                    lambda k: F.least("size", F.col("taken") - k * F.col("size"))), lambda n: n > 0)).alias("words"))
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)), 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col("text"))
    return docs.join(never_broadcast(copies), "doc_id").withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("words") < F.col("size"), F.length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
