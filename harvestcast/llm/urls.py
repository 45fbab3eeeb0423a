"""URL filters: explicit host and path rules first, association rules mined from labels for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import read, written

# (verdict, host, path): a rule fits its host and all subdomains, below its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The label among a transaction's items; no URL token contains a blank.
BAD = "bad page"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def explicit_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for v, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        name, verdict = F.when(fits, h + p).otherwise(name), F.when(fits, v).otherwise(verdict)
    return name, verdict


def tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path: runs of letters and digits, marked by where they stand."""
    host_words = F.transform(F.split(host, r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("host:"), x))
    path_words = F.transform(F.split(path, r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), F.lower(x)))
    return F.array_distinct(F.filter(F.concat(host_words, path_words), lambda x: F.length(x) > 5))


def mined_rules(labelled: DataFrame, growth: float, min_confidence: float, least_pages: int) -> DataFrame:
    """Token combinations that foretell a bad page: antecedent, confidence, lift, support.

    `labelled` has `tokens` and `bad`.  Support and confidence prune: a
    combination must occur with the label in `least_pages` pages and
    `growth` times the square root of all labelled ones, so that few labels
    yield no chance findings and many labels still show rare hosts; and
    `min_confidence` of the pages that hold it must be bad.
    """
    items = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD)))
                            .otherwise(F.col("tokens")).alias("items")).filter(F.size("items") > 0)
    n = max(items.count(), 1)
    support = min(1.0, (least_pages + growth * n ** 0.5) / n)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    return model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD))).select(
        "antecedent", "confidence", "lift", "support")


def matched_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id of pages that hold every token of some rule, through an inverted index.

    Each rule is filed under its rarest token among the rules, so common
    tokens such as a top-level domain list few rules; the pages with that
    token are then checked for the others.
    """
    filed = rules.select(F.monotonically_increasing_id().alias("rule_id"), "antecedent").withColumn(
        "token", F.explode("antecedent"))
    used = filed.groupBy("token").agg(F.count("*").alias("uses"))
    index = filed.join(used, "token").groupBy("rule_id").agg(
        F.min_by(F.struct("token", "antecedent"), F.struct("uses", "token")).alias("r")).select("r.*")
    return (pages.select("page_id", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .filter(F.size(F.array_except("antecedent", "tokens")) == 0).select("page_id").distinct())


def url_filter(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               growth: float = 0.1, min_confidence: float = 0.7, least_pages: int = 15) -> DataFrame:
    """Judge every page by its URL: page_id, host, path, rule and verdict.

    The longest explicit rule that fits decides.  Any other page is blocked if
    it matches a mined rule and allowed if not.  `labels` (doc_id, quality,
    toxic) marks a page with the same id as bad if its quality is 0 or it is
    toxic.

    A null URL, or one without `://`, has an empty host and path and no
    tokens, so it is allowed.  Repeated rows are judged each; without usable
    labels nothing is mined; an empty table gives an empty result; other
    columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    name, verdict = explicit_rule(F.col("host"), F.col("path"), rules)
    judged = written(parsed.withColumns({"rule": name, "ruled": verdict, "tokens": tokens(F.col("host"), F.col("path"))}),
                     "url-tokens")
    bad = labels.select(F.col("doc_id").cast("long").alias("page_id"), F.coalesce(
        (F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)).alias("bad"))
    labelled = judged.select("page_id", "tokens").join(bad, "page_id")
    found = written(mined_rules(labelled, growth, min_confidence, least_pages), "url-rules")
    hits = matched_pages(judged.filter("ruled is null"), found).withColumn("hit", F.lit(True))
    return judged.join(hits, "page_id", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("hit"), "block").otherwise("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """URL verdict of every page."""
    return url_filter(read(spark, base, "pages"), read(spark, base, "labels"))
