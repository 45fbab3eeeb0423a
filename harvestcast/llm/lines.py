"""Removal of lines that repeat an earlier line up to one edit, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.common import never_broadcast, read, shuffles_freed, written

# One edit: a character put in, left out or replaced.  A line is cut into one
# segment more than that, so one of the two is the same in both lines.
EDITS = 1
SEGMENTS = EDITS + 1
# Lines that share a segment are compared by all but one of these finer parts.
PARTS = 16
# Larger groups are joined by variants instead of pairs.
PAIRED = 32


def _around(line: Column, n: Column, length: Column, part: Column, parts: int) -> tuple[Column, Column, Column]:
    """Text before, after and inside a part, for lines of `length` characters and one edit more.

    `n` is the line's own length.  The edit lies inside the part, so what
    stands before is aligned at the start of the lines and what follows at
    their end.
    """
    start = F.floor(part * length / parts).cast("int")
    after = (length - F.floor((part + 1) * length / parts)).cast("int")
    return (F.substring(line, F.lit(1), start), F.substring(line, n - after + 1, after),
            F.substring(line, start + 1, n - after - start))


def within_one_edit(x: Column, y: Column) -> Column:
    """Whether y, as long as x or one character longer, is at most one edit away.

    The band holds three diagonals, one bit each; `exact` and `edited` are the
    diagonals reached so far without and with one edit, and each character of
    x moves all of them at once.
    """
    def same(a: Column, b: Column, bit: int) -> Column:
        return F.when(a == b, bit).otherwise(0)

    def step(state: Column, i: Column) -> Column:
        own, exact, edited = F.get(a, i), state["exact"], state["edited"]
        match = (same(own, F.get(b, i - 1), 1).bitwiseOR(same(own, F.get(b, i), 2))
                 .bitwiseOR(same(own, F.get(b, i + 1), 4)))
        now = exact.bitwiseAND(match)
        moved = (edited.bitwiseAND(match).bitwiseOR(exact).bitwiseOR(F.shiftright(exact, 1))
                 .bitwiseOR(F.shiftleft(now, 1))).bitwiseAND(F.lit(7))
        return F.struct(now.alias("exact"), moved.alias("edited"))

    a, b = F.split(x, ""), F.split(y, "")
    places = F.when(F.length(x) > 0, F.sequence(F.lit(0), F.length(x) - 1)).otherwise(F.array().cast("array<int>"))
    reached = F.aggregate(places, F.struct(F.lit(2).alias("exact"), F.lit(6).alias("edited")), step, lambda s: s["edited"])
    return reached.bitwiseAND(F.when(F.length(y) > F.length(x), 4).otherwise(2)) != 0


def _text_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    return (docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("line", F.btrim("line", F.lit(" \t\r"))).withColumn("n", F.length("line"))
            .filter(F.col("n") >= least_chars))


def _near_earlier(lines: DataFrame) -> DataFrame:
    """The `first` places of lines within one edit of a line that first stands earlier.

    `lines` has distinct lines (first, line, n) that share a segment with another.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    cut = (lines.withColumn("part", part).withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True))))
           .withColumn("length", F.col("n") - F.col("longer").cast("int")))
    before, after, inside = _around(F.col("line"), F.col("n"), F.col("length"), F.col("part"), PARTS)
    group = ["length", "part", "before", "after"]
    cut = written(cut.select("length", "part", F.xxhash64(before).alias("before"), F.xxhash64(after).alias("after"),
                             inside.alias("inside"), "longer", "first"), "line-parts")
    sizes = cut.groupBy(*group).agg(F.count("*").alias("members"), F.count_if(~F.col("longer")).alias("own")).filter(
        "own > 0 and members > 1").select(*group, (F.col("members") > PAIRED).alias("large"))
    cut = written(cut.join(sizes, group), "shared-line-parts")

    small = cut.filter("not large")
    pairs = small.filter("not longer").select(*group, F.col("inside").alias("x"), F.col("first").alias("x_first")).join(
        small.select(*group, "inside", "longer", "first"), group).filter("longer or x_first < first")
    paired = pairs.filter(within_one_edit(F.col("x"), F.col("inside"))).select(
        F.greatest("x_first", "first").alias("first"))

    # In a large group, two parts of equal length are one edit apart if they agree
    # without the character at the same place, and a longer one if it agrees with
    # the whole other part after leaving out any character.
    chars = F.length("inside")
    without = F.transform(F.when(chars > 0, F.sequence(F.lit(1), chars)).otherwise(F.array().cast("array<int>")),
                          lambda i: F.struct(F.when(F.col("longer"), 0).otherwise(i).alias("place"), F.concat(
                              F.substring(F.col("inside"), F.lit(1), i - 1),
                              F.substring(F.col("inside"), i + 1, chars)).alias("rest")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("inside").alias("rest")))
    variants = cut.filter("large").select(*group, "longer", "first", F.explode(
        F.when(F.col("longer"), without).otherwise(F.concat(whole, without))).alias("v")).select(
        *group, "longer", "first", "v.*")
    key = [*group, "place", "rest"]
    earliest = variants.groupBy(*key).agg(F.min(F.when(~F.col("longer"), F.col("first"))).alias("own_first"),
                                          F.min(F.when(F.col("longer"), F.col("first"))).alias("longer_first"))
    other = F.when((F.col("place") > 0) | F.col("longer"), F.col("own_first")).otherwise(F.col("longer_first"))
    return paired.unionByName(variants.join(earliest, key).filter(other < F.col("first")).select("first")).distinct()


def _left(lines: Column, gone: Column) -> Column:
    """The text without the lines of the sorted numbers `gone`, taken stretch by stretch between them."""
    stretches = F.zip_with(F.concat(F.array(F.lit(-1)), gone), F.concat(gone, F.array(F.size(lines))),
                           lambda a, b: F.struct((a + 2).alias("start"), F.greatest(b - a - 1, F.lit(0)).alias("n")))
    # as the element of an array the lines are split once, not once a stretch
    return F.transform(F.array(lines), lambda own: F.array_join(F.flatten(F.transform(
        stretches, lambda s: F.slice(own, s["start"], s["n"]))), "\n"))[0]


def without_repeated_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """Remove each line that equals, or is one edit away from, a line that stands earlier in the corpus.

    Returns the columns of `docs` with the text that is left, and n_lines and
    n_removed.  Earlier means a smaller doc_id, or a smaller line number in the
    same document; of a chain of lines one edit apart, the first one stays.
    Lines are compared without blanks at their ends; those of fewer than
    `least_chars` characters, such as headings and list items, always stay.

    Candidates come from an index of segments that knows the lines' lengths.
    Groups that share all but a small part of a line are compared pair by pair,
    or by variants where they are large, so no group is ever paired in full.

    A null text stays null and has no lines.  A document whose lines all repeat
    is kept with an empty text.  Rows that share a doc_id count as one
    document.  An empty table gives an empty result; columns named n_lines and
    n_removed are replaced.
    """
    spark = docs.sparkSession
    with shuffles_freed(spark):
        rows = _text_lines(docs, least_chars)
        halves = []
        for longer in (0, 1):
            length = F.col("n") - longer
            for part in range(SEGMENTS):
                before, after, _ = _around(F.col("line"), F.col("n"), length, F.lit(part), SEGMENTS)
                halves.append(F.xxhash64(length, F.lit(part), before, after))
        line_id = [F.xxhash64("line").alias("id_a"), F.xxhash64(F.lit(1), "line").alias("id_b")]
        placed = written(rows.select("doc_id", "at", *line_id, F.array(*halves).alias("halves")), "line-places")
        place = F.struct("doc_id", "at")
        distinct = written(placed.groupBy("id_a", "id_b").agg(
            F.min(place).alias("first"), F.max(place).alias("last"), F.any_value("halves").alias("halves")), "distinct-lines")
        index = distinct.select("first", F.explode("halves").alias("half"))
        shared = index.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
        suspects = written(index.join(shared, "half").select("first.*").distinct(), "similar-lines")
        texts = written(rows.join(never_broadcast(suspects), ["doc_id", "at"]).select(place.alias("first"), "line", "n").distinct(),
                        "similar-line-texts")
        near = written(_near_earlier(texts).withColumn("near", F.lit(True)), "near-lines")
        repeated = distinct.select("id_a", "id_b", "first", "last").join(near, "first", "left").filter(
            "near or first != last")
        gone = written(placed.select("doc_id", "at", "id_a", "id_b").join(repeated, ["id_a", "id_b"])
                       .filter(F.coalesce("near", F.lit(False)) | (place != F.col("first")))
                       .groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("gone")), "repeated-lines")
    lines = F.split("text", "\n")
    kept = docs.join(never_broadcast(gone.withColumnRenamed("doc_id", "gone_id")), F.col("doc_id") == F.col("gone_id"), "left")
    columns = [F.when(F.col("gone").isNull(), F.col("text")).otherwise(_left(lines, F.col("gone"))).alias("text")
               if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return kept.select(*columns, F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
                       F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the lines that repeat nothing earlier in the corpus."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
