"""Line deduplication by templates: lines that recur across documents up to variable fields.

Every line is put into a tree of fixed depth: by its number of words, then by its leading words, then by one half of
the words that follow. Numbers count as fields if most words have none. Lines that meet in a leaf share a template, so a name, date
or amount that changes from document to document doesn't hide that the line is the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Leading words that lines of one template have in common.
DEPTH = 3
#: Lines with fewer words have no variable fields but numbers.
LEAST_WORDS = 8
#: Words without digits that a line, or the part compared, needs for its numbers to be fields.
LEAST_FIXED = 3
#: Share of the characters of two texts that must be in common lines if one is a near copy of the other.
NEAR_COPY = 0.8


def template_keys(line: Column) -> Column:
    """The leaves that a line belongs to, as an array of hashes; none for a blank line.

    Digits are fields only beside enough words without any. Numbers, addresses and text without spaces are the
    content of a line, so such lines have to be equal.
    """
    words = F.split(F.trim(F.regexp_replace(line, r"\s+", " ")), " ")
    leaves = F.when(line.rlike("[0-9]"), _leaves(words, _fields)).otherwise(_leaves(words, lambda own: own))
    return F.when(F.trim(line) != "", leaves).otherwise(F.array().cast("array<bigint>"))


def _fields(words: Column) -> Column:
    """The words with ``0`` for each number in them; null if too few of them are fixed."""
    fixed = F.size(F.filter(words, lambda word: word.rlike(r"^[^0-9]*\p{L}[^0-9]*$")))
    return F.when((fixed >= LEAST_FIXED) & (2 * fixed > F.size(words)),
                  F.transform(words, lambda word: F.regexp_replace(word, r"[0-9]+([.,][0-9]+)*", "0")))


def _leaves(words: Column, fields: Callable[[Column], Column]) -> Column:
    def leaf(kind: int, own: Column, part: Column) -> Column:
        known = lambda x: F.when(x.isNull(), F.xxhash64(F.lit(3), own)).otherwise(F.xxhash64(F.lit(kind), F.size(own), x))
        return F.transform(F.array(fields(part)), known)[0]

    def leaves(own: Column) -> Column:
        n = F.size(own)
        half = ((n - DEPTH) / 2).cast("int")
        lead = F.slice(own, 1, DEPTH)
        return F.when(n < LEAST_WORDS, F.array(leaf(0, own, own))).otherwise(F.array(
            leaf(1, own, F.slice(own, 1, DEPTH + half)),
            leaf(2, own, F.concat(lead, F.slice(own, DEPTH + 1 + half, n)))))

    return F.transform(F.array(words), leaves)[0]


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Drop lines of ``text`` whose template occurs in other texts, from all of them but one.

    The text with the smallest hash keeps its lines, so no line is lost altogether; equal texts lose the same
    lines, and repetitions within a text stay. Lines go however little is left; if that is nothing, those that differ
    in wording from the line kept elsewhere stay. Only copies are left as they are, for a step that compares documents:
    a text that has four fifths of its characters in common with one text that keeps them, and a repeated text of which
    nothing would be left. All rows and columns are returned; a text can become empty. Blank lines are no templates,
    and null and empty texts stay as they are.
    """
    texts = docs.select(F.xxhash64("text").alias("_print"), "text").filter("text IS NOT NULL")
    leaves = (texts.select("_print", F.length("text").alias("_size"), F.posexplode(F.split("text", "\n")).alias("_line", "text"))
              .select("_print", "_size", "_line", F.xxhash64("text").alias("_words"), F.explode(template_keys(F.col("text"))).alias("_leaf")))
    recurring = (leaves.groupBy("_leaf").agg(F.min("_print").alias("_first"), F.max("_print").alias("_last"),
                                             F.min_by("_size", "_print").alias("_other"),
                                             F.min_by("_words", "_print").alias("_kept"))
                 .filter("_first < _last").drop("_last"))
    repeated = texts.groupBy("_print").agg((F.count("*") > 1).alias("_again")).filter("_again")
    later = (leaves.drop("_size").join(recurring, "_leaf").filter("_print > _first")
             .groupBy("_print", "_first").agg(F.min("_other").alias("other"), F.collect_set("_line").alias("lines"),
                                               F.collect_set(F.when(F.col("_words") == F.col("_kept"), F.col("_line"))).alias("same"))
             .groupBy("_print").agg(F.collect_list(F.struct("other", "lines", "same")).alias("_with"))
             .join(repeated, "_print", "left").withColumn("_drop", F.array_distinct(F.flatten("_with.lines"))))
    gone = F.map_from_arrays("_drop", F.transform("_drop", lambda x: F.lit(True)))
    short = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.map_contains_key(gone, i)), "\n")
    reworded = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains(F.flatten("_with.same"), i)), "\n")

    def near_copy(lengths: Column) -> Column:
        def near(x: Column) -> Column:
            common = F.aggregate(x["lines"], F.lit(0), lambda n, line: n + F.get(lengths, line) + 1)
            return common >= NEAR_COPY * (F.length("text") + x["other"] + 2 - common)
        return F.exists("_with", near)

    # a one-element array, so the lengths are made once a text
    copy = F.exists(F.array(F.transform(F.split("text", "\n"), F.length)), near_copy)
    text = (F.when(F.col("_drop").isNull() | copy, F.col("text"))
            .when(F.trim(short) != "", short).when(F.col("_again"), F.col("text")).otherwise(reworded))
    names = [c if c == "text" else f"_column{k}" for k, c in enumerate(docs.columns)]  # no clash with the columns joined
    return (docs.toDF(*names).withColumn("_print", F.xxhash64("text")).join(later, "_print", "left")
            .withColumn("text", text).select(*(F.col(name).alias(c) for name, c in zip(names, docs.columns, strict=True))))


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, less the lines that other documents keep."""
    return drop_recurring_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
