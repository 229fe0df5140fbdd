"""Corpus preparation: from raw documents to token ids, in stages that each read what the last one wrote."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import round_trip, vocabulary_file
from footfall.llm.contamination import drop_contaminated
from footfall.llm.labelled import in_fold
from footfall.llm.line_templates import drop_recurring_lines
from footfall.llm.near_text import drop_near_duplicates
from footfall.llm.toxicity import build_index, score_texts
from footfall.session import storage_root


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, or that no labelled example says anything about.

    A fifth of the labels isn't learned from, to test the result.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~in_fold("doc_id", 5, 0))
    return score_texts(docs, build_index(docs, labels)).filter("score < 0.5 OR size(evidence) = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents less the lines that other ones keep, with their lengths brought up to date.

    Documents of which other ones keep every line go as a whole.
    """
    filled = F.coalesce(F.trim("text") != "", F.lit(False))
    left = drop_recurring_lines(docs.withColumn("_filled", filled)).filter(~F.col("_filled") | filled)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences."""
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of the documents, with whether decoding them gives the text again."""
    return round_trip(docs, vocabulary_file()).select(
        "doc_id", "lang", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows.

    Each stage's rows stay as Parquet in a new folder under the session's shared storage.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
