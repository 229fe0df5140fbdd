"""Bounded, repeatable samples of labelled documents for training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id, folds: int, fold: int):
    """Whether the CRC-32 of the id, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pa.Table, dict[int, int]]:
    """At most ``per_class`` documents of either class on the driver, and how many each class has in all.

    The table has ``doc_id``, ``label`` (0 or 1) and ``text``. Ids are chosen by their hash, so a run can be
    repeated; only the chosen ids are looked up in ``docs``. An id with several labels counts as 1 if one of
    them is; other labels than 0 and 1 are left out.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label")))
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    mixed = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("label") == k).orderBy(mixed, "doc_id").limit(per_class).toArrow() for k in (0, 1)]
    chosen = docs.sparkSession.createDataFrame(pa.concat_tables(chosen))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text").toArrow().sort_by("doc_id"), sizes
