"""Importance resampling: draw the documents that are most like a target collection.

Texts are cut into words by an untrained splitter of the tokenizers library, which gives each word's offsets. Runs
of words fall into a fixed number of buckets by their CRC-32. How much likelier a bucket is in the target than in
the documents is its gain; a document weighs as much as the gains of all its features. Adding Gumbel noise to the
weights and taking the highest sums draws without replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from footfall.session import ensure_checkpoint_dir

#: Words of texts whose A-Z are in lower case: digits, a-z and everything beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: What stands between words, and the length from which on a text is cut there before it is split.
GAP, CUT_CHARS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"), 1 << 16
#: Features whose bucket a task remembers.
REMEMBERED = 300_000


class Features:
    """Buckets of the features of texts: all runs of 1 to ``width`` consecutive words."""

    def __init__(self, width: int, buckets: int):
        self._split = Split(Regex(WORD), "removed", invert=True)
        self._width, self._buckets = width, buckets
        self._known: dict[str, int] = {}

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of each word of a text, which is cut between words where it is long."""
        start = 0
        while start < len(text):
            gap = GAP.search(text, start + CUT_CHARS)
            stop = gap.start() if gap else len(text)
            for _, (first, last) in self._split.pre_tokenize_str(text[start:stop]):
                yield start + first, start + last
            start = stop

    def _bucket(self, feature: str) -> int:
        bucket = self._known.get(feature)
        if bucket is None:
            bucket = zlib.crc32(feature.encode()) % self._buckets
            if len(self._known) < REMEMBERED:
                self._known[feature] = bucket
        return bucket

    def __call__(self, text: str) -> tuple[int, np.ndarray]:
        """How many words a text has, and the bucket of each of its features."""
        text = text.encode().lower().decode()
        spans = list(self.spans(text))
        found = [self._bucket(" ".join(text[a:b] for a, b in spans[k : k + n]))
                 for n in range(1, self._width + 1) for k in range(len(spans) - n + 1)]
        return len(spans), np.array(found, np.uint32)


def bucketed(texts: DataFrame, column: str, key: str | None, width: int, buckets: int) -> DataFrame:
    """``key, n_words, buckets``: the features of each text, as 16-bit numbers if the buckets allow, else 32-bit."""
    kind = _kind(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(width, buckets)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                made = [features(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _ in made], pa.int64()),
                     pa.array([own.astype(kind).tobytes() for _, own in made], pa.binary())], ["key", "n_words", "buckets"])

    source = texts.select((F.col(f"`{key}`") if key else F.lit(0)).cast("long").alias("key"), F.col(f"`{column}`"))
    return source.mapInArrow(run, "key long, n_words long, buckets binary")


def _kind(buckets: int) -> str:
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_totals(made: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; one number a bucket comes back to the driver."""
    kind = _kind(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_buffer(), kind), minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    found = made.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one added to each count."""
    total, wanted = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel(seed: int, key: int | None) -> int:
    """Thousandths of a Gumbel-distributed number that depends only on the seed and the key."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, width: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weigh documents by how much their words resemble those of ``target``, and draw ``percent`` % of them.

    Both tables have a column ``text``, ``docs`` also ``doc_id``; other columns are ignored. Returns one row per row
    of ``docs``: ``doc_id, n_features, weight, score, rank``. Documents with ``least_words`` words or more take part
    in the draw; ``rank`` counts the drawn ones from 1, highest score first, ties to the smaller id, and is null for
    all others. Null and empty texts have no features and weigh 0. Rows that repeat an id take part each by itself.
    Texts are split once; what is stored of them is the bucket of each feature.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    made = bucketed(docs, "text", "doc_id", width, buckets).checkpoint()
    gains = bucket_gains(bucket_totals(made, buckets), bucket_totals(bucketed(target, "text", None, width, buckets), buckets))
    sent, kind = spark.sparkContext.broadcast(gains), _kind(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_buffer(), kind) for x in batch.column(2)]
            weight = [int(sent.value[x].sum()) for x in own]
            score = [w + gumbel(seed, key) for w, key in zip(weight, batch.column(0).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(x, pa.int64()) for x in (map(len, own), weight, score))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = made.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")
    return _ranked(scored, F.col("n_words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, takes_part: F.Column, percent: int) -> DataFrame:
    """``scored`` with ``rank``: ranges of scores are numbered one by one, each from where the one before ends."""
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("place"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranged = (scored.withColumn("place", F.when(takes_part, 1).otherwise(0)).repartitionByRange(parts, *order)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    sizes = ranged.groupBy("part").agg(F.sum("place").alias("own"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # one row a partition
    sizes = sizes.select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"),
                         F.floor(F.sum("own").over(every) * percent / 100).alias("drawn"))
    number = F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    return ranged.join(F.broadcast(sizes), "part").withColumn("rank", number.cast("long")).withColumn(
        "rank", F.when((F.col("place") == 1) & (F.col("rank") <= F.col("drawn")), F.col("rank")))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    return resample(*(spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark")))
