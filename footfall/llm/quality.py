"""Quality classifier: learned vectors of hashed words, word pairs and character n-grams, averaged per document.

The vectors and a softmax layer over their average are trained together by stochastic gradient descent. With two
classes, the score of a document only depends on how far each vector points from one class to the other, so scoring
needs a single number for each hash value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.hashing import Texts, mix, text_runs
from footfall.llm.labelled import in_fold, labelled_sample

#: Labelled documents of either class that train the model, at most.
EXAMPLES_PER_CLASS = 3000
HASH_BITS, DIMENSIONS, LETTERS = 17, 8, 3
EPOCHS, RATE = 12, 0.4


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash values of all words, word pairs and character n-grams, and the text that each is in.

    All repetitions of a word by the next one count as the same pair, whatever the word.
    """
    words = texts.words()
    pair = texts.owner[1:] == texts.owner[:-1]
    first, second = words[:-1][pair], words[1:][pair]
    pairs = mix(np.where(first == second, np.uint64(1), first + np.uint64(3) * second), 5)
    before = np.concatenate(([0], np.cumsum(texts.space)))
    starts = np.flatnonzero(before[LETTERS:] == before[:-LETTERS]) if len(texts.data) >= LETTERS else np.zeros(0, int)
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    inside = starts + LETTERS <= texts.offsets[owner + 1]
    starts, owner = starts[inside], owner[inside]
    hashes = np.concatenate((words, pairs, texts.spans(starts, starts + LETTERS)))
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32), np.concatenate((texts.owner, texts.owner[1:][pair], owner))


@dataclass
class QualityModel:
    """``weights``: what each hash value adds to the log-odds of label 1, times the number of features."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        logit = np.full(len(column), self.bias)
        for texts in text_runs(column, fold=False):
            found, owner = features(texts)
            total = np.bincount(owner, self.weights[found], minlength=texts.n)
            logit[texts.first : texts.first + texts.n] += total / np.maximum(np.bincount(owner, minlength=texts.n), 1)
        return 1 / (1 + np.exp(-logit))


def train(table: pa.Table, shares: tuple[float, float], seed: int = 11) -> QualityModel:
    """Fit vectors and softmax to ``label`` and ``text`` by stochastic gradient descent, one document a step.

    ``shares`` are the classes' shares among all labels; the scores are set right for classes that the sample
    holds more or less often.
    """
    docs, label = [], table.column("label").to_numpy()
    for texts in text_runs(table.column("text").combine_chunks(), fold=False):
        found, owner = features(texts)
        order = np.argsort(owner, kind="stable")
        for own in np.split(found[order], np.searchsorted(owner[order], np.arange(1, texts.n))):
            values, counts = np.unique(own, return_counts=True)
            docs.append((values, (counts / max(len(own), 1)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, offset = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(docs)
    for step in range(steps):
        if step % len(docs) == 0:
            order = rng.permutation(len(docs))
        k = order[step % len(docs)]
        values, share = docs[k]
        mean = share @ vectors[values]
        logits = layer @ mean + offset
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[label[k]] -= 1
        rate = RATE * (1 - step / steps)
        back = wrong @ layer
        layer -= rate * wrong[:, None] * mean
        offset -= 0.1 * rate * wrong
        vectors[values] -= rate * len(values) ** 0.5 * share[:, None] * back
    counts = np.bincount(label, minlength=2) if len(label) else np.zeros(2)
    odds = np.log((shares[1] + 1e-3) / (shares[0] + 1e-3)) - np.log((counts[1] + 1) / (counts[0] + 1))
    return QualityModel(vectors @ (layer[1] - layer[0]), float(offset[1] - offset[0] + odds))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                per_class: int = EXAMPLES_PER_CLASS) -> QualityModel:
    """Train on a bounded sample of the labelled documents; without labels every text scores about a half."""
    table, sizes = labelled_sample(docs, labels, label, per_class)
    total = max(sum(sizes.values()), 1)
    return train(table, (sizes.get(0, 0) / total, sizes.get(1, 0) / total))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) from the whole ``text``; an existing one is replaced.

    Null, empty and blank texts have no features and get the score of an average document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], [*kept, "score"])

    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col("text").alias("_source_"))
    return source.mapInArrow(run, source.drop("_source_").schema.add("score", "double"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents; a fourth of them, by the hash of their ids, teaches nothing, so it can test the scores."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~in_fold("doc_id", 4, 2))
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
