"""Toxicity of documents by their nearest labelled examples.

Examples and documents are TF-IDF vectors over all words, and beginnings of words, that any example holds; a term counts
the more, the better it tells the two labels apart. The examples' posting lists are cut into blocks, each with its
largest weight. From those weights follows a document's largest possible cosine with any example of a block, so only
blocks that can hold one of the nearest examples are read. The nearest ones vote, weighted by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.hashing import Texts, text_runs
from footfall.llm.labelled import in_fold, labelled_sample

#: Labelled examples of either class in the index, at most.
EXAMPLES_PER_CLASS = 1500
#: Beginnings of a longer word that count as terms, in bytes; they catch inflected and compound forms.
PREFIXES = (4,)
NEIGHBOURS = 15
#: Votes that stand for the overall share of toxic texts, so a few distant examples don't decide.
PRIOR_VOTES = 0.3
#: Examples in a block of the posting lists, and blocks that are read before the others' bounds are tested.
BLOCK = 256
FIRST_BLOCKS = 1


def word_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct word, the hashes of itself and its beginnings (0 where it is too short); and each word's place."""
    words, first, place = np.unique(texts.words(), return_index=True, return_inverse=True)
    starts, length = texts.starts[first], (texts.ends - texts.starts)[first]
    terms = np.zeros((len(words), 1 + len(PREFIXES)), np.uint64)
    terms[:, 0] = words
    for k, n in enumerate(PREFIXES, 1):
        longer = length > n
        terms[longer, k] = texts.spans(starts[longer], starts[longer] + n)
    return terms, place


def term_counts(texts: Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, places in the sorted ``terms`` and counts, by text and place; other terms are left out."""
    if not len(terms) or not len(texts.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    made, word = word_terms(texts)
    known = np.minimum(np.searchsorted(terms, made), len(terms) - 1)
    known[terms[known] != made] = -1
    pairs, counts = np.unique(texts.owner * len(made) + word, return_counts=True)
    places = known[pairs % len(made)]
    some = places >= 0
    keys = ((pairs // len(made))[:, None] * len(terms) + places)[some]
    counts = np.broadcast_to(counts[:, None], places.shape)[some]
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] // len(terms), keys[new] % len(terms), np.add.reduceat(counts, new) if len(new) else counts


def ranges(starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers from each start up to its end, with the value of the range that each is from."""
    sizes = ends - starts
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return places + np.arange(len(places)), np.repeat(values, sizes)


class ExampleIndex:
    """Posting lists of the labelled examples, in blocks that each know their largest weight.

    ``owner``, ``place`` and ``weight`` are the entries of the examples' vectors, which have length 1; ``scale`` is
    what a term's logarithmic count is multiplied by in a document. ``votes`` is what an example's vote counts.
    """

    def __init__(self, terms: np.ndarray, scale: np.ndarray, ids: np.ndarray, labels: np.ndarray, votes: np.ndarray,
                 prior: float, owner: np.ndarray, place: np.ndarray, weight: np.ndarray):
        self.terms, self.scale, self.ids, self.labels, self.votes, self.prior = terms, scale, ids, labels, votes, prior
        order = np.lexsort((owner, place))
        self.example, self.weight = owner[order], weight[order]
        self.n_blocks = -(-len(ids) // BLOCK)
        keys = place[order] * max(self.n_blocks, 1) + self.example // BLOCK
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        #: The posting lists' blocks: where each begins, which examples it is of, and its largest weight.
        self.starts = np.append(starts, len(keys))
        self.block = keys[starts] % max(self.n_blocks, 1)
        self.top = np.maximum.reduceat(self.weight, starts) if len(starts) else self.weight
        self.lists = np.searchsorted(keys[starts] // max(self.n_blocks, 1), np.arange(len(terms) + 1))

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest positive cosines, and those; ties go to the earlier example."""
        parts, weights = ranges(self.lists[places], self.lists[places + 1], weights)
        blocks = self.block[parts]
        most = np.bincount(blocks, weights * self.top[parts], self.n_blocks)
        cosines = np.zeros(len(self.ids))
        least = 0.0
        first = np.zeros(self.n_blocks, bool)
        first[np.argsort(-most, kind="stable")[:FIRST_BLOCKS]] = True
        for chosen in (first, ~first):
            chosen = chosen & (most > 0) & (most >= least - 1e-6)
            some = chosen[blocks]
            own = parts[some]
            entries, own_weights = ranges(self.starts[own], self.starts[own + 1], weights[some])
            cosines += np.bincount(self.example[entries], own_weights * self.weight[entries], len(self.ids))
            if len(cosines) > k:
                least = np.partition(cosines, -k)[-k]
        found = np.flatnonzero((cosines >= least) & (cosines > 0))
        found = found[np.argsort(-cosines[found], kind="stable")][:k]
        return found, cosines[found]

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of the votes for label 1, where the share that label 1 has among all labels counts as some votes."""
        votes = cosines * self.votes[found]
        return float(((votes * self.labels[found]).sum() + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES))


def weigh(owner: np.ndarray, counts: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of the entries of several vectors, each of length 1 (or 0, if no term of it says anything)."""
    weights = (1 + np.log(counts)) * scale
    length = np.sqrt(np.bincount(owner, weights * weights))[owner] if len(owner) else weights
    return weights / np.where(length > 0, length, 1)


def label_contrast(place: np.ndarray, positive: np.ndarray, n: int, n1: int, n0: int) -> np.ndarray:
    """Correlation, without its sign, between the presence of each of ``n`` terms and label 1."""
    a = np.bincount(place[positive], minlength=n).astype(float)
    b = np.bincount(place[~positive], minlength=n).astype(float)
    return np.abs(a * n0 - b * n1) / np.sqrt(np.maximum((a + b) * (n1 + n0 - a - b) * n1 * n0, 1))


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and of those with each of the sorted ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total, n = np.zeros(len(known), np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for texts in text_runs(batch.column(0)):
                total += np.bincount(term_counts(texts, known)[1], minlength=len(known))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(places, -1)), pa.array(np.append(total[places], n))], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    place, n = rows.column("term").to_numpy(), rows.column("n").to_numpy()  # one row a term at most
    found = np.zeros(len(terms), np.int64)
    found[place[place >= 0]] = n[place >= 0]
    return int(n[place < 0].sum()), found


def build_index(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                per_class: int = EXAMPLES_PER_CLASS) -> ExampleIndex:
    """Index a bounded sample of labelled documents; document frequencies come from all of ``docs``."""
    table, sizes = labelled_sample(docs, labels, label, per_class)
    terms = example_terms(table)
    return index_examples(table, sizes, terms, *document_frequencies(docs, terms))


def example_terms(table: pa.Table) -> np.ndarray:
    made = [np.unique(word_terms(texts)[0]) for texts in text_runs(table.column("text").combine_chunks())]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *made]))
    return terms[terms > 0]


def index_examples(table: pa.Table, sizes: dict[int, int], terms: np.ndarray, n: int, in_docs: np.ndarray) -> ExampleIndex:
    label = table.column("label").to_numpy()
    runs = [(texts.first, *term_counts(texts, terms)) for texts in text_runs(table.column("text").combine_chunks())]
    nothing = [np.zeros(0, np.int64)]
    owner = np.concatenate(nothing + [first + own for first, own, _, _ in runs])
    place, counts = (np.concatenate(nothing + [run[k] for run in runs]) for k in (2, 3))
    of_class = [int((label == k).sum()) for k in (0, 1)]
    contrast = label_contrast(place, label[owner] == 1, len(terms), of_class[1], of_class[0])
    scale = (np.log((1 + n) / (1 + in_docs)) + 1) * contrast
    weight = weigh(owner, counts, scale[place])
    # examples with the same heaviest term share blocks, so the blocks' largest weights say more
    best = np.lexsort((-weight, owner))
    heaviest = np.full(len(label), -1)
    heaviest[owner[best][::-1]] = place[best][::-1]
    order = np.lexsort((heaviest, label))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    votes = np.array([sizes.get(k, 0) / max(of_class[k], 1) for k in (0, 1)])
    votes = votes / votes[votes > 0].min() if votes.any() else votes
    some = weight > 0
    return ExampleIndex(terms, scale, table.column("doc_id").to_numpy()[order], label[order], votes[label[order]],
                        sizes.get(1, 0) / max(sum(sizes.values()), 1), rank[owner[some]], place[some], weight[some])


def score_texts(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence``, the nearest examples as an array of ``(doc_id, label, cosine)``.

    A text without any term of the examples, such as an empty or null one, has no evidence and gets the share of label 1
    among all labels. Existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kept = [c for c in docs.columns if c not in ("score", "evidence")]
    examples = "array<struct<doc_id: long, label: int, cosine: double>>"
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, evidence = np.full(batch.num_rows, known.prior), [[]] * batch.num_rows
            for texts in text_runs(batch.column(len(kept))):
                owner, place, counts = term_counts(texts, known.terms)
                weights = weigh(owner, counts, known.scale[place])
                rows, starts = np.unique(owner, return_index=True)
                for row, start, end in zip(rows, starts, np.append(starts[1:], len(owner)), strict=False):
                    found, cosines = known.nearest(place[start:end], weights[start:end])
                    scores[texts.first + row] = known.score(found, cosines)
                    evidence[texts.first + row] = [
                        {"doc_id": i, "label": y, "cosine": c} for i, y, c in
                        zip(known.ids[found].tolist(), known.labels[found].tolist(), cosines.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores), pa.array(evidence, kind)],
                                             [*kept, "score", "evidence"])

    source = docs.select(*(F.col(f"`{c}`") for c in kept), F.col("text").alias("_source_"))
    return source.mapInArrow(run, source.drop("_source_").schema.add("score", "double").add("evidence", T.DataType.fromDDL(examples)))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents; every fifth of them by the hash of its id teaches nothing, so it can test the scores."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~in_fold("doc_id", 5, 0))
    scored = score_texts(docs, build_index(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
