"""Near-duplicate documents: exact Jaccard join of word-shingle sets.

The universe of shingle hashes is cut into equal segments, one more than the number of shingles by which two
sets of a size band can differ and still be similar. Then two similar sets agree on at least one whole segment,
and only documents that share a segment's content are compared. Segments that are empty in a document say
nothing, and every short document has the same ones, so they get no key; in exchange the document's first
segments also get a key for each content with one shingle less, as many segments as make up for the empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.components import connected_components, local_roots
from footfall.llm.hashing import mix, shingle_sets
from footfall.session import ensure_checkpoint_dir

#: Shingles in one block of documents that are compared with each other in one task.
BLOCK_SHINGLES = 1_000_000
#: Bytes of sets that a task hands over at a time.
SENT_BYTES = 4_000_000


def size_bands(largest: int) -> list[int]:
    """Upper ends of the size bands, each about a third above the last, up to at least ``largest``."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 13 // 10))
    return ends


def segment_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set of sorted distinct hashes: two sets of the required similarity share at least one.

    A band holds the pairs whose larger set has a size in it, so a set gets keys for its own band and for those
    of the larger sets that it can match.
    """
    if not len(own):
        return np.empty(0, np.uint64)
    most = 100 * len(own) // percent
    ends = size_bands(most)
    first = int(np.searchsorted(ends, len(own)))
    value = mix(own, 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value)))
    keys = []
    for band in range(first, int(np.searchsorted(ends, most)) + 1):
        m = (100 - percent) * 2 * ends[band] // (100 + percent) + 1
        segment = ((own >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
        edges = np.searchsorted(segment, np.arange(m + 1, dtype=np.uint64))
        sizes, content = np.diff(edges), sums[edges[1:]] - sums[edges[:-1]]
        kept, empty = sizes > 0, int((sizes == 0).sum())
        place = np.arange(m, dtype=np.uint64)
        if empty:
            pairs = np.cumsum(sizes > 1)
            if pairs[-1] < empty:
                kept, stop = np.ones(m, bool), m
            else:
                stop = int(np.searchsorted(pairs, empty)) + 1
            less = np.repeat(np.arange(stop), sizes[:stop])
            some = sizes[less] > 1
            less, gone = less[some], value[: edges[stop]][some]
            keys.append(_key(band, place[less], sizes[less] - 1, content[less] - gone))
        keys.append(_key(band, place[kept], sizes[kept], content[kept]))
    return np.concatenate(keys)


def _key(band: int, place: np.ndarray, size: np.ndarray, content: np.ndarray) -> np.ndarray:
    return mix(content + mix(place * np.uint64(1 << 20) + size.astype(np.uint64), 2 + band))


def similar_pairs(asked: list[np.ndarray], against: list[np.ndarray] | None,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in two lists of sets (or in one) whose Jaccard similarity is at least ``percent`` / 100.

    Intersections are counted for one set at a time through the lists of sets that hold each shingle.
    """
    held = asked if against is None else against
    sizes = np.array([len(x) for x in held])
    owner = np.repeat(np.arange(len(held)), sizes)
    values = np.concatenate(held)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    found_a, found_b = [], []
    for k, own in enumerate(asked):
        low, high = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        n = high - low
        spots = np.arange(n.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n)
        common = np.bincount(owner[spots], minlength=len(held))
        linked = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common))
        linked = linked[linked > k] if against is None else linked
        found_a.append(np.full(len(linked), k))
        found_b.append(linked)
    return np.concatenate(found_a), np.concatenate(found_b)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for each row of
    ``docs`` (columns ``doc_id`` and ``text``; others are ignored). Null and empty texts and texts of white
    space have no shingles and are linked with nothing; rows that repeat an id count as one document with
    several texts; rows without an id are left out. No link is lost, however many documents share a text:
    equal sets are compared once, and documents that share a segment key are compared in blocks of bounded
    size.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.zeros((3, batch.num_rows), np.uint64)
            for row, own in shingle_sets(batch.column(1), width):
                made[:, row] = len(own), mix(own, 3).sum(dtype=np.uint64), mix(own, 4).sum(dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(_signed, made)],
                                             ["doc_id", "n_shingles", "print_a", "print_b"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, made, n = batch.column(0).to_numpy(), [], [], 0
            for row, own in shingle_sets(batch.column(1), width):
                made.append(segment_keys(own, percent))
                rows.append(row)
                n += len(made[-1])
                if n > 100_000:
                    yield _key_rows(ids, rows, made)
                    rows, made, n = [], [], 0
            if made:
                yield _key_rows(ids, rows, made)

    marked = docs.mapInArrow(prints, "doc_id long, n_shingles long, print_a long, print_b long").checkpoint()
    same = ["n_shingles", "print_a", "print_b"]
    firsts = marked.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    copies = marked.join(firsts, same).filter("doc_id > first_id").select("doc_id", "first_id")

    met = (docs.mapInArrow(keys, "key long, doc_id long").repartition("key").sortWithinPartitions("key", "doc_id")
           .mapInArrow(_sharing, "doc_id long, pivot long").distinct())
    sizes = firsts.groupBy(F.col("first_id").alias("doc_id")).agg(
        F.sum("n_shingles").alias("n"), F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    members = met.join(sizes, "doc_id").checkpoint()
    groups = (members.groupBy("pivot").agg(F.sum("n").alias("total"), F.max("low").alias("low"), F.min("high").alias("high"),
                                           F.count("*").alias("docs"))
              # two documents can't be similar if all sets of one are too small for any set of the other
              .filter((F.col("docs") > 2) | (F.col("docs") == 2) & (100 * F.col("high") >= percent * F.col("low"))))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    placed = (members.join(groups, "pivot").select("doc_id", "pivot", block.alias("own"),
                                                   F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .select("doc_id", "pivot", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made, start, size = [], 0, 0
            for row, own in shingle_sets(batch.column(5), width):
                made.append(own.tobytes())
                size += len(made[-1])
                if size > SENT_BYTES or row == batch.num_rows - 1:
                    part = batch.slice(start, len(made))
                    yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(made, pa.binary())],
                                                     [*part.schema.names[:5], "shingles"])
                    made, start, size = [], row + 1, 0

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, a, b), rows in _groups(batches):
            ids = np.array([r[0] for r in rows])
            own = [np.frombuffer(r[2], np.uint64) for r in rows]
            if a == b:
                left, right = similar_pairs(own, None, percent)
            else:
                side = np.array([r[1] for r in rows])
                at, to = np.flatnonzero(side == a), np.flatnonzero(side == b)
                if not len(at) or not len(to):
                    continue
                left, right = similar_pairs([own[k] for k in at], [own[k] for k in to], percent)
                left, right = at[left], to[right]
            root = local_roots(len(ids), left, right)
            linked = np.flatnonzero(root != np.arange(len(ids)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    links = (placed.join(docs, "doc_id").select("doc_id", "own", "pivot", "a", "b", "text")
             .mapInArrow(sets, "doc_id long, own int, pivot long, a int, b int, shingles binary")
             .repartition("pivot", "a", "b").sortWithinPartitions("pivot", "a", "b")
             .mapInArrow(compare, "a long, b long"))
    found = connected_components(links.unionByName(copies.toDF("a", "b"))).withColumnRenamed("id", "doc_id")
    return marked.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _key_rows(ids: np.ndarray, rows: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
    owners = np.repeat(ids[rows], [len(k) for k in keys])
    return pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), pa.array(owners)], ["key", "doc_id"])


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document that shares a key, with the first document of that key; rows are sorted by key and document.

    Documents are handed on as they come, so a key may have any number of them. The last row read waits for the next.
    """
    key, doc, last = np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in chain(batches, (None,)):
        if batch is not None:
            key, doc = (np.concatenate((x, new.to_numpy())) for x, new in zip((key, doc), batch.columns, strict=True))
        n = len(key) - (batch is not None)
        if n <= 0:
            continue
        goes_on = np.concatenate(([last is not None and last[0] == key[0]], key[1:] == key[:-1]))
        first = np.maximum.accumulate(np.where(goes_on, 0, np.arange(len(key))))
        pivot = doc[first]
        if goes_on[0]:
            pivot[: np.argmin(goes_on) if not goes_on.all() else None] = last[1]
        shared = np.flatnonzero((goes_on | np.append(goes_on[1:], False))[:n])
        if len(shared):
            yield pa.RecordBatch.from_arrays([pa.array(doc[shared]), pa.array(pivot[shared])], ["doc_id", "pivot"])
        last, key, doc = (key[n - 1], pivot[n - 1]), key[n:], doc[n:]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list]]:
    """Rows ``(doc_id, own, shingles)`` of each group; the input is sorted by group."""
    now, rows = None, []
    for batch in batches:
        for doc_id, own, pivot, a, b, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (pivot, a, b) != now:
                if len(rows) > 1:
                    yield now, rows
                now, rows = (pivot, a, b), []
            rows.append((doc_id, own, shingles))
    if len(rows) > 1:
        yield now, rows


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, the one with the smallest id.

    Rows without an id stay.
    """
    groups = jaccard_components(docs, width, percent)
    gone = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by three-word shingle sets with a Jaccard similarity of 0.9 or more."""
    return jaccard_components(spark.read.parquet(f"{source_dir}/documents.parquet"), width=3, percent=90)
