"""Benchmark questions in documents, also when their numbers, names or units were changed.

Texts are compared as templates: numbers, names and units of measurement become typed placeholders. Windows of
template words are looked up in a hash table of the benchmark's windows. Where enough windows of an item are found,
what stands in its placeholders is checked: equal values of the item must have become equal values. A long enough
part of an item that stands unchanged in a text is a leak too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.hashing import Texts, mix, shingles, text_runs

WIDTH = 5
#: Share of an item's windows that a document must have, and of its placeholders that must be filled consistently.
LEAST_WINDOWS, LEAST_SLOTS = 0.8, 0.8
#: Words of an item in unbroken order that are a leak by themselves, whatever share of the item they are.
VERBATIM = 13
#: Characters of benchmark text that are looked up at a time; longer benchmarks take several passes.
BLOCK_CHARS = 8_000_000
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometers "
         "kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters "
         "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
         "cent cents dollar dollars euro euros percent degrees mph kph").split()
NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (101, 102, 103))
_DIGIT, _NUMERIC, _EDGE, _STOP = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (
    b"0123456789", b"0123456789.,:/%$+-", b".,;:!?()[]\"'", b".!?:|\n"))


def template(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash without punctuation around it, and two readings with placeholders for typed words.

    A word is a name if it starts with a capital, and not everything is in capitals. In the first reading, words that
    begin a sentence are no names; in the second they are.
    """
    data, starts, ends = texts.data, texts.starts.copy(), texts.ends.copy()
    for _ in range(2):
        starts += _EDGE[data[starts]] & (ends - starts > 1)
        ends -= _EDGE[data[ends - 1]] & (ends - starts > 1)
    plain = texts.spans(starts, ends)
    if not len(plain):
        return plain, plain, plain
    count = lambda kind: (lambda sums: sums[ends] - sums[starts])(np.concatenate(([0], np.cumsum(kind[data]))))
    number = (count(_DIGIT) > 0) & (count(_NUMERIC) == ends - starts)
    upper = lambda at: (data[at] >= 65) & (data[at] <= 90) | (data[at] == 0xC3) & (
        data[np.minimum(at + 1, len(data) - 1)] >= 0x80) & (data[np.minimum(at + 1, len(data) - 1)] <= 0x9E)
    inside = np.concatenate(([False], (texts.owner[1:] == texts.owner[:-1]) & ~_STOP[data[texts.ends[:-1] - 1]]
                             & ~_STOP[data[texts.starts[1:] - 1]]))
    name = upper(starts) & (ends - starts > 1) & ~upper(ends - 1)
    unit = np.isin(plain, _unit_hashes())
    return plain, *(np.select([number, names, unit], [NUMBER, NAME, UNIT], plain) for names in (inside & name, name))


def readings(texts: Texts, words: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the texts' words in every reading, the place of each, and where each text's places begin."""
    first, *more = (shingles(texts, own, WIDTH) for own in words)
    values, where, places = [first[0]], [np.arange(len(first[0]))], first[1]
    for other, _ in more:
        where.append(np.flatnonzero(other != first[0]))
        values.append(other[where[-1]])
    return np.concatenate(values), np.concatenate(where), places


def _unit_hashes() -> np.ndarray:
    return np.concatenate([t.words() for t in text_runs(pa.array(UNITS))])


class Benchmark:
    """Windows of all items, sorted by hash, with the item and place of each."""

    def __init__(self, ids: list, column: pa.Array):
        self.ids, self.plain, self.typed, self.loose = ids, [], [], []
        windows, items, spots, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for texts in text_runs(column):
            words = template(texts)
            values, where, places = readings(texts, words[1:])
            item = np.searchsorted(places, where, side="right") - 1
            windows.append(values)
            items.append(item + texts.first)
            spots.append(where - places[item])
            sizes.append(np.diff(places))
            for kept, own in zip((self.plain, self.typed, self.loose), words, strict=True):
                kept += np.split(own, texts.word_offsets[1:-1])
        self.sizes, values = np.concatenate(sizes), np.concatenate(windows)
        order = np.argsort(values, kind="stable")
        self.values, self.item, self.place = values[order], np.concatenate(items)[order], np.concatenate(spots)[order]
        self.hit = np.zeros(1 << 22, bool)
        self.hit[self.values >> np.uint64(42)] = True

    def leaks(self, texts: Texts) -> Iterator[tuple[int, dict]]:
        """``(text, leak)`` for every item found in one of the texts."""
        plain, typed, loose = template(texts)
        values, where, places = readings(texts, (typed, loose))
        spots = np.flatnonzero(self.hit[values >> np.uint64(42)])
        low, high = (np.searchsorted(self.values, values[spots], side) for side in ("left", "right"))
        n = high - low
        known = np.arange(n.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(n)))[:-1], n)
        spots = np.repeat(where[spots], n)
        text = np.searchsorted(places, spots, side="right") - 1
        item, place = self.item[known], self.place[known]
        order = np.lexsort((place, item, text))
        spots, text, item, place = spots[order], text[order], item[order], place[order]
        if not len(spots):
            return
        edges = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
        for own in np.split(np.arange(len(spots)), edges):
            k, at = item[own[0]], text[own[0]]
            found = len(np.unique(place[own])) / self.sizes[k]
            if found >= LEAST_WINDOWS or len(own) > VERBATIM - WIDTH:
                words = slice(*texts.word_offsets[at : at + 2])
                firsts = Counter((spots[own] - places[at] - place[own]).tolist()).most_common()
                quoted = next((first for first, n in firsts if n > VERBATIM - WIDTH and self._quoted(k, plain[words], first)), None)
                if found < LEAST_WINDOWS and quoted is None:
                    continue
                leak = self._slots(k, plain[words], loose[words], firsts[0][0] if quoted is None else quoted)
                if quoted is not None or leak["slots"] >= LEAST_SLOTS:
                    yield texts.first + int(at), {"item_id": self.ids[k], "windows": float(found), **leak}

    def _quoted(self, item: int, plain: np.ndarray, first: int) -> bool:
        """Whether enough of the item's words follow each other unchanged where its words start at ``first``."""
        own = self.plain[item]
        low, high = max(0, -first), min(len(own), len(plain) - first)
        other = np.flatnonzero(own[low:high] != plain[low + first : high + first])
        return bool(np.diff(np.concatenate(([-1], other, [high - low]))).max() > VERBATIM)

    def _slots(self, item: int, plain: np.ndarray, loose: np.ndarray, first: int) -> dict:
        """How consistently the item's placeholders are filled where its words start at ``first``.

        A word that begins a sentence is one if it was changed or is a name elsewhere in the item.
        """
        own, words, typed = self.loose[item], self.plain[item], np.isin(self.typed[item], (NUMBER, NAME, UNIT))
        where = np.arange(max(0, -first), min(len(own), len(loose) - first))
        where = where[np.isin(own[where], (NUMBER, NAME, UNIT)) & (loose[where + first] == own[where])]
        where = where[np.isin(words[where], words[typed]) | (words[where] != plain[where + first])]
        filled = defaultdict(Counter)
        for was, now in zip(self.plain[item][where].tolist(), plain[where + first].tolist(), strict=True):
            filled[was][now] += 1
        agreed = sum(max(c.values()) for c in filled.values())
        return {"slots": agreed / len(where) if len(where) else 1.0,
                "changed": sum(was not in c for was, c in filled.items())}


LEAK = "array<struct<item_id: long, windows: double, slots: double, changed: int>>"


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to ``docs``: the benchmark items in each text.

    ``benchmark`` has ``item_id`` and ``text``. A leak is ``(item_id, windows, slots, changed)``: the shares of the
    item's windows found and of its placeholders filled consistently, and how many distinct values were changed.
    Thirteen of an item's words in unbroken order are a leak whatever the shares.
    Items with fewer words than a window are only found as a whole text. Null, empty and blank texts and items have
    no leaks. The documents are read once for every eight million characters of benchmark, and never shuffled.
    """
    kept = [c for c in docs.columns if c != "leaks"]
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text IS NOT NULL")
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    out = docs.select(*(F.col(f"`{c}`") for c in kept), F.array().cast(LEAK).alias("leaks"))
    schema, kind = out.schema, pa.list_(pa.struct([("item_id", pa.int64()), ("windows", pa.float64()),
                                                   ("slots", pa.float64()), ("changed", pa.int32())]))
    column = kept.index("text")
    for block in range(blocks):
        table = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(
            Benchmark(table.column("item_id").to_pylist(), table.column("text").combine_chunks()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = batch.column(len(kept)).to_pylist()
                for texts in text_runs(batch.column(column)):
                    for row, leak in shared.value.leaks(texts):
                        leaks[row].append(leak)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, kind)], [*kept, "leaks"])

        out = out.mapInArrow(run, schema)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return mark_leaks(docs, benchmark).filter(F.size("leaks") == 0).select(*(F.col(f"`{c}`") for c in docs.columns))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items in all documents, one row for each document and item."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
