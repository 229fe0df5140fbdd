"""Spelling variants: words one edit apart, and the frequent form that each rare one stands for.

The rotations of a word put its end, from some place on, before its beginning. Words that differ in one replaced
character agree in a whole rotation but for that character, and a word with one character more agrees with the
shorter word's rotation in the same way. So all rotations are sorted by their hashes, each once as it is and once without the
character at its place, and equal ones are neighbours. At most one word of each character of the alphabet, and one
shorter word, have the same rotation, which bounds every group however frequent its words are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.hashing import mix, text_runs
from footfall.session import ensure_checkpoint_dir

#: Letters that words are made of; capital A-Z count as small ones.
LETTERS = "a-zÀ-ÿ"
#: Different words that a task counts before it hands the counts over.
COUNTED_WORDS = 200_000


def fold(text: str) -> str:
    """The text with A-Z, and no other letters, in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, column: str = "text", shortest: int = 7, least: int = 2, key: str | None = None,
                change: Callable[[Any, list[str]], Iterable[str]] | None = None) -> DataFrame:
    """``word, n``: the longest runs of letters in all texts with how often they occur.

    Words of fewer than ``shortest`` code points or fewer than ``least`` occurrences are left out. Null and empty
    texts have no words; repeated rows count again.

    ``change`` gets the column ``key`` of a row (None without one) and all words of its text, and returns those to count
    instead, such as words with planted misspellings. It runs where the words are counted, so no changed text is
    written out for a second Python worker to read.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest if change is None else 1},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text, owner in zip(*batch.columns, strict=True):
                words = runs.findall(fold(text.as_py() or ""))
                if change is not None:
                    words = [word for word in change(owner.as_py(), words) if len(word) >= shortest]
                found.update(words)
                if len(found) > COUNTED_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    owner = F.lit(None) if key is None else F.col(f"`{key}`")
    return (docs.select(F.col(f"`{column}`").alias("text"), owner.alias("owner")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                      ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: both directions of all pairs of words that differ by exactly one edit.

    An edit inserts, deletes or replaces one code point. ``words`` holds distinct words with their count ``n``; a
    null word is left out. Only hashes of rotations are sorted, so a very long word costs no more than its letters;
    the words that they point to are then compared themselves.
    """
    words = words.filter("word IS NOT NULL").select("word", "n", F.xxhash64("word").alias("id"))
    pairs = (words.select("word", "id").mapInArrow(_rotations, "rotation long, id long, place int")
             .repartition("rotation").sortWithinPartitions("rotation")
             .mapInArrow(_neighbours, "a long, b long, place int, whole boolean"))
    sides = [words.select(F.col("id").alias(k), F.col("word").alias(f"{k}_word"), F.col("n").alias(f"{k}_n")) for k in "ab"]
    place, a, b = F.col("place"), F.col("a_word"), F.col("b_word")
    rest = lambda word: F.concat(word.substr(F.lit(1), place), word.substr(place + 2, F.length(word)))
    found = pairs.join(sides[0], "a").join(sides[1], "b").filter(
        F.when(F.col("whole"), rest(a) == b).otherwise((rest(a) == rest(b)) & (a != b)))
    both = F.array(F.struct(a.alias("word"), b.alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(b.alias("word"), a.alias("near"), F.col("a_n").alias("near_n")))
    return found.select(F.inline(both))


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all rotations, each whole and without its last letter, the one at the place where the word is turned.

    ``place`` is -1 - the place for whole ones. For the others it is twice the place, plus 1 if the letter before is
    the same: of equal letters in a row only the first counts as the deleted one, so each pair is found once.
    """
    for batch in batches:
        ids = batch.column(1).to_numpy()
        for texts in text_runs(batch.column(0), fold=False):
            starts, ends = texts.offsets[:-1], texts.offsets[1:]
            letter = np.flatnonzero((texts.data & 0xC0) != 0x80)
            following = np.append(letter[1:], len(texts.data))[: len(letter)]
            first = np.searchsorted(letter, texts.offsets)
            word = np.repeat(np.arange(texts.n), np.diff(first))
            place = np.arange(len(letter)) - first[word]
            own = texts.spans(letter, following)
            again = (place > 0) & (own == np.roll(own, 1))
            before = mix(texts.spans(starts[word], letter), 1)
            hashes = (before + texts.spans(following, ends[word]), before + texts.spans(letter, ends[word]),
                      mix(texts.spans(starts, ends), 1) + texts.spans(ends, ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)),
                 pa.array(ids[texts.first + np.concatenate((word, word, np.arange(texts.n)))]),
                 pa.array(np.concatenate((2 * place + again, -place - 1, -np.diff(first) - 1)).astype(np.int32))],
                ["rotation", "id", "place"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each run of equal rotations; the last run of a batch waits for the next one."""
    held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)]
    for batch in batches:
        held = [np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns, strict=True)]
        done = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if done:
            yield from _pairs(*(x[:done] for x in held))
            held = [x[done:] for x in held]
    yield from _pairs(*held)


def _pairs(rotation: np.ndarray, ids: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    step = 1
    while len(left := np.flatnonzero(rotation[step:] == rotation[:-step])):
        right = left + step
        turned = place[left] < 0
        left, right = np.where(turned, right, left), np.where(turned, left, right)
        whole = place[right] < 0
        fits = (place[left] >= 0) & np.where(whole, place[left] == -2 * (place[right] + 1), place[left] // 2 == place[right] // 2)
        left, right, whole = left[fits], right[fits], whole[fits]
        if len(left):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[left], ids[right], place[left] // 2, whole)],
                                             ["a", "b", "place", "whole"])
        step += 1


def last_of_chain(links: DataFrame) -> DataFrame:
    """``word, root``: where one gets by following ``word -> form`` to its end; each word has one form.

    Every round joins the links with themselves, which doubles the steps taken. Chains must not be circular.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state = links.select("word", F.col("form").alias("root"), F.lit(True).alias("going")).checkpoint()
    while state.filter("going").limit(1).count():
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        state = (state.join(onward, "root", "left")
                 .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("going"))
                 .checkpoint())
    return state.select("word", "root")


def spelling_forms(docs: DataFrame, column: str = "text", shortest: int = 7, least: int = 2, times: int = 10,
                   key: str | None = None, change: Callable[[Any, list[str]], Iterable[str]] | None = None) -> DataFrame:
    """The words of all texts with the frequent word that each is a variant of.

    Returns ``word``, its count ``n``, ``n_near`` (words one edit away), ``form`` (the most frequent of these, ties
    to the smallest, if it occurs at least ``times`` times as often as the word), ``form_n`` and ``root`` (the end
    of the chain of forms, the word itself if it has none). Words are counted, and changed before, as ``word_counts``
    says. ``times`` must be above 1.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, column, shortest, least, key, change).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = last_of_chain(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(spark.read.parquet(f"{source_dir}/documents.parquet"))
