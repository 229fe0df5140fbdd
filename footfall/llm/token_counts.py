"""Lengths of texts in word pieces, by greedy longest match in linear time.

A trie holds the vocabulary. When no piece goes on with the next character, the node's failure link leads to where
the match of the remaining characters stands, and the node knows how many pieces are complete by then. So every
character is looked at once and no piece is ever built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import byte_letters, vocabulary_file

#: Words whose lengths a task remembers, and the length up to which it does.
REMEMBERED_WORDS, REMEMBERED_CHARS = 500_000, 40
WORD_MARK = "Ġ"


class PieceCounter(dict):
    """Number of pieces of a word, as a mapping that remembers short words.

    A word is matched with ``mark`` before it; pieces that begin with the mark stand at its start, the others
    further on. A word that the pieces can't spell counts as one, the unknown piece.
    """

    def __init__(self, pieces: Iterable[str], mark: str, letters: list[str] | None = None):
        super().__init__()
        self._mark, self._letters = mark, letters
        self._next: list[dict[str, int]] = [{}, {}]  # the start of a word, and the start of a later piece
        whole = {0: False, 1: False}
        for piece in pieces:
            node = 0 if piece.startswith(mark) else 1
            for letter in piece:
                node = self._next[node].setdefault(letter, len(self._next))
                if node == len(self._next):
                    self._next.append({})
            whole[node] = node > 1
        self._fail, self._done = [-1] * len(self._next), [0] * len(self._next)
        queue = deque((0, 1))
        while queue:
            parent = queue.popleft()
            for letter, node in self._next[parent].items():
                queue.append(node)
                if whole.get(node):
                    self._fail[node], self._done[node] = 1, 1
                    continue
                at, done = self._fail[parent], self._done[parent]
                while at >= 0 and letter not in self._next[at]:
                    at, done = self._fail[at], done + self._done[at]
                if at >= 0:
                    self._fail[node], self._done[node] = self._next[at][letter], done

    def __missing__(self, word: str) -> int:
        spelled = word if self._letters is None else "".join([self._letters[b] for b in word.encode()])
        count = self._count(self._mark + spelled)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        node = count = 0
        for letter in word:
            while letter not in self._next[node]:
                count, node = count + self._done[node], self._fail[node]
                if node < 0:
                    return 1
            node = self._next[node][letter]
        while node != 1:
            count, node = count + self._done[node], self._fail[node]
            if node < 0:
                return 1
        return count


def count_pieces(docs: DataFrame, pieces: list[str], mark: str = WORD_MARK, as_bytes: bool = True) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every row of ``docs`` (columns ``doc_id`` and ``text``).

    Words are what white space separates. With ``as_bytes`` the vocabulary spells bytes, as byte-level files do,
    and has a piece for every text. Null and empty texts have no words.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)
    letters = [letter for letter, _ in sorted(byte_letters().items(), key=lambda x: x[1])] if as_bytes else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary.value, mark, letters)
        for batch in batches:
            counts = np.zeros((2, batch.num_rows), np.int64)
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").split()
                counts[:, row] = len(words), sum(map(counter.__getitem__, words))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts)], ["doc_id", "n_words", "n_pieces"])

    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, source.select("doc_id").schema.add("n_words", "long").add("n_pieces", "long"))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Lengths of all documents in pieces of a byte-level vocabulary file."""
    with open(vocabulary_file(tokenizer_file), encoding="utf-8") as file:
        pieces = list(json.load(file)["model"]["vocab"])
    return count_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), pieces)
