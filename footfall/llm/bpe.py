"""Byte-pair encoding by the pairs of tokens that may follow each other.

Two tokens may stand side by side in a finished encoding if no merge would have joined parts of both. That follows from
the merges alone, so a word is cut into the longest tokens that fit, going back where no token fits any more. Only one
way through the word satisfies all pairs, and its tokens are the encoding.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into words before merging; merges never cross these cuts.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words and arcs that a task remembers, and the length of a word up to which it does.
REMEMBERED, REMEMBERED_CHARS = 150_000, 40


class Remembered(dict):
    """Token ids of strings, worked out when first asked for and kept while there is room."""

    def __init__(self, make):
        super().__init__()
        self._make = make

    def __missing__(self, text: str) -> bytes:
        ids = self._make(text)
        if len(self) < REMEMBERED and len(text) <= REMEMBERED_CHARS:
            self[text] = ids
        return ids


def byte_letters() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: printable Latin-1 as itself, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class SpaceRun(Exception):
    """A text has several white-space characters in a row, so it can't be cut at each space."""


class Automaton:
    """The merges of a byte-level vocabulary file.

    ``labels`` are the bytes of each token. Whether a state has an arc is derived from the merges when it is
    first asked for, and then kept in ``arcs``.
    """

    def __init__(self, spec: str):
        made = json.loads(spec)
        model, letters = made["model"], byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocabulary = model["vocab"]
        special = {t["content"]: t["id"] for t in made.get("added_tokens") or []}
        self.special = special
        self._cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.labels = [b""] * size
        for token, k in vocabulary.items():
            self.labels[k] = token.encode() if token in special else spell(token)
        for token, k in special.items():
            self.labels[k] = token.encode()
        self._made = [-1] * size
        self._parts: list[tuple[int, int]] = [(-1, -1)] * size
        self._merges: dict[tuple[int, int], int] = {}
        self.ids = {self.labels[k]: k for t, k in vocabulary.items() if len(t) == 1}
        for when, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if self.labels[token] not in self.ids and all(self.labels[k] in self.ids for k in pair) and self._meet(*pair, when):
                self._made[token], self._parts[token] = when, pair
                self.ids[self.labels[token]] = token
            self._merges.setdefault(pair, when)
        #: Length of the longest token with the same first three bytes.
        self.reach: dict[bytes, int] = {}
        for label in self.ids:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))
        self.arcs: dict[int, bool] = {}
        self._words = Remembered(lambda word: array("I", self.word(word.encode())).tobytes())
        self._spaced = Remembered(lambda text: self._between_spaces(" " + text))

    def _meet(self, left: int, right: int, limit: int) -> bool:
        """Whether the state of ``left`` has the arc ``right`` once the first ``limit`` merges are in."""
        while self._merges.get((left, right), limit) >= limit:
            a, b = self._made[left], self._made[right]
            if a < 0 and b < 0:
                return True
            if a >= b:
                limit, left = a, self._parts[left][1]
            else:
                limit = b + 1
            if b >= a:
                right = self._parts[right][0]
        return False

    def follows(self, last: int, token: int) -> bool:
        """Whether the state of ``last`` has the arc ``token``."""
        arc = last * len(self.labels) + token
        there = self.arcs.get(arc)
        if there is None:
            there = self._meet(last, token, len(self._merges) + 1)
            if len(self.arcs) < REMEMBERED:
                self.arcs[arc] = there
        return there

    def _reach(self, data: bytes, start: int) -> int:
        return min(len(data), start + self.reach.get(data[start : start + 3], 2))

    def word(self, data: bytes) -> list[int]:
        """Token ids of one word: the arcs of its path.

        The longest arc is tried first. Only one path leads to any place in the word, so a place from which no arc
        goes on is left for good.
        """
        if data in self.ids:
            return [self.ids[data]]
        path, starts, dead = [], [0], set()
        end = self._reach(data, 0)
        while starts[-1] < len(data):
            start = starts[-1]
            while end > start:
                token = self.ids.get(data[start:end])
                if token is not None and end not in dead and (not path or self.follows(path[-1], token)):
                    break
                end -= 1
            if end > start:
                path.append(token)
                starts.append(end)
                end = self._reach(data, end)
            else:
                dead.add(start)
                path.pop()
                starts.pop()
                end = start - 1
        return path

    def encode(self, text: str) -> bytes:
        """Token ids of a text, each as a little-endian unsigned 32-bit integer."""
        if self._cut is None or not self._cut.search(text):
            return self._plain(text)
        out, done = [], 0
        for found in self._cut.finditer(text):
            out += self._plain(text[done : found.start()]), self.special[found[0]].to_bytes(4, "little")
            done = found.end()
        return b"".join([*out, self._plain(text[done:])])

    def _plain(self, text: str) -> bytes:
        """Ids of a text without added tokens, looked up by the pieces between single spaces."""
        first, *rest = text.split(" ")
        try:
            return (self._between_spaces(first) if rest else self._cut_and_encode(first)) + b"".join(
                [*map(self._spaced.__getitem__, rest[:-1]), *(self._cut_and_encode(" " + x) for x in rest[-1:])])
        except SpaceRun:
            return self._cut_and_encode(text)

    def _between_spaces(self, text: str) -> bytes:
        """Ids of what stands before a space. After white space, that space belongs to the same word."""
        if text[-1:].isspace():
            raise SpaceRun
        return self._cut_and_encode(text)

    def _cut_and_encode(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, WORDS.findall(text)))

    def forget(self) -> None:
        """Free what is remembered; Python workers outlive their tasks."""
        for kept in (self._words, self._spaced, self.arcs):
            kept.clear()

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def compiled(spec: str) -> Automaton:
    return Automaton(spec)


def encode(texts: DataFrame, tokenizer_file: str, column: str = "text", to: str = "ids") -> DataFrame:
    """Add the token ids of ``column`` as a binary column of little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a byte-level BPE file in the tokenizers library's JSON form, read on the driver.
    Added tokens such as ``<|endoftext|>`` are taken as one token wherever the text holds them. A null or empty
    text has no ids. An existing column ``to`` is replaced.
    """
    return _add_columns(texts, tokenizer_file, column, {to: "binary"}, lambda known, text: (known.encode(text or ""),))


def decode(texts: DataFrame, tokenizer_file: str, column: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids; null counts as no ids, and bytes that are no UTF-8 as U+FFFD."""
    return _add_columns(texts, tokenizer_file, column, {to: "string"}, lambda known, ids: (known.decode(ids or b""),))


def round_trip(texts: DataFrame, tokenizer_file: str, column: str = "text") -> DataFrame:
    """Add ``ids`` as ``encode`` does, and ``decoded``, the text that they give, in one pass."""
    def both(known: Automaton, text: str | None) -> tuple[bytes, str]:
        ids = known.encode(text or "")
        return ids, known.decode(ids)

    return _add_columns(texts, tokenizer_file, column, {"ids": "binary", "decoded": "string"}, both)


def _add_columns(df: DataFrame, tokenizer_file: str, column: str, added: dict[str, str], step) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = df.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in df.columns if c not in added]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{column}`").alias("_source_"))
    kinds = [{"binary": pa.binary(), "string": pa.string()}[kind] for kind in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(spec.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                made = zip(*(step(automaton, x.as_py()) for x in part.column(len(kept))), strict=True)
                columns = [pa.array(values, kind) for values, kind in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*kept, *added])
        automaton.forget()

    schema = source.drop("_source_").schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return source.mapInArrow(run, schema)


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that the environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_round_trips(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode all documents: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    path = vocabulary_file(tokenizer_file)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
