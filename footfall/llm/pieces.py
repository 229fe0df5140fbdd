"""SentencePiece encoding by a table of last pieces, and decoding.

Every prefix of a word has one encoding, and so one last piece. The table keeps that piece for each prefix: of the
pieces that an automaton finds at a place, it is the one that may follow the last piece of the prefix before it.
Whether two pieces may follow each other is settled by merging their joined text once. The ids are then read from
the end of the word back to its start.
"""

from __future__ import annotations

import codecs
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: What vocabularies write for a space.
SPACE = "▁"
#: Words and pairs of pieces that a task remembers, and the length of a word up to which it does.
REMEMBERED_WORDS, REMEMBERED_PAIRS, REMEMBERED_CHARS = 150_000, 500_000, 40
#: Texts in one batch of results.
BATCH = 500

codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class PieceTable:
    """The vocabulary of a merge-type model: ``encode`` gives ids as bytes, ``decode`` the text of ids."""

    def __init__(self, model: bytes):
        known = SentencePieceProcessor(model_proto=model)
        if known.normalize(" A  ﬁ\t") != f"{SPACE * 2}A{SPACE * 2}ﬁ\t":
            raise ValueError("only models that leave texts as they are, with one space put before, are supported")
        size = known.get_piece_size()
        every = range(size)
        names = [known.id_to_piece(k) for k in every]
        special = {k for k in every if known.is_control(k) or known.is_unknown(k)}
        octets = {k: int(names[k][3:5], 16) for k in every if known.is_byte(k)}
        self.ids = {names[k]: k for k in every if k not in special and k not in octets and not known.is_unused(k)}
        self._scores = {piece: known.get_score(k) for piece, k in self.ids.items()}
        self._octets = {value: k for k, value in octets.items()}
        self._unknown = known.unk_id()
        self._ends = [array("I", [k]).tobytes() if k >= 0 else b"" for k in (known.bos_id(), known.eos_id())]
        self._labels = [names[k].replace(SPACE, " ").encode() for k in every]
        for k in special:
            self._labels[k] = b""
        self._labels[self._unknown] = known.decode([self._unknown]).encode()
        for k, value in octets.items():
            self._labels[k] = bytes([value])
        self._spaced = {k for piece, k in self.ids.items() if piece[0] == SPACE}
        longer = [piece for piece in self.ids if len(piece) > 1]
        self._matches = ahocorasick.Automaton()
        for piece in longer:
            self._matches.add_word(piece, (len(piece), piece, {}))
        self._matches.make_automaton()
        self._words: dict[str, bytes] = {}
        self._room = REMEMBERED_PAIRS
        # No piece crosses a line break, or goes on with a space after another character, so texts are cut there.
        apart = "".join(c for c in "\n\t\r" if not any(c in piece for piece in longer))
        whole = any(SPACE in piece.lstrip(SPACE) for piece in longer)
        self._cut = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|[^{SPACE}]")

    def _follows(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may stand after ``last`` (empty: at the start of a word).

        The joined text is merged, the best score first, then the leftmost; no merge may cross from one to the other.
        """
        parts, border, score, never = [*last, *piece], len(last), self._scores.get, -math.inf
        scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            k = scores.index(best)
            if k + 1 == border:
                return False
            border -= k < border
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], never)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], never)
        return parts == ([last, piece] if last else [piece])

    def word(self, text: str) -> bytes:
        """Ids of a word: fill the table of last pieces, then follow it backwards."""
        last = ["", *text]  # where no longer piece fits, the character stands by itself
        for end, (size, piece, after) in self._matches.iter(text):
            before = last[end + 1 - size]
            there = after.get(before)
            if there is None:
                there = self._follows(before, piece)
                if self._room:
                    self._room -= 1
                    after[before] = there
            if there:
                last[end + 1] = piece
        ids, end = array("I"), len(text)
        while end:
            piece = last[end]
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self._octets:
                ids.extend(self._octets[b] for b in reversed(piece.encode()))
            elif not ids or ids[-1] != self._unknown:
                ids.append(self._unknown)
            end -= len(piece)
        ids.reverse()
        return ids.tobytes()

    def _known_word(self, text: str) -> bytes:
        ids = self._words.get(text)
        if ids is None:
            ids = self.word(text)
            if len(self._words) < REMEMBERED_WORDS and len(text) <= REMEMBERED_CHARS:
                self._words[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text between the begin and end ids, each as a little-endian unsigned 32-bit integer."""
        words = self._cut.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return b"".join([self._ends[0], *map(self._known_word, words), self._ends[1]])

    def decode(self, ids: bytes) -> str:
        """The text of ids, without the space put before it; bytes that are no UTF-8 become U+FFFD one by one."""
        ids = memoryview(ids).cast("I")
        text = b"".join(map(self._labels.__getitem__, ids)).decode("utf-8", "each-byte")
        return text[1:] if next((k for k in ids if self._labels[k]), None) in self._spaced else text

    def forget(self) -> None:
        """Free what is remembered; Python workers outlive their tasks."""
        self._words.clear()
        for _, _, after in self._matches.values():
            after.clear()
        self._room = REMEMBERED_PAIRS


@lru_cache(maxsize=2)
def compiled(model: bytes) -> PieceTable:
    return PieceTable(model)


def piece_round_trip(texts: DataFrame, model_file: str, column: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of ``column``, and ``decoded``, the text that decoding them gives.

    ``model_file`` is a merge-type (BPE) SentencePiece model without text normalisation, read on the driver. ``ids``
    is binary: little-endian unsigned 32-bit integers with the begin and end ids. A null or empty text has only
    these two. Columns named ``ids`` or ``decoded`` are replaced; all others are kept.
    """
    with open(model_file, "rb") as file:
        model = texts.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in texts.columns if c not in ("ids", "decoded")]
    source = texts.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{column}`").alias("_source_"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = compiled(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH):
                part = batch.slice(first, BATCH)
                ids = [table.encode(x.as_py() or "") for x in part.column(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(ids, pa.binary()), pa.array(map(table.decode, ids), pa.string())],
                    [*kept, "ids", "decoded"])
        table.forget()

    schema = source.drop("_source_").schema.add("ids", "binary").add("decoded", "string")
    return source.mapInArrow(run, schema)


def document_piece_round_trips(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode all documents: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Without ``model_file``, the model is the one in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return piece_round_trip(docs, path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
