"""Vectorised word and n-gram hashes of Arrow text columns.

Words are the longest runs of bytes outside 0x20 and 0x09-0x0D of the UTF-8 text; A-Z count as a-z unless
``fold`` is off. Hashes are unsigned 64-bit integers that depend only on the bytes of the word, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, *range(0x09, 0x0E))
IS_SPACE = np.isin(np.arange(256), SPACES)
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _PLAIN.copy()
_FOLDED[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(_BASE, 2 * j + 3, 2**64) for j in range(64)], np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h + np.uint64(salt * _BASE % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` + 1 of each."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n + 1, 9 << 17), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class Texts:
    """A run of consecutive texts of one column: their bytes, and the place of each in them."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, fold: bool = True):
        self.first, self.data, self.offsets, self.n = first, data, offsets, len(offsets) - 1
        self.space = IS_SPACE[data]
        self._power, self._inverse = _base_powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _PLAIN)[data] * self._power[: len(data)], out=self._sums[1:])
        self.starts, self.ends = self._bounds()
        #: The text of each word, and the first word of each text.
        self.owner = np.searchsorted(offsets, self.starts, side="right") - 1
        self.word_offsets = np.searchsorted(self.starts, offsets)

    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.data)
        before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
        before[1:], after[:n] = self.space, np.append(self.space, True)[1:]
        before[self.offsets] = True
        after[self.offsets[self.offsets > 0] - 1] = True
        return np.flatnonzero(~self.space & before[:n]), np.flatnonzero(~self.space & after[:n]) + 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end, whatever stands around them."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def words(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)


def text_runs(column: pa.Array, size: int = 1 << 20, fold: bool = True) -> Iterator[Texts]:
    """The column's texts in runs of about ``size`` bytes, at least one text each; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, places, data = column.buffers()
    places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(places, places[start] + size, side="right")) - 1)
        stop = min(stop, len(column))
        yield Texts(start, data[places[start] : places[stop]], places[start : stop + 1] - places[start], fold)
        start = stop


def shingles(texts: Texts, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and where each text's hashes begin.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    counts = np.diff(texts.word_offsets)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    places = np.concatenate(([0], np.cumsum(made)))
    first = np.arange(places[-1]) - np.repeat(places[:-1] - texts.word_offsets[:-1], made)
    have = np.repeat(np.minimum(counts, width), made)
    total = have.astype(np.uint64)
    for j in range(width):
        there = have > j
        if there.all():
            total += words[first + j] * _STEPS[j]
        else:
            total[there] += words[first[there] + j] * _STEPS[j]
    return mix(total), places


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of the column: its place and its distinct shingles in ascending order."""
    for texts in text_runs(column):
        values, places = shingles(texts, texts.words(), width)
        for k in range(texts.n):
            own = np.sort(values[places[k] : places[k + 1]])
            yield texts.first + k, own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own
