"""Texts as flat arrays of bytes inside Arrow batches, and hashes of any span of them.

Python tasks work on bounded runs of whole texts: ``text_chunks`` cuts an Arrow column between
texts, never inside one. ``SpanHashes`` then hashes every requested span of a run at once, so
words, n-grams and shingles cost a few vector operations instead of a Python call each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Small enough for the working arrays of a run to stay in a core's cache.
CHUNK_BYTES = 1 << 18

#: An odd base, so powers have inverses modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


@dataclass(frozen=True)
class Texts:
    """A run of whole texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``, in UTF-8."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts in order, in runs of at most ``chunk_bytes`` (a longer text makes its own run).

    A null counts as an empty text.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class SpanHashes:
    """Hashes of spans of one sequence of symbols; equal spans have equal hashes wherever they stand.

    A span's hash is the sum of symbol times base power, taken from running sums and moved to
    power zero by the inverse power: one subtraction and one product for a span of any length.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _power_tables(len(symbols))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers[: len(symbols)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the spans ``[start, end)``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def grams(self, length: int) -> np.ndarray:
        """Hash of the ``length`` symbols from each position on, as far as they fit.

        Only the upper bits are well spread; ``mix`` makes all of them so.
        """
        count = max(len(self._sums) - length, 0)
        return (self._sums[length:] - self._sums[:count]) * self._inverses[:count]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``length + 1`` of each."""
    global _powers, _inverses
    if len(_powers) <= length:
        size = max(length + 1, 2 * len(_powers))
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    return edges[::2], edges[1::2]


def words(texts: Texts, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text index of all words; ``is_word`` tells by byte value what belongs to one.

    A word ends with its text, even if the next text goes on with word bytes.
    """
    inside = is_word[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = texts.offsets[:-1][texts.offsets[:-1] < len(inside)]
    begins[edge] = inside[edge]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edge = texts.offsets[1:][texts.offsets[1:] > 0] - 1
    finishes[edge] = inside[edge]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(texts.offsets, starts, "right") - 1


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i along the first axis; 0 for an empty range."""
    filled = np.flatnonzero(np.diff(bounds))
    total = np.zeros((len(bounds) - 1, *values.shape[1:]))
    if len(filled):
        total[filled] = np.add.reduceat(values[: bounds[-1]], bounds[filled], axis=0)
    return total
