"""Full-text index of a run of words: finds every occurrence of many phrases at once.

The index is the Burrows-Wheeler transform of the words, kept as a wavelet tree that tells how often
a word occurs before any row. Searching a phrase backwards narrows the range of sorted suffixes that
begin with it by one word a step. Only some suffixes keep their position; others walk back to one
that does.
"""

from __future__ import annotations

import numpy as np

_SAMPLE_EVERY = 16


class FMIndex:
    """Index of ``symbols``, sequences of positive integers that each end with a 0. Matches never cross a 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._size = len(symbols)
        suffixes = _sorted_suffixes(symbols)
        self._before = symbols[suffixes - 1]
        self._smaller = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max(initial=0)) + 2))
        self._levels = _wavelet_levels(self._before, int(symbols.max(initial=0)).bit_length())
        # A sequence's first suffix is always kept, so that no walk back leaves the sequence.
        sampled = (suffixes % _SAMPLE_EVERY == 0) | (self._before == 0)
        self._sampled, self._positions = np.cumsum(np.append(0, sampled)), suffixes[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row, exclusive, of the suffixes that begin with each phrase.

        A phrase is the last ``lengths[i]`` symbols of row ``i``.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self._size)
        for step in range(1, phrases.shape[1] + 1):
            active = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[active, -step]
            known = symbol < len(self._smaller) - 1
            high[active[~known]] = low[active[~known]]
            active, symbol = active[known], symbol[known]
            low[active], high[active] = self._preceded(symbol, low[active]), self._preceded(symbol, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the text of each row's suffix."""
        positions, steps, waiting, rows = np.zeros(len(rows), np.int64), 0, np.arange(len(rows)), rows.copy()
        while len(waiting):
            found = self._sampled[rows + 1] > self._sampled[rows]
            positions[waiting[found]] = self._positions[self._sampled[rows[found]]] + steps
            waiting, rows, steps = waiting[~found], rows[~found], steps + 1
            rows = self._preceded(self._before[rows], rows)
        return positions

    def extended(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with the symbol and go on as the rows from ``low`` to ``high`` do."""
        return self._preceded(symbols, low), self._preceded(symbols, high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which symbols stand before the rows of each range: place of the range and symbol, each pair once, zeros left out.

        Ranges with more rows than there are symbols try them all; not all of these need stand there.
        """
        n_symbols = len(self._smaller) - 1
        wide = high - low > n_symbols
        sizes = np.where(wide, n_symbols, high - low)
        owner = np.repeat(np.arange(len(low)), sizes)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbols = np.where(wide[owner], within, self._before[np.where(wide[owner], 0, low[owner] + within)])
        found = np.unique((owner * n_symbols + symbols)[symbols > 0])
        return found // n_symbols, found % n_symbols

    def first_beginning(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first row of each range that begins a sequence, or -1."""
        begins = np.append(np.flatnonzero(self._before == 0), self._size)
        row = begins[np.searchsorted(begins, low)]
        return np.where(row < high, row, -1)

    def _preceded(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``rows`` lie once ``symbols`` are put in front of them."""
        first, last = np.zeros_like(rows), rows
        for bit, ones, zeros in self._levels:
            is_one = symbols >> bit & 1 == 1
            first = np.where(is_one, zeros + ones[first], first - ones[first])
            last = np.where(is_one, zeros + ones[last], last - ones[last])
        return self._smaller[symbols] + last - first


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in order; each 0 ends its sequence and comes before all later zeros."""
    size = len(symbols)
    ends = np.cumsum(symbols == 0)
    ranks = np.where(symbols == 0, ends - 1, symbols.astype(np.int64) + (ends[-1] if size else 0))
    length, open_suffixes = 1, np.arange(size)
    order = np.argsort(ranks, kind="stable")
    ranks = _dense_ranks(ranks[order], order)
    while True:
        # Only suffixes that share their rank with others need more of the text.
        shared = np.bincount(ranks, minlength=size)[ranks[open_suffixes]] > 1 if size else np.zeros(0, bool)
        open_suffixes = open_suffixes[shared]
        if not len(open_suffixes):
            return np.argsort(ranks, kind="stable")
        keys = ranks[open_suffixes] * size + ranks[np.minimum(open_suffixes + length, size - 1)]
        by_key = np.argsort(keys, kind="stable")
        keys, open_suffixes = keys[by_key], open_suffixes[by_key]
        # The rank of a group is the number of smaller suffixes; a part of it ranks behind its smaller parts.
        group = keys // size
        first_of_group = np.searchsorted(group, group)
        first_of_key = np.searchsorted(keys, keys)
        ranks[open_suffixes] = group + first_of_key - first_of_group
        length *= 2


def _dense_ranks(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each element, the number of smaller ones; ``values`` are sorted, ``order`` tells whose they are."""
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.searchsorted(values, values)
    return ranks


def _wavelet_levels(symbols: np.ndarray, bits: int) -> list[tuple[int, np.ndarray, int]]:
    """For each bit from the highest: ones before each place, and the number of zeros; ones move behind zeros after each."""
    levels = []
    for bit in reversed(range(bits)):
        is_one = symbols >> bit & 1 == 1
        levels.append((bit, np.cumsum(np.append(0, is_one)), len(symbols) - int(is_one.sum())))
        symbols = np.concatenate((symbols[~is_one], symbols[is_one]))
    return levels
