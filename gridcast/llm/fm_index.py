"""A full-text index over word numbers: suffix order, wavelet ranks and sampled positions (FM-index)."""

from __future__ import annotations

import numpy as np

#: Every so many text positions one keeps its place in the index; others are reached by stepping back.
SAMPLE_STEP = 8


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix of ``text``, whose last symbol is 0.

    A 0 separates passages: zeros rank lowest, in text order, so no comparison runs past one. Ranks
    are refined by doubling the compared length, each time only for suffixes that are still tied.
    """
    keys = np.where(text == 0, 0, text.astype(np.int64))
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(text), np.int64)
    ranks[order] = np.searchsorted(keys[order], keys[order])
    zeros = np.flatnonzero(text == 0)
    ranks[zeros] = np.arange(len(zeros))
    tied, length = np.flatnonzero(np.bincount(ranks, minlength=len(text))[ranks] > 1), 1
    while len(tied):
        old, following = ranks[tied], ranks[tied + length]
        order = np.lexsort((following, old))
        tied, old, following = tied[order], old[order], following[order]
        place, new_group = np.arange(len(tied)), np.r_[True, old[1:] != old[:-1]]
        new_key = new_group | np.r_[True, following[1:] != following[:-1]]
        starts = np.maximum.accumulate(np.where(new_key, place, 0))
        ranks[tied] = old + starts - np.maximum.accumulate(np.where(new_group, place, 0))
        ends = np.r_[new_key[1:], True]
        tied, length = tied[~(new_key & ends)], 2 * length
    return ranks


class WaveletRanks:
    """Counts of a symbol before a place of a sequence, from one bit array for each bit of the symbols."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(symbols).bit_length()))):
            bits = (sequence >> shift & 1).astype(bool)
            packed = np.packbits(np.r_[bits, np.zeros(-len(bits) % 64 + 64, bool)], bitorder="little").view("<u8")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]
            self.levels.append((shift, packed, before, int(len(bits) - bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.starts = self._follow(np.arange(symbols + 1), np.zeros(symbols + 1, np.int64))

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(packed[at >> 6] & low)

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            ones = self._ones(packed, before, at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self._follow(symbol, at) - self.starts[symbol]

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbols at these places."""
        found = np.zeros(len(at), np.int64)
        for shift, packed, before, zeros in self.levels:
            bit = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._ones(packed, before, at)
            found |= bit << shift
            at = np.where(bit, zeros + ones, at - ones)
        return found


class FmIndex:
    """Finds phrases in a text of symbols from 1 to ``symbols``; 0 separates passages and ends the text."""

    def __init__(self, text: np.ndarray, symbols: int):
        ranks = suffix_ranks(text)
        places = np.empty_like(ranks)
        places[ranks] = np.arange(len(text))
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols + 1))]
        self.ranks = WaveletRanks(text[places - 1].astype(np.int64), symbols)
        sampled = (places % SAMPLE_STEP == 0) | (text[places - 1] == 0)  # the walk back never leaves a passage
        self.sampled_rows, self.sampled_places = np.flatnonzero(sampled), places[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where phrases of one length (the rows) begin: numbers of the phrases, and the places."""
        alive = np.arange(len(phrases))
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            kept = low < high
            alive, low, high = alive[kept], low[kept], high[kept]
            symbol = phrases[alive, column]
            low, high = (self.first[symbol] + self.ranks.count(symbol, at) for at in (low, high))
        found = np.maximum(high - low, 0)
        rows = np.repeat(low - np.r_[0, np.cumsum(found)[:-1]], found) + np.arange(found.sum())
        return np.repeat(alive, found), self._places(rows)

    def _places(self, rows: np.ndarray) -> np.ndarray:
        places, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            at = np.minimum(np.searchsorted(self.sampled_rows, rows), len(self.sampled_rows) - 1)
            known = self.sampled_rows[at] == rows
            places[left[known]] = self.sampled_places[at[known]] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            symbol = self.ranks.symbol(rows)
            rows = self.first[symbol] + self.ranks.count(symbol, rows)
        return places
