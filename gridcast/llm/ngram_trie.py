"""A compact level of an n-gram trie: successors of each context, with quantised counts."""

from __future__ import annotations

import tempfile

import numpy as np

#: Bits of a context and of a successor within its context.
CONTEXT_BITS = SUCCESSOR_BITS = 24
#: Steps of a quantised count for each doubling.
STEPS = 2048


def quantise(counts: np.ndarray) -> np.ndarray:
    """Logarithms of counts in 16 bits, off by no more than one part in 5000; 0 stands for none."""
    return np.where(counts > 0, np.round(np.log2(np.maximum(counts, 1)) * STEPS) + 1, 0).clip(0, 65535).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp2((codes.astype(float) - 1) / STEPS), 0)


class SuccessorLevel:
    """Pairs of a context and a successor in the manner of Elias and Fano, in a memory-mapped file.

    Successors stand in order of their contexts. How many each context has is written as a run of ones
    that a zero ends, so the place of the n-th zero is the pointer to a context's first successor.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys``: distinct and in order, each ``context << SUCCESSOR_BITS | successor``."""
        context = (keys >> SUCCESSOR_BITS).astype(np.int64)
        ones = np.zeros((1 << CONTEXT_BITS) + len(keys) + 64, np.uint8)
        ones[context + np.arange(len(keys))] = 1
        bits = np.packbits(ones, bitorder="little")
        bits = np.r_[bits, np.zeros(-len(bits) % 8, np.uint8)].view("<u8")
        self.pointers = _mapped(bits)
        self.zeros_before = _mapped(np.r_[0, np.cumsum(64 - np.bitwise_count(bits).astype(np.int64))])
        self.successors = _mapped((keys & ((1 << SUCCESSOR_BITS) - 1)).astype(np.uint32))
        self.codes = _mapped(quantise(counts))

    def _first(self, context: np.ndarray) -> np.ndarray:
        """Place of each context's first successor: that of the zero before it, less the zeros up to there."""
        nth = context - 1  # this many zeros stand before the one that ends the context before
        word = np.searchsorted(self.zeros_before, np.maximum(nth, 0), "right") - 1
        left, zeros, at = np.maximum(nth, 0) - self.zeros_before[word], ~self.pointers[word], np.zeros(len(nth), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(zeros & ((np.uint64(1) << (at + step).astype(np.uint64)) - np.uint64(1)))
            at = np.where(below <= left, at + step, at)
        return np.where(nth < 0, 0, word * 64 + at - nth)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Quantised counts of keys, 0 for those that aren't here."""
        if not len(self.successors):
            return np.zeros(len(keys), np.uint16)
        context, wanted = (keys >> SUCCESSOR_BITS).astype(np.int64), keys & ((1 << SUCCESSOR_BITS) - 1)
        low, end = self._first(context), self._first(context + 1)
        high = end.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            after = self.successors[middle] < wanted[open_]
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        at = np.minimum(low, len(self.successors) - 1)
        return np.where((low < end) & (self.successors[at] == wanted), self.codes[at], 0).astype(np.uint16)


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a nameless temporary file, which goes with the array."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)
