"""One level of an n-gram trie in Elias-Fano form, mapped from files.

A level holds contexts in ascending order, each with the range of its words. Contexts
and range starts only grow, so both are stored as Elias-Fano sequences: about two bits per
entry plus the low bits. Words have ids of four bytes, hashes that tell them apart within
their context (of a hundred thousand, about two share theirs with another).
"""

from __future__ import annotations

import tempfile

import numpy as np

#: A probability is stored as its negative logarithm in steps of 1/16 decade.
STEPS = 16


def quantise(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(p) * STEPS), 1, 255).astype(np.uint8)


def log10_of(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.float64) / -STEPS


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a file that vanishes with it, so that it takes no heap memory."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class EliasFano:
    """An ascending sequence of unsigned integers."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.shift = np.uint64(max(0, (top // max(n, 1)).bit_length() - 1))
        self.low = _mapped(_smallest(values & ((np.uint64(1) << self.shift) - np.uint64(1))))
        high = (values >> self.shift).astype(np.int64)
        self.buckets = (top >> int(self.shift)) + 1
        bits = np.zeros(-(-(n + self.buckets) // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        self.bits = _mapped(np.packbits(bits, bitorder="little").view("<u8"))
        ones = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        self.ones = _mapped(np.concatenate(([0], ones[:-1])))

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Place of the k-th set (or clear) bit."""
        before = self.ones if ones else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, k, side="right") - 1
        left = (k - before[word]).astype(np.int64)
        bits = self.bits[word] if ones else ~self.bits[word]
        place = word * 64
        for half in (32, 16, 8, 4, 2, 1):
            low = bits & np.uint64((1 << half) - 1)
            found = np.bitwise_count(low).astype(np.int64)
            above = left >= found
            left -= found * above
            place += half * above
            bits = np.where(above, bits >> np.uint64(half), low)
        return place

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self._select(i, True) - i).astype(np.uint64) << self.shift | self.low[i]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1."""
        out = np.full(len(values), -1, np.int64)
        high = (values >> self.shift).astype(np.int64)
        todo = np.flatnonzero(high < self.buckets)
        high, low = high[todo], (values[todo] & ((np.uint64(1) << self.shift) - np.uint64(1)))
        end = self._select(high, False) - high
        at = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        while len(todo):
            inside = at < end
            todo, at, end, low = todo[inside], at[inside], end[inside], low[inside]
            here = self.low[at]
            out[todo[here == low]] = at[here == low]
            on = here < low
            todo, at, end, low = todo[on], at[on] + 1, end[on], low[on]
        return out


class TrieLevel:
    """Counts of words by context, from sorted distinct (context, word) pairs."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray):
        heads = np.flatnonzero(np.concatenate(([True], contexts[1:] != contexts[:-1]))) if len(contexts) else np.empty(0, np.int64)
        self.contexts = EliasFano(contexts[heads])
        self.pointers = EliasFano(np.append(heads, len(contexts)).astype(np.uint64))
        self.words, self.counts = _mapped(words.astype(np.uint32)), _mapped(_smallest(counts))
        #: The sum of each context's counts.
        self.totals = _mapped(np.add.reduceat(counts, heads)) if len(heads) else counts[:0]

    def find(self, contexts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Total of each context, and count of each word in it; 0 for what is not stored.

        The first ``sizes[0]`` words are looked up in the first context, and so on.
        """
        totals, counts = np.zeros(len(contexts), np.uint64), np.zeros(len(words), np.uint64)
        which = self.contexts.find(contexts)
        known = np.flatnonzero(which >= 0)
        if not len(known):
            return totals, counts
        totals[known] = self.totals[which[known]]
        asked = np.flatnonzero(np.repeat(which >= 0, sizes))
        each = lambda x: np.repeat(x.astype(np.int64), sizes[known])
        lo, last = each(self.pointers[which[known]]), each(self.pointers[which[known] + 1]) - 1
        wanted, hi = words[asked], last.copy()
        while (open_ := lo < hi).any():
            middle = (lo + hi) >> 1
            less = self.words[middle] < wanted
            lo = np.where(open_ & less, middle + 1, lo)
            hi = np.where(open_ & ~less, middle, hi)
        found = self.words[lo] == wanted
        counts[asked[found]] = self.counts[lo[found]]
        return totals, counts
