"""A full-text index over a shard of word sequences (Ferragina and Manzini, 2000).

The index keeps the Burrows-Wheeler transform of the words in a wavelet matrix, and every
eighth text position. It counts and locates phrases by backward search; all steps work on
many phrases at once.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions in the order of the suffixes. The last symbol must be 0 and stand nowhere else.

    Sorts by three symbols, then doubles the compared length for what is still tied.
    """
    n = len(text)
    bits = max(1, int(text.max()).bit_length())
    depth = max(1, 63 // bits)
    depth = min(depth, 8)
    key = np.zeros(n, dtype=np.int64)
    for j in range(depth):
        key <<= bits
        key[: n - j] |= text[j:]
    order = np.argsort(key)
    ordered = key[order]
    begin = np.r_[True, ordered[1:] != ordered[:-1]]
    del ordered, key
    # A suffix's rank is the place where its group of ties begins.
    group = np.maximum.accumulate(np.where(begin, np.arange(n), 0))
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[order] = group
    tied = np.flatnonzero(~(begin & np.r_[begin[1:], True]))
    while len(tied):
        items, group = order[tied], rank[order[tied]]
        after = rank[np.minimum(items + depth, n)]
        by = np.lexsort((after, group))
        items, group, after = items[by], group[by], after[by]
        order[tied] = items
        begin = np.r_[True, (group[1:] != group[:-1]) | (after[1:] != after[:-1])]
        rank[items] = np.maximum.accumulate(np.where(begin, tied, 0))
        tied = tied[~(begin & np.r_[begin[1:], True])]
        depth *= 2
    return order


class Bits:
    """A bit sequence with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, dtype=np.uint8)
        raw = np.packbits(bits, bitorder="little")
        packed[: len(raw)] = raw
        self.words = packed.view(np.uint64)
        self.before = np.zeros(len(self.words), dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class FMIndex:
    """Finds word sequences in ``text``, an array of symbols that ends with its only 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_array(text)
        self.size = len(text)
        self.smaller = np.r_[0, np.cumsum(np.bincount(text))]
        sampled = order % SAMPLED == 0
        self.marks, self.samples = Bits(sampled), order[sampled]
        last = text[order - 1]
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(int(text.max()).bit_length())):
            ones = (last >> shift) & 1 != 0
            self.levels.append((shift, Bits(ones), int(len(ones) - ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])

    def rank(self, symbol: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """How often each symbol stands before each of the places in the transform."""
        at = [np.zeros_like(symbol), *places]
        for shift, bits, zeros in self.levels:
            one = (symbol >> shift) & 1 != 0
            for i, x in enumerate(at):
                ones = bits.rank(x)
                at[i] = np.where(one, zeros + ones, x - ones)
        return [x - at[0] for x in at[1:]]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases``, of which ``lengths`` symbols count, its range of suffixes."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((low < high) & (lengths > step))
            if not len(live):
                break
            symbol = phrases[live, lengths[live] - 1 - step]
            a, b = self.rank(symbol, low[live], high[live])
            low[live], high[live] = self.smaller[symbol] + a, self.smaller[symbol] + b
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest sampled one."""
        out, steps = np.full(len(rows), -1), 0
        left, at = np.arange(len(rows)), rows
        while len(left):
            done = self.marks.get(at)
            out[left[done]] = self.samples[self.marks.rank(at[done])] + steps
            left, at = left[~done], at[~done]
            symbol, place, begin = np.zeros_like(at), at, np.zeros_like(at)
            for shift, bits, zeros in self.levels:
                one = bits.get(place)
                symbol |= one.astype(np.int64) << shift
                place, begin = (np.where(one, zeros + r, x - r) for x in (place, begin) for r in (bits.rank(x),))
            at, steps = self.smaller[symbol] + place - begin, steps + 1
        return out
