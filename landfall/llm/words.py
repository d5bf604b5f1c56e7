"""Vectorised word splitting and hashing over Arrow string columns.

Texts are handled as the UTF-8 bytes that Arrow already holds, so splitting and hashing
cost a few array passes instead of a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}
SLICE_BYTES = 4 << 20


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """A 64-bit value for each byte, 0 for separators; upper-case A-Z share their lower case's value if ``lower``."""
    table = np.random.default_rng(20260101).integers(1, _MASK, 256, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
ASCII_NON_ALNUM = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Words between white space, as written.
PLAIN = byte_table(WHITE_SPACE, lower=False)
#: Words between white space, A-Z in lower case.
FOLDED = byte_table(WHITE_SPACE, lower=True)
#: Runs of ASCII letters and digits and of any non-ASCII characters, A-Z in lower case.
ALNUM = byte_table(bytes(set(ASCII_NON_ALNUM) - set(range(65, 91))), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(name: str, base: int, n: int) -> np.ndarray:
    have = _POWERS.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[name] = np.multiply.accumulate(steps)
    return have[:n]


@dataclass
class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the ``k`` words from each word on, and whether they lie in one text."""
        n = len(self.hashes)
        out = np.zeros(n, dtype=np.uint64)
        if n >= k:
            part = self.hashes[: n - k + 1].copy()
            for j in range(1, k):
                part *= np.uint64(_BASE)
                part += self.hashes[j : n - k + 1 + j]
            out[: n - k + 1] = mix(part)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        return out, left >= k


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``most`` bytes each, or one longer text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    at, n = 0, len(texts)
    while at < n:
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield at, to
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def span_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A sum over each span, in which a value counts by its place in the span. Overwrites ``values``."""
    values *= _powers("up", _BASE, len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return (total[end] - total[start]) * _powers("down", _INVERSE, len(values) + 1)[start]


def split(texts: pa.Array, table: np.ndarray) -> Words:
    """Words of whole texts: maximal runs of bytes with a value in ``table``."""
    data, at = text_bytes(texts)
    n = len(data)
    values = table[data]
    inside = np.zeros(n + 1, dtype=bool)
    np.not_equal(values, 0, out=inside[:n])
    starts = inside[:n].copy()
    starts[1:] &= ~inside[: n - 1]
    cuts = at[1:-1][at[1:-1] < n]
    starts[cuts] = inside[cuts]
    ends = inside[:n] & ~inside[1:]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, at), mix(span_sums(values, start, end)))
