"""Vectorised work on the UTF-8 bytes of a column of texts.

An Arrow string column holds all its texts in one buffer.  A :class:`Block` is a
stretch of whole texts of that buffer, small enough for the processor's cache, on
which words, lines, n-grams and their 64-bit hashes are found for all texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0..n of the hash base and of its inverse, modulo 2**64."""
    size = 1 << max(20, n.bit_length())
    if size not in _powers:
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers.clear()
        _powers[size] = (both[0], both[1])
    return _powers[size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values[first[i]:first[i + 1]]`` for every i; empty ranges give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return total[first[1:]] - total[first[:-1]]


class Block:
    """Bytes of consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self._prefix = data, bounds, None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each longest run of bytes not in ``gap``, and each text's first run."""
        inside = ~gap[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        full = self.bounds[:-1] < self.bounds[1:]
        head, tail = self.bounds[:-1][full], self.bounds[1:][full] - 1
        opens[head], closes[tail] = inside[head], inside[tail]
        start = np.flatnonzero(opens)
        return start, np.flatnonzero(closes) + 1, np.searchsorted(start, self.bounds)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each ``data[start:end]``, the same wherever those bytes stand."""
        up, down = _powers_to(len(self.data))
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE[self.data] * up[:len(self.data)], out=self._prefix[1:])
        return mixed((self._prefix[end] - self._prefix[start]) * down[start])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` bytes within a text, and each text's first one."""
        count = np.maximum(np.diff(self.bounds) - n + 1, 0)
        first = np.concatenate([[0], np.cumsum(count)])
        start = np.arange(first[-1]) + np.repeat(self.bounds[:-1] - first[:-1], count)
        return self.hashes(start, start + n), first


def blocks(texts: pa.Array, lower: bool = False, size: int = 1 << 20) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes; a null counts as an empty text."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    _, places, body = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(places, np.int64 if wide else np.int32)
    ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        part = data[ends[first]:ends[last]]
        yield Block(LOWER[part] if lower else part, ends[first:last + 1] - ends[first])
        first = last


def measured(texts: pa.Array, measure: Callable[[Block], dict[str, np.ndarray]],
             lower: bool = False) -> dict[str, np.ndarray]:
    """Named numbers for every text, taken block by block."""
    parts = [measure(block) for block in blocks(texts, lower)]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]} if parts else {}
