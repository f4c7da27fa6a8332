"""Word and shingle hashes of many texts at once, as numpy arrays.

A word is a longest run of characters other than space and U+0009 to U+000D.
Hashes have 64 bits and depend on the bytes alone, so they agree between
tasks, runs and machines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_SQL = r"[^\\x20\\x09-\\x0D]+"
SPACES = b"\t\n\x0b\x0c\r "
CHUNK_BYTES = 1 << 20

_U = np.uint64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=_U)
_VALUE[list(SPACES)] = 0
_FOLDED = _VALUE.copy()
_FOLDED[65:91] = _VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, _U), np.ones(1, _U)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    h = h ^ (h >> _U(33))
    h *= _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(33)
    h *= _U(0xC4CEB9FE1A85EC53)
    h ^= h >> _U(33)
    return h


def _power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; only those for usual chunks are kept."""
    if len(_powers[0]) >= n:
        return _powers
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(max(n, 1 << 16), base, _U)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=_U))
    if n <= 2 * CHUNK_BYTES:
        _powers[:] = tables
    return tables


@dataclass
class Words:
    """Hashes of the words of several texts; those of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``width`` words inside one text, and its first word's index."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.empty(0, _U), np.empty(0, np.int64)
        h = self.hashes[:n].copy()
        for k in range(1, width):
            h *= _U(_BASE)
            h += self.hashes[k:n + k]
        owner = self.owner
        first = np.flatnonzero(owner[:n] == owner[width - 1:])
        return mix(h[first]), first


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the run of byte values from each start to the next; zeros do not count. Changes ``values``."""
    power, inverse = _power_tables(len(values))
    values *= power[:len(values)]
    hashes = np.add.reduceat(values, starts)
    hashes *= inverse[starts]
    return mix(hashes)


def hash_words(texts: list[str], fold_case: bool = True) -> Words:
    """Hash the words of ``texts``, with A-Z as a-z if ``fold_case``."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    text_at = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, text_at)
    if not len(starts):
        return Words(np.empty(0, _U), bounds)
    return Words(hash_runs((_FOLDED if fold_case else _VALUE)[data], starts), bounds)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Split the texts into runs of about CHUNK_BYTES, so that arrays stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores before it until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
