"""Vectorised fingerprints of byte strings, words and word shingles.

A string's fingerprint is a polynomial over its bytes modulo 2**64, each byte
first replaced by a scrambled 64-bit code, so that fingerprints of all
substrings follow from one running sum. Fingerprints depend on content alone:
every task computes the same value for the same string.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int, inverse: bool = False) -> np.ndarray:
    name = "inverse" if inverse else "forward"
    table = _tables.get(name)
    if table is None or len(table) < n:
        base = pow(_BASE, -1, 2**64) if inverse else _BASE
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _tables[name] = np.multiply.accumulate(table)
    return table[:n]


def running_fingerprint(data: np.ndarray) -> np.ndarray:
    """Running sums over ``data`` (bytes) from which ``span_fingerprints`` reads any substring."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(len(data)), out=sums[1:])
    return sums


def span_fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of each substring ``[start, end)``."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums), inverse=True)[starts])


def word_fingerprints(data: np.ndarray, is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and fingerprint of every run of non-space bytes."""
    inside = ~is_space
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    letters = np.flatnonzero(inside)
    lengths = ends - starts
    place = letters - np.repeat(starts, lengths)
    codes = _BYTE_CODES[data[letters]] * _powers(int(lengths.max()))[place]
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    return starts, mix(np.add.reduceat(codes, first))
