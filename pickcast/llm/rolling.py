"""Polynomial hashes of byte spans, for whole slices of text at once."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD6E8FEB86659FD93)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(31)) * ODD
    x = (x ^ x >> np.uint64(29)) * BASE
    return x ^ x >> np.uint64(32)


def _upto(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, BASE_INVERSE)):
            _powers[i] = np.cumprod(np.append(np.uint64(1), np.full(n + n // 4, base)))
    return _powers


def _sums(data: np.ndarray) -> np.ndarray:
    terms = (data.astype(np.uint64) + np.uint64(1)) * _upto(len(data) + 1)[0][:len(data)]
    return np.append(np.uint64(0), np.cumsum(terms))


def hashes_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the given spans; equal spans have equal ones wherever they stand."""
    sums = _sums(data)
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def span_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all spans of one width, by start."""
    sums, n = _sums(data), len(data) - width + 1
    return mix((sums[width:] - sums[:n]) * _powers[1][:n])
