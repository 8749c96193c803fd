"""Vectorised hashes of words and of runs of values, for use inside Arrow batches."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """Powers 0..n-1 of an odd base and of its inverse modulo 2**64, kept for later calls."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 2 * n), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal contents hash alike wherever they stand."""
    power = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[0, :len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * power[1, starts])


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values."""
    starts = np.arange(max(0, len(values) - length + 1))
    return span_hashes(values, starts, starts + length)


def byte_values(body: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(body, np.uint8)]


def word_spans(body: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, a word being a run of bytes other than ASCII white space."""
    white = np.ones(len(body) + 2, bool)
    white[1:-1] = _WHITE[np.frombuffer(body, np.uint8)]
    edges = np.flatnonzero(white[1:] != white[:-1])
    return edges[::2], edges[1::2]


def word_hashes(body: bytes) -> np.ndarray:
    return span_hashes(byte_values(body), *word_spans(body))
