"""Hashes of runs of symbols, for finding passages that occur more than once.

Documents of a slice lie end to end in one array. All functions work on the whole array; runs
that reach over a document's end are left out by the caller's mask.
"""

from __future__ import annotations

import numpy as np

_FACTOR, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def scramble(x: np.ndarray) -> np.ndarray:
    x = x * _FACTOR
    return x ^ (x >> np.uint64(29))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` symbols from each place on; shorter than ``symbols`` by ``length - 1``."""
    now, size = scramble(symbols.astype(np.uint64) + _OTHER), 1
    while size < length:
        step = min(size, length - size)  # the second half may overlap the first
        now = scramble(now[:-step] * _OTHER + now[step:])
        size += step
    return now


def sliding_least(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of the ``width`` values from each place on, and the first place that holds it."""
    places, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        right = values[step:] < values[:-step]
        places = np.where(right, places[step:], places[:-step])
        values = np.where(right, values[step:], values[:-step])
        size += step
    return values, places


def inside(lengths: np.ndarray, window: int) -> np.ndarray:
    """The starts of all windows that end within their document, for documents laid end to end."""
    total = int(lengths.sum())
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(total)
    return np.flatnonzero(left >= window)


_BASE = 0x5851F42D4C957F2D
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of the base of word hashes and of its inverse, as far as they have been asked for."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            steps = np.full((2, 1 << (n - 1).bit_length()), 1, dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
            cls.up, cls.down = np.cumprod(steps, axis=1)
        return cls.up[:n], cls.down[:n]


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * _OTHER)


def word_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts``, end to end, and each text's number of words."""
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[joined]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    up, down = _Powers.upto(len(joined) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[joined] * up[:-1])])
    hashes = scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    limits = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, limits + 1), prepend=0) if texts else np.zeros(0, np.int64)


def byte_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts``, end to end, and each text's length."""
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts], dtype=np.int64)
